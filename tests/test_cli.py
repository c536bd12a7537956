"""Tests for the command-line interface."""

import pytest

from homesift.cli import main
from homesift.sources.csv_export import write_export
from homesift.sources.tables import read_table
from tests.builders import make_advert, make_df, write_dataset


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    assert (
        "regional_price_report           Mean and median price"
        in capsys.readouterr().out
    )


def test_run_applies_custom_rules_and_arguments(spark, tmp_path, capsys):
    adverts = [
        make_advert(name, district=name, area=10, price=500_000)
        for name in ("1a", "2b", "3c")
    ]
    rules_path = tmp_path / "rules.json"
    output_path = str(tmp_path / "saved")
    rules_path.write_text('{"area": [5, 20]}')
    options = [
        "--data",
        write_dataset(tmp_path, adverts),
        "--rules",
        str(rules_path),
        "--set",
        "n=2",
        "--save",
        output_path,
    ]
    main(["run", "suspicious_districts", *options])
    assert "2b" in capsys.readouterr().out
    assert read_table(spark, output_path).count() == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nothing", "--data", "x"], "there is no job"),
        (["run", "property_types", "--data", "x", "--output", "y"], "takes no output"),
        (["run", "preview_listings", "--data", "x", "--set", "n"], "NAME=JSON"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_load_csv_validates_row_count_and_produces_job_input(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    data_dir = str(tmp_path / "data")
    write_export(
        make_df(spark, [make_advert("a"), make_advert("b", kind="windmill")]),
        export_dir,
    )
    with pytest.raises(SystemExit):
        main(["load-csv", export_dir, "--output", data_dir, "--expected-rows", "3"])
    assert "should hold 3 records" in capsys.readouterr().err
    main(["load-csv", export_dir, "--output", data_dir, "--expected-rows", "2"])
    main(["run", "property_types", "--data", data_dir])
    assert "windmill" in capsys.readouterr().out
