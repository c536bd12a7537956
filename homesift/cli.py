"""Command-line interface to list jobs, print a job's SQL definition, run a job, or load a CSV export."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from homesift.catalog import JOB_PACKAGES, Job, jobs, get_sql_definition
from homesift.errors import DataError
from homesift.plans.loading import load_csv_export
from homesift.rules import Rules
from homesift.session import build_session
from homesift.sources.tables import is_path, save_table


class _UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    parser = _build_parser()
    parser.set_defaults(jobs=jobs(packages))
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except _UsageError as error:
        parser.error(str(error))
    except DataError as error:
        parser.exit(1, f"stopped: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homesift", description="Clean and analyse scraped property adverts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "list the jobs")
    add_command("sql", _print_definition, "print a job's SQL definition").add_argument(
        "job"
    )

    run_parser = add_command(
        "run", _run_job, "run a job and show the first rows of its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        type=_folder,
        help="the folder in which a job keeps its tables or models",
    )
    run_parser.add_argument(
        "--save",
        help="a folder (with a '/') or table name to store the returned rows under",
    )
    run_parser.add_argument(
        "--rules", type=Path, help="a JSON file of rules that replace the defaults"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a further argument of the job",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    load_parser = add_command(
        "load-csv",
        _load_csv,
        "load a CSV export as the table listings_raw of a data folder",
    )
    load_parser.add_argument("export", help="the folder of the CSV files")
    load_parser.add_argument(
        "--output", type=_folder, required=True, help="the data folder to load into"
    )
    load_parser.add_argument(
        "--expected-rows", type=int, help="the number of records that the sender states"
    )
    load_parser.add_argument(
        "--crlf", action="store_true", help="records end in CR LF instead of LF"
    )
    return parser


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in sorted(args.jobs.items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _print_definition(args: argparse.Namespace) -> None:
    print(get_sql_definition(_get_job(args)) or f"-- {args.job} has no SQL definition")


def _run_job(args: argparse.Namespace) -> None:
    job = _get_job(args)
    options = _parse_job_options(job, args)
    result = job(_get_session(), args.data, **options)
    (save_table(result, args.save) if args.save else result).show(
        args.rows, truncate=40
    )


def _load_csv(args: argparse.Namespace) -> None:
    loaded_df = load_csv_export(
        _get_session(),
        args.export,
        args.output,
        args.expected_rows,
        "\r\n" if args.crlf else "\n",
    )
    print(f"loaded {loaded_df.count()} rows")


def _get_session() -> SparkSession:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("homesift").setLevel(logging.INFO)
    return SparkSession.getActiveSession() or build_session()


def _folder(path: str) -> str:
    return path if is_path(path) else f"./{path}"


def _get_job(args: argparse.Namespace) -> Job:
    try:
        return args.jobs[args.job]
    except KeyError:
        raise _UsageError(
            f"there is no job {args.job!r}; 'list' shows them all"
        ) from None


def _parse_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    options = {"output": args.output} if args.output else {}
    for setting in args.set:
        name, _, value = setting.partition("=")
        try:
            options[name] = json.loads(value)
        except ValueError:
            raise _UsageError(
                f"--set takes NAME=JSON, such as months=6, not {setting!r}"
            ) from None
    if args.rules:
        try:
            options["rules"] = Rules.from_dict(
                json.loads(args.rules.read_text("utf-8"))
            )
        except (OSError, ValueError, TypeError, KeyError) as error:
            raise _UsageError(f"cannot use {args.rules}: {error}") from None
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(job_params)):
        raise _UsageError(
            f"{args.job} takes no {', '.join(unknown)}; it takes: {', '.join(job_params) or 'nothing'}"
        )
    return options
