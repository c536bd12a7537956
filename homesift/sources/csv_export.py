"""Read and write CSV exports of listings so that every string round-trips unchanged.

The dialect is UTF-8 with a header in every file and embedded quotes escaped by doubling. An empty
field is null and ``""`` is the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.sources.schemas import to_ddl
from homesift.sources.tables import require_columns

BAD_RECORD = "bad_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, folder: str, rows_per_file: int = 500_000) -> None:
    """Write a new CSV export. Files are kept small because multiline CSV is not splittable
    across tasks on read."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file).csv(
        folder
    )


def read_export(
    spark: SparkSession,
    folder: str,
    required_columns: Sequence[str] = C.FULL_SCRAPE_COLUMNS,
    line_end: str = "\n",
) -> DataFrame:
    """Read a CSV export as string columns, accepting any column order in the header.

    ``BAD_RECORD`` holds the raw text of each record that has too few or too many fields. The read
    fails if a header lacks a required column or differs between files.
    """
    # Spark also reads "" as null by default, so set nullValue to a random string that no field contains.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": line_end,
        "nullValue": uuid4().hex,
    }
    header = spark.read.options(**options).csv(folder).columns
    require_columns(header, required_columns, folder)
    column_names = [
        name.lower() if name.lower() in required_columns else name for name in header
    ]
    return (
        spark.read.options(
            **options, enforceSchema=False, columnNameOfCorruptRecord=BAD_RECORD
        )
        .schema(to_ddl(dict.fromkeys([*column_names, BAD_RECORD], "string")))
        .csv(folder)
        .select(
            *required_columns,
            *[C.quoted(name) for name in column_names if name not in required_columns],
            BAD_RECORD,
        )
    )
