"""Access to the input tables of a deployment."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.sources import schemas
from homesift.sources.files import Folder
from homesift.sources.tables import conform_to_schema, read_table


class Dataset:
    """A directory that holds each input table as ``<name>.parquet`` or ``<name>``.

    Tables are loaded lazily on first access, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, str(data_dir))

    def location(self, table: str) -> str:
        name = table if self._folder.has(table) else f"{table}.parquet"
        return f"{self._folder.path}/{name}"

    def read(
        self, table: str, required_schema: schemas.Schema | None = None
    ) -> DataFrame:
        return read_table(self.spark, self.location(table), required_schema)

    @cached_property
    def raw(self) -> DataFrame:
        """All scrapes with all columns, including those not in the declared schema."""
        return self.read("listings_raw", schemas.SCRAPES)

    def scrapes(self, last_column: str = C.LON) -> DataFrame:
        """Return all scrapes, selecting the columns up to and including ``last_column``.

        Deduplication ranks a listing's scrapes column by column in this order, so pruning later
        columns cannot change the result for earlier ones. Pruning keeps descriptions and images
        out of the scan and the shuffle.
        """
        selected_columns = C.FULL_SCRAPE_COLUMNS[
            : C.FULL_SCRAPE_COLUMNS.index(last_column) + 1
        ]
        return conform_to_schema(
            self.raw, dict.fromkeys(selected_columns, "string"), "listings_raw"
        ).select(*selected_columns)

    @cached_property
    def updates(self) -> DataFrame:
        return self.read("listing_updates", schemas.UPDATES)

    @cached_property
    def items(self) -> DataFrame:
        return self.read("scrape_items", schemas.SCRAPE_ITEMS)

    @cached_property
    def runs(self) -> DataFrame:
        return self.read("scrape_runs", schemas.SCRAPE_RUNS)

    @cached_property
    def territory(self) -> DataFrame:
        """The territory register, with only the district and region name columns required."""
        return self.read("territory", schemas.DISTRICTS)

    @cached_property
    def municipalities(self) -> DataFrame:
        """The territory register with codes, municipality names and centre coordinates."""
        return conform_to_schema(self.territory, schemas.MUNICIPALITIES, "territory")

    @cached_property
    def borders(self) -> DataFrame:
        return self.read("district_borders", schemas.BORDERS)

    @cached_property
    def indicators(self) -> DataFrame:
        return self.read("region_indicators", schemas.INDICATORS)
