"""Shared views of the listings that jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.operators.cleaning import (
    core_columns,
    filter_geo_area,
    filter_logical,
    is_clean,
    keep_residential,
)
from homesift.operators.dedup import deduplicate
from homesift.operators.regions import with_region
from homesift.operators.typed import with_measures, with_types
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.dataset import Dataset


class DatasetViews(Dataset):
    """Lazy DataFrames over a dataset. Each deduplicated view costs one shuffle, on the listing id."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(spark, data_dir)
        self.rules = rules

    def residential(self, last_column: str = C.LON) -> DataFrame:
        """Return all scrapes of apartments and houses, as raw strings."""
        return keep_residential(self.scrapes(last_column), self.rules)

    def unique(self, last_column: str = C.LON) -> DataFrame:
        """Return the latest residential scrape for each id, as raw strings."""
        return deduplicate(self.residential(last_column))

    def homes(self, last_column: str = C.LON) -> DataFrame:
        """Return the deduplicated homes with typed columns."""
        return with_types(self.unique(last_column), self.rules)

    def logical(self) -> DataFrame:
        """Return the core string columns of the homes that pass every rule except the price bands."""
        return filter_logical(
            core_columns(filter_geo_area(self.unique(), self.rules)), self.rules
        )

    def cleaned(self, last_column: str = C.LON) -> DataFrame:
        """Return the typed homes that pass every rule."""
        return self.homes(last_column).filter(is_clean(self.rules))

    def priced(self) -> DataFrame:
        """Return the core string columns of the cleaned homes, plus ``price_per_m2``."""
        valid_df = with_measures(self.unique(), self.rules).filter(is_clean(self.rules))
        return valid_df.selectExpr(*C.CORE_COLUMNS, "ppm AS price_per_m2")

    def placed(self) -> DataFrame:
        """Return the typed homes with district (``okres``) and region (``kraj``)."""
        return with_region(self.homes(), self.territory, self.rules)

    def market(self, last_column: str = C.LON) -> DataFrame:
        """Return the cleaned homes with district (``okres``) and region (``kraj``)."""
        return with_region(self.cleaned(last_column), self.territory, self.rules)
