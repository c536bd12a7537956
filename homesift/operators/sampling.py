"""Random samples of listings for manual review."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators.dedup import top_n_per_key
from homesift.sources.scratch import materialize


def lot(key: str, seed: Column) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1), so that samples
    are stable under input reordering and task retries."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / float(2**53)


def sample_rows(
    df: DataFrame,
    percent: float | Column,
    cols: Sequence[str] | None = None,
    seed: int | Column | None = None,
    key: str | None = None,
) -> DataFrame:
    """Sample each row with probability ``percent`` / 100, using a hash of ``key`` if one is given.

    ``percent`` may vary per row, as may ``seed`` when ``key`` is given.
    """
    random_value = lot(key, F.lit(0 if seed is None else seed)) if key else F.rand(seed)
    sampled = df.filter(random_value * 100 < percent)
    return sampled.select(*cols) if cols else sampled


def independent_samples(
    df: DataFrame, percents: Sequence[Decimal | float], seed: int = 0, key: str = C.ID
) -> DataFrame:
    """Draw several independent samples in a single pass, labelled by ``sample_percent``."""
    percent_array = F.array(
        *[F.lit(str(percent)).cast("decimal(6,3)") for percent in percents]
    )
    percent = F.col("sample_percent")
    exploded = df.select(F.explode(percent_array).alias("sample_percent"), "*")
    return sample_rows(
        exploded, percent, seed=F.xxhash64(F.lit(seed), percent), key=key
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0, key: str = C.ID
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller one, and add the exact ``stratum_size``."""
    keyed = materialize(df, "strata").withColumn("_stratum", F.struct(*strata))
    sampled = top_n_per_key(
        keyed.withColumn("_lot", lot(key, F.lit(seed))),
        ["_stratum"],
        ["_lot", key],
        size,
    )
    stratum_sizes = keyed.groupBy("_stratum").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "_stratum").drop("_stratum", "_lot")
