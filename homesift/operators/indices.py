"""Yearly price indices that control for changes in the mix of listings.

Both are least-squares fits. Spark aggregates the listings to sufficient statistics, whose size
depends only on the number of districts and years, and a pandas UDF fits one model per offer type.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.operators.shipping import runs_in_tasks
from homesift.operators.typed import filter_not_null


def mix_adjusted_index(listings: DataFrame) -> DataFrame:
    """Compute a hedonic price index from the year fixed effects of a regression.

    Log price per square metre is regressed on district, year, property type and log area. The
    earliest year is the base (100). The index is null for a year whose effect is not identifiable,
    for example when it shares no district with any other year.
    """
    cells = (
        filter_not_null(listings, "okres", "rok")
        .withColumns({"x": F.log("area"), "y": F.log("ppm")})
        .groupBy("offer_type", "rok", "okres", "property_type")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(x) AS log_area"),
            F.expr("avg(y) AS log_ppm"),
            F.expr("if(min(x) < max(x), regr_sxx(y, x), 0) AS sxx"),
            F.expr("if(min(x) < max(x), regr_sxy(y, x), 0) AS sxy"),
        )
    )
    schema = "offer_type string, rok int, n_listings bigint, price_index double"
    return cells.groupBy("offer_type").applyInPandas(_fit_mix_adjusted_index, schema)


def repeat_sales_index(listings: DataFrame) -> DataFrame:
    """Compute a repeat-sales index from price changes of the same homes between years.

    A home is identified by its coordinates, area, property type and offer type. The earliest paired
    year is the base (100). The index is null for years that no chain of pairs connects to the base.
    """
    home_keys = ["offer_type", "property_type", "area", "lat", "lon"]
    home_window = Window.partitionBy(*home_keys).orderBy("rok")
    changes = (
        filter_not_null(listings, "rok", "lat", "lon")
        .groupBy(*home_keys, "rok")
        .agg(F.avg(F.log("ppm")).alias("level"))
        .select(
            "offer_type",
            "rok",
            F.lag("rok").over(home_window).alias("earlier_rok"),
            (F.col("level") - F.lag("level").over(home_window)).alias("change"),
        )
        .where("earlier_rok IS NOT NULL")
        .groupBy("offer_type", "earlier_rok", "rok")
        .agg(F.count("*").alias("n"), F.avg("change").alias("change"))
    )
    schema = "offer_type string, rok int, n_pairs bigint, price_index double"
    return changes.groupBy("offer_type").applyInPandas(_fit_repeat_sales_index, schema)


@runs_in_tasks
def _fit_mix_adjusted_index(cells: pd.DataFrame) -> pd.DataFrame:
    dummies = [
        pd.get_dummies(cells[name]) for name in ("rok", "okres", "property_type")
    ]
    design = np.column_stack([*dummies, cells.log_area - cells.log_area.mean()]).astype(
        float
    )
    target = cells.log_ppm.to_numpy()
    weights = cells.n.to_numpy(float)
    if (within_sxx := cells.sxx.sum()) > 0:
        # Within-cell variation only affects the log-area slope, so add it as one extra weighted observation.
        design = np.vstack([design, np.eye(1, design.shape[1], design.shape[1] - 1)])
        target = np.append(target, cells.sxy.sum() / within_sxx)
        weights = np.append(weights, within_sxx)
    years = cells.groupby(["offer_type", "rok"], as_index=False).agg(
        n_listings=("n", "sum")
    )
    return years.assign(
        price_index=_solve_year_index(design, target, weights, len(years))
    )


@runs_in_tasks
def _fit_repeat_sales_index(changes: pd.DataFrame) -> pd.DataFrame:
    years = np.union1d(changes.earlier_rok, changes.rok)
    is_later, is_earlier = (
        changes[[name]].to_numpy() == years for name in ("rok", "earlier_rok")
    )
    pair_counts = changes.n.to_numpy()
    index = _solve_year_index(
        is_later.astype(float) - is_earlier,
        changes.change.to_numpy(),
        pair_counts,
        len(years),
    )
    paired_years = pd.DataFrame(
        {"offer_type": changes.offer_type.iloc[0], "rok": years}
    )
    return paired_years.assign(
        n_pairs=pair_counts @ (is_later | is_earlier), price_index=index
    )


def _solve_year_index(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray, n_years: int
) -> np.ndarray:
    """Fit by weighted least squares and return the first ``n_years`` effects as an index (first = 100).

    A contrast is estimable if and only if it lies in the row space of the design matrix. Years
    whose contrast with the first is not estimable get NaN.
    """
    _, singular_values, right_vectors = np.linalg.svd(design, full_matrices=False)
    basis = right_vectors[singular_values > 1e-10 * singular_values[0]].T
    sqrt_weights = np.sqrt(weights)
    effects = (
        basis
        @ np.linalg.lstsq(
            design @ basis * sqrt_weights[:, None], target * sqrt_weights, rcond=None
        )[0]
    )
    contrasts = np.eye(n_years, len(effects)) - np.eye(1, len(effects))
    is_estimable = np.abs(contrasts - contrasts @ basis @ basis.T).max(axis=1) < 1e-7
    return 100 * np.exp(np.where(is_estimable, contrasts @ effects, np.nan))
