"""Size-bounded stratified sampling of labelled texts for training classifiers.

Sampling is based on a hash of each example, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.errors import DataError
from homesift.sources.scratch import materialize, release_materialized

MAX_LABELS = 1_000


class StratifiedSample(NamedTuple):
    """Sampled ``rows`` with their sampling hash (``lot``), the per-label ``quota``, and label counts before sampling."""

    rows: DataFrame
    quota: int
    totals: dict


def sample_balanced_examples(
    labelled: DataFrame, max_examples: int, by: str = "text"
) -> StratifiedSample:
    """Sample at most ``max_examples`` rows, deduplicated on the column ``by``, with an equal quota per ``label``.

    A label with fewer rows than its quota keeps them all, and every label keeps at least one. Rows with a
    null label are dropped. Duplicates count once, so a heavily repeated text cannot dominate the sample.
    """
    labelled = labelled.filter(F.col("label").isNotNull())
    label_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise DataError(f"a classifier takes at most {MAX_LABELS} distinct labels")
    quota = max(1, max_examples // max(1, len(label_counts)))
    # Downsample to about twice the quota first to keep most texts out of the shuffle.
    target_size = 2 * quota + 50
    hashed = labelled.withColumn("lot", F.xxhash64(by))
    fractions = {
        label: target_size / num_rows for label, num_rows in label_counts.items()
    }
    while True:
        sampled = hashed.filter(
            F.col("lot") / 2.0**64 + 0.5 <= _lookup_by_label(fractions)
        )
        deduplicated = materialize(sampled.dropDuplicates(["label", "lot"]), "examples")
        downsampled_labels = [
            label for label, fraction in fractions.items() if fraction < 1
        ]
        sample_counts = Counter(
            dict(
                deduplicated.groupBy("label").count().collect()
                if downsampled_labels
                else ()
            )
        )
        if not (
            underfilled_labels := [
                label for label in downsampled_labels if sample_counts[label] < quota
            ]
        ):
            return StratifiedSample(
                limit_per_label(deduplicated, quota), quota, label_counts
            )
        # These labels' rows are mostly duplicates, so retry with a larger sampling fraction.
        fractions |= {
            label: fractions[label] * target_size / (sample_counts[label] + 1)
            for label in underfilled_labels
        }
        release_materialized(deduplicated)


def limit_per_label(examples: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` examples with the smallest sampling hash (``lot``) per label. Expects a bounded sample."""
    hash_cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("lot")), 1, count))
    return examples.filter(
        F.col("lot")
        <= _lookup_by_label(dict(examples.groupBy("label").agg(hash_cutoff).collect()))
    )


def _lookup_by_label(values_by_label: dict) -> Column:
    map_args = [F.lit(element) for pair in values_by_label.items() for element in pair]
    return F.create_map(*map_args)[F.col("label")] if map_args else F.lit(0)
