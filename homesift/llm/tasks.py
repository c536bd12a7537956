"""Apply NumPy functions to a text column in batches small enough to bound worker memory."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homesift.llm.columns import text_or_empty
from homesift.session import configured
from homesift.sources.scratch import materialize

BATCH_BYTES = 1 << 20
BATCH_ROWS = 2_048
_TRANSFER_BYTES = 3_800_000

Arrays = Mapping[str, np.ndarray | pa.Array | list]

# Serialize this package's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickleByValue:
    """A wrapper that unpickles to its content, with this package's classes serialized by value."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a value of bounded size using the DataFrame's Spark session."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def valid_text(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def make_text_udf(
    batch_fn: Callable[..., Arrays],
    schema: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF from a function that returns one value per text for each field.

    ``batch_fn`` receives a batch of texts, followed by the corresponding rows of any additional columns.
    """
    fields = arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            to_record_batch(
                batch_fn(*(column[row_slice] for column in columns)), fields
            ).to_struct_array()
            for row_slice in _batch_slices(columns[0], max_bytes, max_rows)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct(fields))

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF a second time for a filter.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Arrays],
    schema: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``batch_fn``, which may return any number of rows, to each batch of a DataFrame with a ``text`` column."""
    fields = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes, max_rows):
            yield to_record_batch(batch_fn(batch), fields)

    return df.mapInArrow(apply, schema)


def materialize_text_pass(df: DataFrame, label: str) -> DataFrame:
    """Materialize a text-processing stage, using small Arrow batches to limit worker memory overhead."""
    with configured(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _TRANSFER_BYTES}
    ):
        return materialize(df, label)


def split_batches(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row count and ``text`` column size. A text larger than ``max_bytes`` gets its own batch."""
    for batch in batches:
        for row_slice in _batch_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(arrays: Arrays, fields: pa.Schema) -> pa.RecordBatch:
    columns = [
        (
            values.cast(field.type)
            if isinstance(values := arrays[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in fields
    ]
    return pa.RecordBatch.from_arrays(columns, schema=fields)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _batch_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop
