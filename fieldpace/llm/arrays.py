"""Helpers for processing Arrow record batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily yield rows as tuples of Python values, to avoid holding a second copy of a batch in memory."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's record batches, emitting the rows it yields in small batches."""
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply `func` to each row, passing the column values as positional arguments."""
    return map_batches(df, lambda batches: starmap(func, iter_rows(batches)), schema)


def to_padded_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix of doubles with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def get_values_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a null-free string or binary column, and each value's start offset plus the end offset."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
