"""Apply a Python function to each file in a DataFrame, on executors and with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 128
_BATCH_BYTES = 32 << 20


def flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[tuple | dict]], schema: str
) -> DataFrame:
    """Call `func` with the column values of each row in `files` and return all the rows it yields.

    Results are emitted incrementally in small batches, because a decompressed file can be far
    larger than the original.
    """
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in func(*(value.as_py() for value in values)):
                    buffered_rows.append(row)
                    fields = row.values() if isinstance(row, dict) else row
                    buffered_bytes += sum(
                        len(value) for value in fields if isinstance(value, bytes)
                    )
                    if (
                        len(buffered_rows) >= _BATCH_ROWS
                        or buffered_bytes >= _BATCH_BYTES
                    ):
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffered_rows, row_type)
                        )
                        buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, row_type))

    return files.mapInArrow(process_batches, spark_schema)
