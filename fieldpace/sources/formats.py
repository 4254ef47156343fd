"""Read and write tables as Parquet, CSV or JSON Lines, with options that preserve values on a round trip."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default pattern drops microseconds.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_WRITE_OPTIONS = {
    "parquet": {},
    # Values may contain line breaks, so CSV files aren't splittable and must stay small.
    "csv": _CSV_OPTIONS
    | {"emptyValue": "", "lineSep": "\n", "maxRecordsPerFile": 500_000},
    "json": _JSON_OPTIONS,
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | {"multiLine": True, "lineSep": "\n", "mode": "FAILFAST"},
    "json": _JSON_OPTIONS | {"mode": "FAILFAST"},
}


def create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer configured for the given format."""
    return rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def read(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    file_format: str,
) -> DataFrame:
    """Read `create_writer` output. CSV can't distinguish null from empty strings, so both are read as empty."""
    df = spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])
    return df.fillna("") if file_format == "csv" else df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(inline(array(from_json(lit(None).cast("string"), schema))))
        .limit(0)
    )


def output_path(output_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a named job output."""
    return f"{output_dir}/{name}.{file_format}"


def save(
    rows: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite a named job output and read it back. The rest of the output directory is unaffected."""
    path = output_path(output_dir, name, file_format)
    create_writer(rows, file_format).mode("overwrite").save(path)
    return read(rows.sparkSession, path, rows.schema, file_format)
