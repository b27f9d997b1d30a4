"""Readers for log tables and raw JSON log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsieve.schema import LOG_SCHEMA

RAW_LOGS = "app_logs"
MODIFIED_LOGS = "app_logs_modified"
LANDED_LINES = "log_files"
SESSION_LOGS = "session_logs"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet log table read with the fixed eight-string schema.

    Declaring the schema skips footer inference and keeps the column order
    stable even if files were written with their columns in another order.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any Parquet table of a data folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_json_logs_files(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    mode: str | None = None,
    corrupt_column: str | None = None,
) -> DataFrame:
    """JSON log files read with the fixed schema.

    With ``multi_line`` (the default) each file is one JSON document, either
    an array of records or a single record; such a file cannot be split, so
    parallelism comes from the number of files. Without it, each line is one
    record (JSON Lines) and large files split across tasks. ``mode`` and
    ``corrupt_column`` expose Spark's parse-failure handling; by default a
    document that does not parse yields one all-NULL row.
    """
    reader = spark.read.schema(LOG_SCHEMA).option("multiLine", multi_line)
    if mode:
        reader = reader.option("mode", mode)
    if corrupt_column:
        schema = T.StructType(LOG_SCHEMA.fields + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON Lines files with columns and types inferred from the data.

    Inference needs an extra pass over (a sample of) the input, and the
    inferred columns come back in alphabetical order; for production reads
    prefer :func:`read_json_logs_files` with the declared schema.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)
