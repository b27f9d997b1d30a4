"""Region-partitioned Parquet output of clean log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsieve.schema import CLEAN_SCHEMA

PARTITION_COLUMN = "region"


def partitioned_schema(schema: T.StructType = CLEAN_SCHEMA, column: str = PARTITION_COLUMN) -> T.StructType:
    """The schema as read back: data columns first, the partition column last."""
    fields = [f for f in schema.fields if f.name != column] + [schema[column]]
    return T.StructType(fields)


def write_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet, one subfolder per value.

    The partition value is stored only in folder names; a NULL value gets
    Spark's default-partition folder and reads back as NULL. The overwrite is
    static, so earlier content of every value is replaced, whatever the
    session's partition-overwrite setting.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA, column: str = PARTITION_COLUMN
) -> DataFrame:
    """Read a partitioned folder back with the declared schema.

    Declaring the schema keeps partition values as their exact text (no
    number or date inference) and lets an empty folder read as an empty table.
    """
    return spark.read.schema(partitioned_schema(schema, column)).parquet(path)


def read_partition(
    spark: SparkSession,
    path: str,
    value: str | None,
    schema: T.StructType = CLEAN_SCHEMA,
    column: str = PARTITION_COLUMN,
) -> DataFrame:
    """Rows of one partition value; the filter prunes every other subfolder."""
    df = read_partitioned(spark, path, schema, column)
    cond = df[column].isNull() if value is None else df[column] == value
    return df.where(cond)
