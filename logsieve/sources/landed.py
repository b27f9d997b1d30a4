"""Landed JSON log lines: one row per line of a file, as collected before parsing.

A line's body is one JSON object (one record), a JSON array of objects (one
record per element), empty (nothing), or malformed (set aside for review).
Parsing uses Spark's JSON functions only, so it runs in the JVM next to the
scan and splits like any other column expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.schema import LOG_COLUMNS, LOG_SCHEMA

LINE_COLUMNS = ("file_name", "line_no", "received_at")
RECORD_COLUMNS = (*LINE_COLUMNS, *LOG_COLUMNS)


def _records_text(body: Column) -> Column:
    """Array of the JSON texts of the line's records; NULL when malformed.

    A single object gives a one-element array. An array whose elements are
    all objects gives its elements. Anything else (including an empty array,
    which holds no record) gives NULL.
    """
    # Reading elements as maps tells objects from strings that look like objects.
    line, strict = F.concat(F.lit("["), body, F.lit("]")), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    record = T.MapType(T.StringType(), T.StringType())
    one = F.from_json(line, T.ArrayType(record), strict)
    many = F.from_json(line, T.ArrayType(T.ArrayType(record)), strict)
    one_ok = (F.size(one) == 1) & F.get(one, F.lit(0)).isNotNull()
    inner = F.get(many, F.lit(0))
    many_ok = (F.size(many) == 1) & (F.size(inner) > 0) & F.forall(inner, lambda e: e.isNotNull())
    # The parser stops where the array ends. A mark that no line can know, read as the second and
    # last element, shows that it got through the whole line and met one value there.
    mark = uuid.uuid4().hex
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{mark}"]')), T.ArrayType(T.StringType()), strict)
    whole = F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1)) == mark), F.lit(False))
    return F.when(whole & F.coalesce(one_ok, F.lit(False)), F.array(body)).when(
        whole & F.coalesce(many_ok, F.lit(False)), F.from_json(body, T.ArrayType(T.StringType()), strict)
    )


def _line_meta(lines: DataFrame) -> list[Column]:
    return [
        F.col("file_name"),
        F.col("line_no"),
        F.col("received_at").cast(T.TimestampType()).alias("received_at"),
    ]


def with_record_texts(lines: DataFrame, column: str = "__records") -> DataFrame:
    return lines.withColumn(column, _records_text(F.col("body")))


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """One row per record: line identity plus the eight string fields.

    Keys match exactly; a missing key or JSON null gives NULL; a number,
    boolean or nested value gives its JSON text; string escapes are decoded.
    """
    return records_of(with_record_texts(lines))


def records_of(texts: DataFrame) -> DataFrame:
    """The records of lines that carry their record texts already."""
    exploded = texts.where(F.col("__records").isNotNull()).select(
        *_line_meta(texts), F.explode("__records").alias("__record")
    )
    return exploded.select(
        *LINE_COLUMNS, F.from_json("__record", LOG_SCHEMA).alias("r")
    ).select(*LINE_COLUMNS, *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are neither a JSON object nor a JSON array of objects."""
    return unreadable_of(with_record_texts(lines))


def unreadable_of(texts: DataFrame) -> DataFrame:
    """The unreadable ones among lines that carry their record texts already."""
    return texts.where((F.col("body") != F.lit("")) & F.col("__records").isNull()).select(
        *_line_meta(texts), F.col("body")
    )


def json_key_coverage(lines: DataFrame) -> DataFrame:
    """Per top-level key seen in any record: how many records carry it, and
    whether it is one of the eight log fields."""
    texts = with_record_texts(lines)
    keys = texts.where(F.col("__records").isNotNull()).select(
        F.explode("__records").alias("__record")
    ).select(F.explode(F.array_distinct(F.json_object_keys("__record"))).alias("key_name"))
    return (
        keys.groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("in_schema", F.col("key_name").isin(*LOG_COLUMNS))
    )


def first_delivery(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); redelivered copies are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])
