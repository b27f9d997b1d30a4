"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the one before has kept and returns those
that go on, in the same columns; the last one adds the token ids. ``run``
writes every stage's result to the shared folder and reads it back, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import bpe, decontaminate, quality, secrets, simhash
from logsieve.llm.common import stored, table


#: Columns that tokenization adds; columns of the same name in its input give way.
TOKEN_COLUMNS = ("ids", "n_tokens", "exact")


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The rows with a unique number, stored so that it stays the same, and its column.

    Ids may be missing or repeated, so rows are removed by this number. Its
    column has a name that the rows do not use yet.
    """
    row = "_row"
    while row in map(str.lower, docs.columns):
        row = f"_{row}"
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.fit(docs, table(spark, folder, "labels").where("quality = 1"))
    return quality.keep_good(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies only one document with the smallest id stays."""
    rows, row = numbered(docs, "near-duplicates-rows")
    groups = simhash.near_duplicates(rows, radius=3, shingle=3, key=row)
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), on=row).groupBy("component_id").agg(F.min_by(row, by_id).alias(row))
    return rows.join(first, on=row, how="left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, row = numbered(docs, "decontamination-rows")
    found = decontaminate.contaminated(rows, table(spark, folder, "benchmark"), key=row)
    return rows.join(found.select(row).distinct(), on=row, how="left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    scanner = secrets.fit(secrets.labelled_findings(docs))
    masked = docs.withColumn("text", secrets.redact(F.col("text"), scanner))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add packed token ids and their number, and whether they decode to the very text."""
    kept = [c for c in docs.columns if c.lower() not in TOKEN_COLUMNS]
    given = docs.select(*[F.col(c).alias(f"doc_{c}") for c in kept])
    coded = bpe.round_trip(given, bpe.read_ranks(bpe.default_ranks_path()), text="doc_text")
    return coded.select(
        *[F.col(f"doc_{c}").alias(c) for c in kept],
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.encode(F.coalesce("doc_text", F.lit("")), "UTF-8")).alias("exact"),
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
