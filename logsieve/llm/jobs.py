"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import bpe, decontaminate, languages, licenses, lm, periodic, quality, repeats, search, secrets, sharding, simhash, warc
from logsieve.llm.common import table


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, read the archives back and describe each record."""
    return warc.archive_round_trip(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def tokenized_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(ranks_path or bpe.default_ranks_path())
    coded = bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard of every document and its place there; shards have near equal bytes."""
    dealt = sharding.assign_shards(table(spark, folder, "documents"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is worth training on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(docs, table(spark, folder, "labels").where("quality = 1"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(table(spark, folder, "documents"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts per fixed pattern, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scanner = secrets.fit(secrets.labelled_findings(docs))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    found = docs.select("doc_id", secrets.find(F.col("text"), scanner).alias("found"))
    named = F.transform("found", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    base = F.filter(named, lambda s: ~s.startswith("model"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(named, ",").alias("spans"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of every document."""
    return lm.score(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it was found."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the long strings that earlier documents have."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the strongest one, and digests.

    The strongest run repeats its period most often; of equal ones the first
    counts, then the one with the smallest period. The digests cover the list
    of runs and the text without the repetitions.
    """
    found = periodic.collapse_runs(docs)
    # Exponents are compared as fractions: length / period is largest where this order puts it first.
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    first = F.get("runs", F.lit(0))
    best = F.aggregate("runs", first, lambda best, run: F.when(stronger(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k)


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    Which documents are held out depends on their id alone, so the accuracy on
    them can be compared between runs.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.fit(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), languages.predict(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", F.col("judged.lang").alias("lang_pred"), "judged.score")
