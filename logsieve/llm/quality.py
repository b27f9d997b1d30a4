"""Keep documents that read like trusted text, with built-in Spark functions only.

Two checks decide. Plain rules reject texts with too few words or with much
of their wording repeated. For the rest, the hashed words and word pairs of a
text are scored under two multinomial models: one of trusted documents, one of
the whole raw corpus. The log-likelihood ratio, divided by the number of
features so that length does not matter, must reach a threshold that nearly
all trusted documents reach, of those that pass the plain rules. Counts and threshold come from every
document, never from a sample: a text always gets the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import BLANKS, stored, text_or_empty

#: Buckets of the hashed words and word pairs.
BUCKETS = 10_000

#: Share of the trusted documents passing the plain rules that lies below the threshold, before the margin.
TRUSTED_LOSS = 0.002

#: The threshold lies this far below that share's ratio, to spare clean texts unlike the trusted ones.
MARGIN = 0.01

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5


#: Columns that the measurements add.
MEASURES = (
    "ratio", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
)


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratio of each bucket, and the lowest mean that passes."""

    ratios: tuple[float, ...]
    threshold: float


def with_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_words`` and their hashes ``_hashes``; a NULL text has none."""
    trimmed = F.regexp_replace(text_or_empty(text), rf"^{BLANKS}|{BLANKS}\z", "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    return df.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _buckets() -> Column:
    """Buckets of the words and of each word with the next one."""
    words = F.transform("_hashes", lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(
        "_hashes", lambda h, i: F.pmod(F.xxhash64(h, F.get("_hashes", i + 1)), F.lit(BUCKETS)).cast("int")
    )
    return F.concat(words, pairs)


def with_score(df: DataFrame, model: RatioModel | None) -> DataFrame:
    """Add ``ratio``: the mean log-likelihood ratio of a text's features, 0 without words or model."""
    if model is None:
        return df.withColumn("ratio", F.lit(0.0))
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in model.ratios)), ",").cast("array<double>")
    total = F.aggregate("_buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
    return (
        df.withColumn("_buckets", _buckets())
        .withColumn("ratio", F.when(F.size("_buckets") == 0, 0.0).otherwise(total / F.size("_buckets")))
        .drop("_buckets")
    )


def _trusted(trusted_keys: DataFrame, key: str) -> DataFrame:
    """The distinct keys of trusted documents; only these are sent to every task, the texts stay where they are."""
    keys = trusted_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return F.broadcast(keys.withColumn("_trusted", F.lit(1)))


def _fit_ratios(rows: DataFrame) -> RatioModel | None:
    """Both models from all ``rows``, those with ``_trusted`` set being the target; no threshold yet."""
    features = with_words(rows).select("_trusted", F.explode(_buckets()).alias("bucket"))
    counts = (
        features.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("trusted")).toPandas()
    )  # one row per bucket at most
    if not counts["trusted"].sum():
        return None
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["trusted"]
    ratios = np.log(target / target.sum()) - np.log(raw / raw.sum())
    return RatioModel(tuple(ratios.tolist()), float("-inf"))


def _with_threshold(model: RatioModel, trusted: DataFrame) -> RatioModel | None:
    """The model with the threshold that the measured ``trusted`` documents set.

    Texts that the plain rules reject have the lowest ratios and would pull
    the threshold down, so they do not count.
    """
    # A filter would be moved below the measurements and repeat them; the percentile skips NULLs.
    passing = F.when(~F.col("base_failed"), F.col("ratio"))
    low = trusted.agg(F.percentile_approx(passing, TRUSTED_LOSS, 10_000)).first()[0]
    return None if low is None else RatioModel(model.ratios, float(low) - MARGIN)


def fit(docs: DataFrame, trusted_keys: DataFrame, key: str = "doc_id", text: str = "text") -> RatioModel | None:
    """Fit both models; the raw one counts every document, the other every trusted one.

    ``trusted_keys`` names the trusted documents in its column ``key``.
    Without any trusted text that passes the plain rules there is no model and
    only these rules decide.
    """
    rows = docs.select(F.col(key), text_or_empty(text).alias("text")).join(_trusted(trusted_keys, key), on=key, how="left")
    model = _fit_ratios(rows)
    return model and _with_threshold(model, measure(rows.where("_trusted = 1"), model))


def judge(docs: DataFrame, trusted_keys: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every document under the model fitted on the same documents.

    The rows are those of :func:`measure` after :func:`fit`, without the text.
    The measurements are stored before the threshold is known, so the trusted
    texts are not measured twice.
    """
    trusted = _trusted(trusted_keys, key)
    model = _fit_ratios(docs.select(F.col(key), text_or_empty(text).alias("text")).join(trusted, on=key, how="left"))
    measured = stored(measure(docs, model, text).drop(text), "quality")
    if model:
        model = _with_threshold(model, measured.join(trusted, on=key, how="left_semi"))
    ratio = F.col("ratio") if model else F.lit(0.0)
    return measured.withColumns({"kept": _kept(ratio, model), "ratio": ratio})


def _lines(text: str) -> Column:
    return F.filter(F.split(text_or_empty(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _kept(ratio: Column, model: RatioModel | None) -> Column:
    return ~F.col("base_failed") & (ratio >= F.lit(model.threshold if model else 0.0))


def measure(docs: DataFrame, model: RatioModel | None, text: str = "text") -> DataFrame:
    """The rows with their word statistics, ``base_failed``, ``ratio`` and ``kept``.

    ``n_repeat_words`` counts the words inside windows that occur at least
    twice in the text. A NULL text counts as empty and is rejected. Input
    columns named like a result are replaced by it.
    """
    df = with_score(with_words(docs, text), model)
    n = F.size("_words")
    window = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    df = df.withColumn("_lines", _lines(text)).withColumn(
        "_windows",
        F.when(n > WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window)).otherwise(F.array().cast("array<long>")),
    )
    # Only texts with a repeated window pay for sorting their windows.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
        ),
    )
    same = lambda x, j: (F.get("_sorted", j)["w"] == x["w"])
    starts = F.filter(
        "_sorted", lambda x, j: F.coalesce(same(x, j - 1), F.lit(False)) | F.coalesce(same(x, j + 1), F.lit(False))
    )
    df = df.withColumn("_starts", F.sort_array(F.transform(starts, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - s, F.lit(WINDOW)))),
        F.lit(0),
        lambda sum_, x: sum_ + x,
    )
    symbols = F.length(text_or_empty(text)) - F.length(F.regexp_replace(text_or_empty(text), r"[#*$%&|<>]", ""))
    df = df.select(
        *[c for c in docs.columns if c not in MEASURES],
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "ratio",
    )
    failed = ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed")
    df = df.select(*[c for c in df.columns if c != "ratio"], failed, "ratio")
    return df.select(*[c for c in df.columns if c != "ratio"], _kept(F.col("ratio"), model).alias("kept"), "ratio")


def keep_good(docs: DataFrame, model: RatioModel | None, text: str = "text") -> DataFrame:
    """The rows worth keeping, in their own columns.

    The optimiser would move a plain filter below the measurements and repeat
    them in its condition once per reference. The task number depends on where
    a row runs, so a condition on it stays above the projection.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("text"))
    judged = measure(rows, model).select("_row", "kept", F.spark_partition_id().alias("_task"))
    return judged.where(F.col("kept") & (F.col("_task") >= 0)).select("_row.*")
