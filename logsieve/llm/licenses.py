"""Find licence notices in texts, with built-in Spark functions only.

Besides counting three fixed phrases, texts are compared with notice templates
by an exact set-similarity join. What is compared are runs of words, half as
long again as the template and across line breaks, since notices are wrapped
and framed with comment signs. A run matches a template when it contains at
least ``CONTAINMENT`` of the template's distinct words. These are ordered by
their frequency in the corpus, rarest first; a matching run must contain one of
the first few (prefix filter), so only the surroundings of such words are
looked at. Where matches overlap, the one with most words in common counts.

Whole licence texts are found by the same kind of join over blocks of words, see
``match_texts``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import spread_join, stored, text_or_empty
from logsieve.llm.licence_texts import TEXTS

#: Phrases whose places are counted, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Notices as licensors ask for them, and their labels.
TEMPLATES = (
    ("Released under the MIT License", "mit-notice"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit-grant"),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("licensed under the GNU General Public License, version 2", "gpl-2.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa-4.0"),
    ("Licensed under CC BY 4.0", "cc-by-4.0"),
    ("subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
)

#: Share of a template's words that a run must contain.
CONTAINMENT = 0.9

#: Words in a run for each word of the template; the rest leaves room for insertions.
ROOM = 1.5

#: ASCII characters that are neither digits nor letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text; the array may start or end with an empty one."""
    return F.split(F.lower(text), SEPARATORS)


def _all_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def _template_words(notice: str) -> list[str]:
    return sorted(set(_all_words(notice)))


def _run_length(notice: str) -> int:
    return math.ceil(ROOM * len(_all_words(notice)))


def word_order(texts: DataFrame) -> dict[str, int]:
    """Number of documents that contain each template word; absent words have none.

    ``texts`` has a ``_words`` column. The result is as small as the templates.
    """
    universe = sorted({w for notice, _ in (*TEMPLATES, *TEXTS) for w in _template_words(notice)})
    common = F.array_intersect(F.array(*map(F.lit, universe)), "_words")
    found = texts.select(F.explode(common).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(universe, 0) | {r["word"]: r["count"] for r in found}


#: Words of the longest stretch that is compared with whole licence texts, room for insertions included.
STRETCH = max(_run_length(text) for text, _ in TEXTS)


def match_templates(texts: DataFrame, order: dict[str, int], key: str) -> DataFrame:
    """(key, label, containment) of the notices in each text.

    ``texts`` has the ``key`` and the words ``_words`` of each text.
    """
    spark = texts.sparkSession
    rows = []
    for notice, label in TEMPLATES:
        tokens = list(dict.fromkeys(_all_words(notice)))
        need = math.ceil(CONTAINMENT * len(tokens))
        rows += [(label, tokens, need, _run_length(notice), word) for word in _prefix(notice, order)]
    templates = spark.createDataFrame(rows, "label string, tokens array<string>, need int, length int, word string")
    reach = max(_run_length(notice) for notice, _ in TEMPLATES)
    rare = F.array(*map(F.lit, sorted({r[4] for r in rows})))
    found = F.filter(F.transform("_run", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: F.array_contains(rare, x["word"]))
    near = F.transform(
        found,
        lambda x: F.struct(
            x["at"].alias("at"), x["word"].alias("word"), F.greatest(x["at"] - reach + 1, F.lit(0)).alias("first"),
            F.slice("_run", F.greatest(x["at"] - reach + 1, F.lit(0)) + 1, F.lit(2 * reach - 1)).alias("near"),
        ),
    )
    places = (
        texts.select(key, F.xxhash64("_words").alias("_text"), F.filter("_words", lambda w: w != "").alias("_run"))
        .select(key, "_text", F.explode(near).alias("x"))
        .select(key, "_text", "x.*")
    )

    def run(start: Column) -> Column:
        """Words in common of the run from ``start``, how many follow each other as in the template, its length and start.

        The run ends where the last of the common words is first seen.
        """
        seen = F.transform("tokens", lambda t: F.array_position(F.slice("near", start + 1, F.col("length")), t).cast("int"))
        follows = F.filter(seen, lambda p, i: (p > 0) & (F.get(seen, i + 1) > p))
        return F.struct(
            F.size(F.filter(seen, lambda p: p > 0)).alias("shared"), F.size(follows).alias("ordered"),
            (-F.array_max(seen)).alias("less"), (-start).alias("before"),
        )

    at = F.col("at") - F.col("first")
    starts = F.filter(
        F.sequence(F.greatest(at - F.col("length") + 1, F.lit(0)), at), lambda i: F.array_contains("tokens", F.get("near", i))
    )
    matches = (
        places.join(F.broadcast(templates), on="word")
        .where(F.size(F.array_intersect("near", "tokens")) >= F.col("need"))
        .withColumn("best", F.array_max(F.transform(starts, run)))
        .where(F.col("best.shared") >= F.col("need"))
        .select(
            key, "_text", "label", "best.shared", "best.ordered", (F.col("best.shared") / F.size("tokens")).alias("containment"),
            (F.col("first") - F.col("best.before")).alias("start"),
            (F.col("first") - F.col("best.before") - F.col("best.less")).alias("end"),
        )
        .distinct()
    )
    # Matches that overlap, also through others, form a cluster; within it the best ones are taken first.
    by_start = Window.partitionBy(key, "_text").orderBy("start", "end", "label")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    clusters = matches.withColumn("_new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn(
        "_cluster", F.sum("_new").over(by_start)
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("shared", "containment", "ordered", (F.col("start") - F.col("end")).alias("less"), "label", "start", "end")), asc=False
    )
    gathered = clusters.groupBy(key, "_text", "_cluster").agg(ranked.alias("_ranked"))
    apart = lambda x: lambda y: (x["end"] <= y["start"]) | (y["end"] <= x["start"])
    kept = F.aggregate(
        "_ranked",
        F.slice("_ranked", 1, 1),
        lambda taken, x: F.when(F.forall(taken, apart(x)), F.concat(taken, F.array(x))).otherwise(taken),
    )
    return gathered.select(key, F.explode(kept).alias("x")).select(key, "x.label", "x.containment")


def _needed(tokens: list[str]) -> int:
    return math.ceil(CONTAINMENT * len(tokens))


def match_texts(texts: DataFrame, order: dict[str, int], key: str) -> DataFrame:
    """(key, label, containment) of the licence texts that each text contains.

    Every stretch of ``STRETCH`` words lies whole in one of the blocks that a
    text is cut into. A licence text is contained if one block has at least
    ``CONTAINMENT`` of its distinct words. This is an exact set-similarity join
    over the words of the licence texts, rarest in the corpus first:

    * length filter: a block with fewer such words than are needed is left out;
    * prefix filter: a match shares one of the first few words of both sides;
    * positional filter: where these words stand tells how many more can be
      shared, which must be enough.
    """
    ranked = sorted({w for notice, _ in TEXTS for w in _template_words(notice)}, key=lambda w: (order[w], w))
    place = {w: i for i, w in enumerate(ranked)}
    rows, least = [], len(ranked)
    for notice, label in TEXTS:
        tokens = sorted(_template_words(notice), key=place.get)
        need = _needed(tokens)
        least = min(least, need)
        rows += [(word, label, tokens, need) for word in tokens[: len(tokens) - need + 1]]
    licences = texts.sparkSession.createDataFrame(rows, "word string, label string, tokens array<string>, need int")
    known = F.array(*map(F.lit, ranked))
    # The intersection keeps the order of its first argument.
    common = lambda run: F.array_intersect(known, run)
    clean = texts.where(F.size(common(F.col("_words"))) >= least).select(key, F.filter("_words", lambda w: w != "").alias("_run"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_run") - STRETCH - 1, F.lit(0)), F.lit(STRETCH))
    blocks = (
        clean.select(key, F.explode(F.transform(starts, lambda i: common(F.slice("_run", i + 1, F.lit(2 * STRETCH))))).alias("block"))
        .where(F.size("block") >= least)
        .select(key, "block", F.posexplode(F.slice("block", F.lit(1), F.size("block") - least + 1)).alias("at", "word"))
    )
    shared = F.array_intersect("block", "tokens")
    return (
        blocks.join(F.broadcast(licences), on="word")
        .where(F.size("block") - F.col("at") >= F.col("need"))
        .withColumn("shared", shared)
        # Of several words in both prefixes the first stands for the pair.
        .where((F.size("shared") >= F.col("need")) & (F.get("shared", F.lit(0)) == F.col("word")))
        .select(key, "label", (F.size("shared") / F.size("tokens")).alias("containment"))
    )


def _places(phrase: list[str]) -> Column:
    """Indexes in ``_clean`` at which the words of a phrase stand in a row."""

    def here(i: Column) -> Column:
        found = F.get("_clean", i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            found = found & F.coalesce(F.get("_clean", i + k) == word, F.lit(False))
        return found

    return F.filter(F.sequence(F.lit(0), F.size("_clean") - 1), here)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its phrase places, labels and best containment.

    A NULL text counts as empty. Keys may be missing or repeated: each row is
    judged by its own text. ``score`` is the best containment of a template or
    licence text, 0 without a match.
    """
    source = docs.select(F.col(key), text_or_empty(text).alias("text"))
    row = F.concat_ws(":", F.col(key).cast("string"), F.hex(F.xxhash64("text")))
    tokens = source.withColumn("_words", words(F.col("text"))).withColumn("_row", row)
    order = word_order(tokens)
    hits = [_places(phrase.split()) for phrase, _ in PHRASES]
    no_places = F.array().cast("array<int>")
    edge = lambda i: F.coalesce(F.get("_words", i) == "", F.lit(False)).cast("int")
    based = (
        tokens.withColumn("_clean", F.when(F.array_contains("_words", "license"), F.filter("_words", lambda w: w != "")))
        .withColumn("n_words", (F.size("_words") - edge(F.lit(0)) - F.when(F.size("_words") > 1, edge(F.size("_words") - 1)).otherwise(0)).cast("long"))
        .withColumn("_hits", F.when(F.col("_clean").isNotNull(), F.array(*hits)).otherwise(F.array(*[no_places] * len(PHRASES))))
        .withColumn("_places", F.flatten("_hits"))
        .select(
            key,
            "_row",
            "n_words",
            F.size("_places").cast("long").alias("n_base"),
            F.array_min("_places").cast("long").alias("first_word"),
            F.array_max("_places").cast("long").alias("last_word"),
            F.array_compact(
                F.array(*[F.when(F.size(F.get("_hits", F.lit(i))) > 0, F.lit(label)) for i, (_, label) in enumerate(PHRASES)])
            ).alias("_base"),
        )
    )
    needed = sorted({w for notice, _ in TEMPLATES for w in _prefix(notice, order)})
    likely = tokens.where(F.arrays_overlap("_words", F.array(*map(F.lit, needed)))).select("_row", "_words")
    labels = (
        match_templates(likely, order, "_row")
        .unionByName(match_texts(tokens.select("_row", "_words"), order, "_row"))
        .groupBy("_row")
        .agg(F.collect_set("label").alias("_more"), F.max("containment").alias("_score"))
    )
    both = F.array_sort(F.array_union("_base", F.coalesce("_more", F.array().cast("array<string>"))))
    return spread_join(stored(based, "licence-phrases"), labels, "_row", by="n_words", ways=4).select(
        key,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"),
        F.coalesce("_score", F.lit(0.0)).alias("score"),
    )


def _prefix(notice: str, order: dict[str, int]) -> list[str]:
    """The rarest words of a template, one of which any matching run contains."""
    tokens = sorted(_template_words(notice), key=lambda w: (order[w], w))
    return tokens[: len(tokens) - math.ceil(CONTAINMENT * len(tokens)) + 1]
