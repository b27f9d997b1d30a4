"""Score documents with a stupid-backoff language model of their own corpus.

The model is made of count tables of single words and word pairs. A word w
after h scores f(hw) / f(h), or 0.4 f(w) / N when the pair occurs nowhere
else; a document's own occurrences never count, else every rare phrase would
vouch for itself.

The tables follow the corpus, so nothing of them goes to the driver or to
every task. Documents are gathered in blocks of some megabytes. A block sends
each of its distinct n-grams once, with its count, to the table partition that
the n-gram's hash names. The partition adds up the counts of all blocks and
answers each block with the totals it asked for. The answers are joined to the
block's exploded n-grams, and the scores are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import stored, text_or_empty
from logsieve.llm.textarrays import blocks, mixed, packed, unpacked, word_hashes

#: Score factor for each step back to a shorter n-gram.
BACKOFF = 0.4

#: Characters in a block, and how many blocks share a partition of the count tables.
BLOCK = 8_000_000
BLOCKS_PER_TABLE = 3

#: Bits of an n-gram's hash that are dropped; 48 stay.
DROPPED = np.uint64(16)


def _pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; 0 for the first words of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    return np.where(first, np.uint64(0), mixed(before * np.uint64(3) + words) >> DROPPED)


def _explode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per block: its documents, their words by rank of hash, and its n-gram counts."""
    for n, docs in enumerate(blocks(parts, BLOCK)):
        hashes, sizes = [], []
        for chunk in np.array_split(np.arange(len(docs)), max(1, len(docs) // 200)):
            raw = [t.encode().lower() + b"\n" for t in docs["text"].iloc[chunk]]
            words, starts, _ = word_hashes(b"".join(raw))
            hashes.append(words >> DROPPED)
            sizes.append(np.diff(np.searchsorted(starts, np.cumsum([0, *map(len, raw)]))))
        words, sizes = np.concatenate(hashes), np.concatenate(sizes)
        known, order, counts = np.unique(words, return_inverse=True, return_counts=True)
        pairs, pair_counts = np.unique(_pairs(words, _first(sizes, len(words))), return_counts=True)
        yield pd.DataFrame(
            {
                "keys": [packed(docs["key"].to_numpy(np.int64).view(np.uint64))],
                "sizes": [packed(sizes)],
                "order": [packed(order)],
                "words": [packed(known, rising=True)],
                "word_counts": [packed(counts)],
                "pairs": [packed(pairs, rising=True)],
                "pair_counts": [packed(pair_counts)],
                "n_words": [len(words)],
            }
        )


def _first(sizes: np.ndarray, total: int) -> np.ndarray:
    first = np.zeros(total + 1, dtype=bool)
    first[np.concatenate([[0], np.cumsum(sizes)])] = True
    return first[:-1]


BLOCK_COLUMNS = (
    "keys binary, sizes binary, order binary, words binary, word_counts binary, pairs binary, pair_counts binary, n_words long"
)


def _ask(tables: int):
    """Slices of a block's n-grams by the table partition that counts them."""
    edges = (np.arange(1, tables) * (2**48 // tables)).astype(np.uint64)

    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                for kind, grams, counts in ((0, row.words, row.word_counts), (1, row.pairs, row.pair_counts)):
                    grams, counts = unpacked(grams, rising=True), unpacked(counts)
                    cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
                    full = [t for t in range(tables) if cuts[t] < cuts[t + 1]]
                    yield pd.DataFrame(
                        {
                            "block": row.block,
                            "kind": kind,
                            "part": full,
                            "grams": [packed(grams[cuts[t] : cuts[t + 1]], rising=True) for t in full],
                            "counts": [packed(counts[cuts[t] : cuts[t + 1]]) for t in full],
                        }
                    )

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts over all blocks, for each block in the order it asked."""
    grams = [unpacked(g, rising=True) for g in asked["grams"]]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    counts = np.concatenate([unpacked(c) for c in asked["counts"]])[order]
    totals, every = np.add.reduceat(counts, first), every[first]
    return pd.DataFrame(
        {
            "block": asked["block"],
            "kind": asked["kind"],
            "part": asked["part"],
            "totals": [packed(totals[np.searchsorted(every, g)]) for g in grams],
        }
    )


def _own(docs: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own document."""
    _, at, counts = np.unique(docs * np.uint64(grams.max(initial=0) + 1) + grams, return_inverse=True, return_counts=True)
    return counts[at]


def _score(total_words: int):
    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                keys, sizes, order = unpacked(row.keys).view(np.int64), unpacked(row.sizes).astype(np.int64), unpacked(row.order)
                answers = sorted((a["kind"], a["part"], a["totals"]) for a in (() if row.answers is None else row.answers))
                word_totals, pair_totals = (
                    np.concatenate([np.zeros(0, np.uint64), *[unpacked(t) for k, _, t in answers if k == kind]]).astype(np.float64)
                    for kind in (0, 1)
                )
                doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                first = _first(sizes, len(order))
                # The answers follow the pairs in the order of their hashes.
                pair = np.unique(_pairs(unpacked(row.words, rising=True)[order], first), return_inverse=True)[1].astype(np.uint64)
                words = word_totals[order] - _own(doc, order)
                both = np.where(first, 0, pair_totals[pair] - _own(doc, pair))
                context = np.concatenate([[1.0], words[:-1]])
                alone = np.maximum(words, 1) / total_words
                with np.errstate(divide="ignore", invalid="ignore"):
                    chance = np.where(first, alone, np.where(both > 0, both / context, BACKOFF * alone))
                sums = np.bincount(doc.astype(np.int64), np.log(chance), minlength=len(sizes))
                yield pd.DataFrame({"key": keys, "n_words": sizes, "log_score": sums})

    return score


def score(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, log_score (the sum) and mean_log_score.

    Words are split at white space and A-Z are lower-cased. A word found
    nowhere else counts as one occurrence. A NULL text counts as empty; its
    sum is 0 and its mean NULL. The key must be an integer; a row without a
    key is scored in the counts but not returned.
    """
    rows = docs.select(F.coalesce(F.col(key), F.lit(-(2**63))).cast("long").alias("key"), text_or_empty(text).alias("text"))
    exploded = stored(rows.mapInPandas(_explode, BLOCK_COLUMNS).withColumn("block", F.expr("uuid()")), "ngram-blocks")
    size = exploded.agg(F.count(F.lit(1)).alias("blocks"), F.sum("n_words").alias("words")).first()
    asked = exploded.select("block", "words", "word_counts", "pairs", "pair_counts").mapInPandas(
        _ask(max(1, size["blocks"] // BLOCKS_PER_TABLE)), "block string, kind int, part int, grams binary, counts binary"
    )
    answers = (
        asked.groupBy("kind", "part")
        .applyInPandas(_answer, "block string, kind int, part int, totals binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("kind", "part", "totals")).alias("answers"))
    )
    scored = (
        exploded.select("block", "keys", "sizes", "order", "words")
        .join(answers, on="block", how="left")
        .mapInPandas(_score(max(1, size["words"] or 0)), "key long, n_words long, log_score double")
    )
    return scored.where(F.col("key") != -(2**63)).select(
        F.col("key").alias(key), "n_words", "log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score")
    )
