"""Ranked lexical search: the best documents of the whole corpus for each query.

A document scores by the terms it shares with the query, rare terms more than
common ones, and long documents less than short ones.

Every task indexes its documents in blocks: for each term that some query asks
for, the documents that hold it and how often. A block answers a query term by
term, the rarest first. Each document met gets an accumulator, until what the
terms to come can add at most is less than the k-th best score so far. From
then on no new accumulators are made, while those that exist are kept exact. A
task returns its best k documents for each query, and the best of these remain.

Queries are read by the driver and sent to the tasks in groups of bounded size,
each of which costs one more pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import stored, text_or_empty
from logsieve.llm.textarrays import blocks, packed, unpacked

#: Characters in a block of documents.
BLOCK = 8_000_000

#: Queries answered in one pass over the documents.
QUERIES_PER_PASS = 5_000

#: Stands for a missing key.
NO_KEY = -(2**63)

# A-Z in lower case, digits and all bytes of longer characters; the rest parts terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = "keys binary, sizes binary, terms binary, documents binary, times binary, n_documents long, n_terms long, asked array<int>, found array<long>"


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(_LETTERS).split()


def _index(asked: dict[bytes, int]):
    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per block of documents: their keys and sizes, and the postings of the terms asked for."""
        for docs in blocks(parts, BLOCK):
            sizes, held, owners = [], [], []
            for text in docs["text"]:
                words = terms(text)
                known = [number for word in words if (number := asked.get(word)) is not None]
                sizes.append(len(words))
                held += known
                owners.append(len(known))
            owner = np.repeat(np.arange(len(docs)), owners)
            postings, times = np.unique(np.array(held, np.int64) * len(docs) + owner, return_counts=True)
            term = postings // len(docs)
            present, holders = np.unique(term, return_counts=True)
            yield pd.DataFrame(
                {
                    "keys": [packed(docs["key"].to_numpy(np.int64).view(np.uint64))],
                    "sizes": [packed(np.array(sizes))],
                    "terms": [packed(term, rising=True)],
                    "documents": [packed(postings % len(docs))],
                    "times": [packed(times)],
                    "n_documents": [int(np.count_nonzero(sizes))],
                    "n_terms": [int(np.sum(sizes))],
                    "asked": [present],
                    "found": [holders],
                }
            )

    return index


class _Best:
    """The k best documents seen so far for one query; equal scores by rising key."""

    def __init__(self, k: int):
        self.k, self.scores, self.keys = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.concatenate([self.scores, scores]), np.concatenate([self.keys, keys])
        order = np.lexsort((keys, -scores))[: self.k]
        self.scores, self.keys = scores[order], keys[order]

    def bar(self) -> int:
        """What a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _accumulate(lists: list[tuple[np.ndarray, np.ndarray]], scores: np.ndarray, bar: int, k: int) -> int:
    """Add up the scores of one query's documents; returns what the best k reach at least.

    ``lists`` has the documents and gains of each term, the rarest first.
    """
    most = [int(gains.max()) for _, gains in lists]
    left, growing = sum(most), True
    for (documents, gains), highest in zip(lists, most):
        growing = growing and left >= bar
        if growing:
            scores[documents] += gains
            bar = max(bar, _kth(scores, k))
        else:
            survive = scores[documents] > 0
            scores[documents[survive]] += gains[survive]
        left -= highest
    return bar


def _search(queries: list[list[int]], weights: np.ndarray, documents: int, total: int, k: int):
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Best(k) for _ in queries]
        for part in parts:
            for row in part.itertuples():
                keys, sizes = unpacked(row.keys).view(np.int64), unpacked(row.sizes).view(np.int64)
                holders, times = unpacked(row.documents).view(np.int64), unpacked(row.times).view(np.int64)
                term = unpacked(row.terms, rising=True).view(np.int64)
                damping = 10 + 90 * sizes * documents // total
                gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[holders]))
                gains[keys[holders] == NO_KEY] = 0
                cuts = np.searchsorted(term, np.arange(len(weights) + 1))
                lists = {t: (holders[a:b], gains[a:b]) for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b}
                scores = np.zeros(len(keys), np.int64)
                for query, top in zip(queries, best):
                    scores[:] = 0
                    bar = _accumulate([lists[t] for t in query if t in lists], scores, top.bar(), k)
                    good = np.flatnonzero(scores >= max(bar, 1))
                    top.add(scores[good], keys[good])
        for number, top in enumerate(best):
            if len(top.keys):
                yield pd.DataFrame({"query": number, "key": top.keys, "score": top.scores})

    return search


def _pass(rows: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """The best k documents for each query, by the query's place in the list."""
    asked = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    index = stored(rows.mapInPandas(_index(asked), INDEX), "search-index")
    size = index.agg(F.sum("n_documents").alias("documents"), F.sum("n_terms").alias("terms")).first()
    documents, total = size["documents"] or 0, max(1, size["terms"] or 0)
    pairs = index.select(F.explode(F.arrays_zip("asked", "found")).alias("p")).groupBy("p.asked").agg(F.sum("p.found").alias("n"))
    holders = dict.fromkeys(asked.values(), 0) | {r["asked"]: r["n"] for r in pairs.collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in asked.values()], np.int64)
    rarest_first = [sorted((asked[t] for t in query), key=lambda t: (holders[t], t)) for query in queries]
    found = index.select("keys", "sizes", "terms", "documents", "times").mapInPandas(
        _search(rarest_first, weights, documents, total, k), "query int, key long, score long"
    )
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: query_key, rank, key and score.

    Terms are runs of digits, ASCII letters and all characters beyond ASCII;
    A-Z are lower-cased. A term's repeats count in the document, not in the
    query. Equal scores rank by rising key, and a document without any of the
    terms is never returned. A NULL text has no terms. Keys of documents are
    integers; a document without a key counts in the statistics but isn't
    returned. Each row of ``queries`` is a query of its own, also one without a
    key or with the key of another.
    """
    rows = docs.select(F.coalesce(F.col(key), F.lit(NO_KEY)).cast("long").alias("key"), text_or_empty(text).alias("text"))
    kind = docs.schema[key].dataType
    names = queries.select(F.col(query_key).alias("name"), text_or_empty(query_text).alias("text"))
    name_type = names.schema["name"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"name {name_type}, rank int, key long, score long")
    source = names.toLocalIterator()
    while group := list(islice(source, QUERIES_PER_PASS)):
        best = _pass(rows, [set(terms(q["text"])) for q in group], k)
        named = docs.sparkSession.createDataFrame([(n, q["name"]) for n, q in enumerate(group)], f"query int, name {name_type}")
        result = result.unionByName(best.join(named, on="query").select("name", "rank", "key", "score"))
    return result.select(F.col("name").alias(query_key), "rank", F.col("key").cast(kind).alias(key), "score")
