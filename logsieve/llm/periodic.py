"""Find periodic runs of words and collapse each to its first period.

A run is a stretch of consecutive words that repeats with a smallest period q
and that no neighbouring word extends: machine-made lists, stuck generators and
pasted menus look like this. Runs of at least four periods count.

Every run contains a Lyndon word of length q that starts where one of two
orders of the text's suffixes steps down (or up), so there are at most two
candidates per position. A suffix tree, built by Ukkonen's algorithm, gives the
order of the suffixes, and its Euler tour the depth at which any two of them
part, which is how far a candidate extends to the right. The tree of the
reversed text extends it to the left.

Trees are costly, so they are built only where runs can be: inside a run,
every three successive words occur at least three times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many periods, and at least this many words.
MIN_PERIODS = 4
MIN_WORDS = 6

RUN = "struct<start: long, length: long, period: long>"


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, for common-extension queries.

    A child below zero is the leaf of suffix ``~child``. An edge's label is
    read from the text, at ``start`` of an inner node or ``leaf`` of a suffix.
    """

    def __init__(self, text: list[int]):
        self.text = [*text, 0]
        self._build()
        self._tour()

    def _build(self) -> None:
        text = self.text
        children: list[dict[int, int]] = [{}]
        start, depth, link, leaf = [0], [0], [0], []
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                first = text[edge]
                child = children[node].get(first)
                if child is None:
                    children[node][first] = ~len(leaf)
                    leaf.append(i)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    if child >= 0:
                        size = depth[child] - depth[node]
                        if length >= size:
                            node, edge, length = child, edge + size, length - size
                            continue
                        at = start[child]
                    else:
                        at = leaf[~child]
                    if text[at + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(children)
                    children[node][first] = split
                    children.append({text[at + length]: child, symbol: ~len(leaf)})
                    start.append(at)
                    depth.append(depth[node] + length)
                    link.append(0)
                    if child >= 0:
                        start[child] = at + length
                    else:
                        leaf[~child] = at + length
                    leaf.append(i)
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.children, self.depth = children, depth

    def _tour(self) -> None:
        """Visit the leaves in order, noting how deep the tour rises between two of them."""
        children, depth = self.children, self.depth
        order, rises = [], []
        stack = [(0, 0)]
        while stack:
            node, rise = stack.pop()
            if node < 0:
                order.append(~node)
                rises.append(rise)
                continue
            below = sorted(children[node].items(), reverse=True)
            stack.extend([(child, depth[node]) for _, child in below[:-1]])
            stack.append((below[-1][1], rise))
        del self.children, self.depth
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # Lowest rise in every stretch of 1, 2, 4, ... leaves, so any stretch takes two lookups.
        self.lowest = [np.array(rises, np.int32)]
        while 2 ** len(self.lowest) <= len(order):
            last, half = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from i and from j, not equal, share at their start."""
        low = np.minimum(self.rank[i], self.rank[j]) + 1
        high = np.maximum(self.rank[i], self.rank[j]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        shared = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            rows = self.lowest[k]
            shared[at] = np.minimum(rows[low[at]], rows[high[at] - 2**k])
        return shared


def _next_lower(values: list[int]) -> list[int]:
    """For each place the next one with a lower value, or the end."""
    found, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def _runs_in(text: list[int]) -> np.ndarray:
    """All long runs of a text of positive numbers as rows of start, length and period."""
    n = len(text)
    tree = SuffixTree(text)
    rank = tree.rank[:n]
    i = np.concatenate([np.arange(n), np.arange(n)])
    j = np.array(_next_lower(rank.tolist()) + _next_lower((-rank).tolist()))
    i, j = i[j < n], j[j < n]
    right = tree.common(i, j)
    # The first Lyndon word of a run starts within its first period, so three periods follow.
    far = right >= 2 * (j - i)
    i, j, right = i[far], j[far], right[far]
    if not len(i):
        return np.zeros((0, 3), np.int64)
    left = SuffixTree(text[::-1]).common(n - i, n - j)
    runs = np.unique(np.column_stack([i - left, j + right - i + left, j - i]), axis=0)
    return runs[(runs[:, 1] >= MIN_PERIODS * runs[:, 2]) & (runs[:, 1] >= MIN_WORDS)]


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the text, as start and end, outside which no run can be."""
    todo, done = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        if end - start < MIN_WORDS:
            continue
        part = words[start:end]
        threes = part[:-2] * np.uint64(0x9E3779B97F4A7C15) + part[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + part[2:]
        _, which, counts = np.unique(threes, return_inverse=True, return_counts=True)
        often = np.concatenate([[False], counts[which] >= 3, [False]])
        if often[1:-1].all():
            done.append((start, end))
            continue
        edges = np.flatnonzero(often[1:] != often[:-1])
        todo += [(start + a, start + b + 2) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return sorted(done)


def find_runs(words: list[bytes]) -> np.ndarray:
    """All long runs of a text's words as rows of start, length and period, in this order."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = [np.zeros((0, 3), np.int64)]
    for start, end in _stretches(hashes):
        numbers: dict[bytes, int] = {}
        runs = _runs_in([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]])
        found.append(runs + [start, 0, 0])
    # Stretches may share up to two words, too few to hold the same run twice.
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats."""
    if not len(runs):
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the texts and pass the keys on untouched."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        sizes, listed, collapsed = [], [], []
        for text in batch.column(1):
            words = text.as_py().encode().split()
            runs = find_runs(words)
            sizes.append(len(words))
            listed.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
            collapsed.append(b" ".join(_collapse(words, runs)).decode())
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, runs and the collapsed text.

    Words are split at ASCII white space and numbered from 0; ``runs`` lists
    start, length and period of each run by start, then period. ``collapsed``
    joins by one space the words that lie in no run after its first period. A
    NULL text counts as empty. Rows are judged one by one, so missing and
    repeated keys and further columns do no harm; further columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    found = rows.mapInArrow(_scan, f"key {kind}, n_words long, runs array<{RUN}>, collapsed string")
    return found.withColumnRenamed("key", key)
