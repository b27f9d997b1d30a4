"""Find documents that contain benchmark items, also when slightly reworded.

Latent semantic retrieval narrows the search: texts are cut into passages, and
the passages' TF-IDF vectors over the benchmark's words are reduced by a
randomised singular value decomposition. Its sketch is a sum over passages, so
every task adds up its own share and only small matrices meet. Each benchmark
item is then compared with every passage of every document by cosine in the
reduced space; a long item is cut into passages too, and each is searched for.
Candidates are checked on the words of the whole item: the longest common
subsequence with the text around the passage must cover most of the item, and
so must that with the item's answer, its last sentence unless given.

Benchmark items are the queries. They are handled in blocks of a fixed number
of passages, so what is sent to the tasks is bounded by that and the longest item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import text_or_empty
from logsieve.llm.textarrays import blocks, word_hashes

#: Words in half a passage; passages overlap by half.
HALF = 16

#: Dimensions of the reduced space, and extra ones of its random sketch.
RANK, EXTRA = 128, 16

#: Passages of items searched for in one pass over the documents.
PASSAGES_PER_PASS = 2_000

#: Items up to this many words are searched for as a whole.
WHOLE_ITEM = 4 * HALF

#: The vocabulary takes from each passage of an item up to this many words, those found in the fewest items.
#: After the first few, words found in more than COMMON_SHARE of the items are left out.
TERMS_PER_ITEM, FIRST_TERMS, COMMON_SHARE = 12, 5, 0.02

#: A text's passage is compared with an item's if it has this many vocabulary words, or as many as the item's.
LEAST_TERMS = 3

#: Least cosine of a candidate, and least share of an item and of its answer found in order.
COSINE, OVERLAP, ANSWER_OVERLAP = 0.55, 0.6, 0.5

#: Characters of text handled at once.
CHUNK = 1_000_000


def words_of(text: str) -> np.ndarray:
    """Hashes of the text's words, lower-cased and without punctuation around them."""
    return word_hashes(_plain(text))[0]


_PUNCTUATION = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))


def _plain(text: str) -> bytes:
    return text.encode().lower().translate(_PUNCTUATION)


def _passages(words: np.ndarray) -> list[np.ndarray]:
    """The words of an item, a long one in passages of near equal length."""
    return [words] if len(words) <= WHOLE_ITEM else np.array_split(words, -(-len(words) // (2 * HALF)))


class Pattern:
    """A word sequence to be found in texts in order, though not necessarily in a row."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.places: dict[int, int] = {}  # the word's places as bits of an integer
        for i, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def share(self, text: list[int], least: float) -> float:
        """Length of the longest common subsequence against the pattern's, or 0 if below ``least``."""
        matches = [m for m in map(self.places.get, text) if m]
        if len(matches) < least * self.size:
            return 0.0
        full = row = (1 << self.size) - 1
        for match in matches:
            both = row & match
            row = ((row + both) | (row - both)) & full
        share = (self.size - row.bit_count()) / self.size
        return share if share >= least else 0.0


@dataclass
class Items:
    """One block of benchmark items: their passages, words, answers and topical terms."""

    ids: list[int]
    passages: list[np.ndarray]
    owners: np.ndarray  # the item of each passage
    patterns: list[Pattern]
    answers: list[Pattern]
    terms: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple[int, str, str | None]]) -> Items:
        words = [words_of(text) for _, text, _ in rows]
        answers = [Pattern(words_of(answer or re.split(r"[.?!\n]\s*(?=\S)", text.strip())[-1])) for _, text, answer in rows]
        every, counts = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        passages = [(i, passage) for i, item in enumerate(words) for passage in _passages(item)]
        terms = set()
        for _, passage in passages:
            own = np.unique(passage)
            shares = counts[np.searchsorted(every, own)] / len(rows)
            rare = np.argsort(shares, kind="stable")[:TERMS_PER_ITEM]
            terms.update(own[[t for n, t in enumerate(rare) if n < FIRST_TERMS or shares[t] <= COMMON_SHARE]].tolist())
        return cls(
            [r[0] for r in rows], [p for _, p in passages], np.array([i for i, _ in passages]),
            [Pattern(w) for w in words], answers, np.array(sorted(terms), np.uint64),
        )


class Chunks:
    """Word sequences of a few documents and where the items' terms occur in them."""

    def __init__(self, docs: pd.DataFrame, terms: np.ndarray):
        raw = [_plain(t) + b" " for t in docs["text"]]
        self.keys = docs["key"].to_numpy()
        self.words, starts, _ = word_hashes(b"".join(raw))
        self.edges = np.searchsorted(starts, np.cumsum([0, *map(len, raw)]))
        place = np.minimum(np.searchsorted(terms, self.words), len(terms) - 1)
        self.at = np.flatnonzero(terms[place] == self.words)
        self.term = place[self.at]
        self.doc = np.searchsorted(self.edges, self.at, side="right") - 1
        # Half passages are numbered through, with a gap between documents.
        sizes = np.diff(self.edges) // HALF + 2
        self.first_half = np.concatenate([[0], np.cumsum(sizes)])
        self.half = self.first_half[self.doc] + (self.at - self.edges[self.doc]) // HALF


def _chunks(parts: Iterator[pd.DataFrame], terms: np.ndarray) -> Iterator[Chunks]:
    for docs in blocks(parts, CHUNK):
        yield Chunks(docs, terms)


def _sums(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows of each group; groups must be sorted."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(first, len(groups)))
    sums = values[first]
    small = sizes <= 64
    for k in range(1, int(sizes[small].max(initial=1))):  # the k-th rows of all small groups at once
        more = np.flatnonzero(small & (sizes > k))
        sums[more] += values[first[more] + k]
    for g in np.flatnonzero(~small):
        sums[g] = values[first[g] : first[g] + sizes[g]].sum(axis=0)
    return groups[first], sums


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each term occurs, and last the number of documents."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms) + 1, dtype=np.int64)
        for chunk in _chunks(parts, terms):
            seen = np.unique(chunk.doc.astype(np.int64) * len(terms) + chunk.term) % len(terms)
            total[:-1] += np.bincount(seen, minlength=len(terms))
            total[-1] += len(chunk.keys)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "n": total[found]})

    out = np.zeros(len(terms) + 1)
    for row in docs.mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def latent_space(docs: DataFrame, terms: np.ndarray, idf: np.ndarray, seed: int = 11) -> np.ndarray:
    """Right singular vectors (terms x rank) of the passages' TF-IDF matrix A.

    One pass gives Y = A'A R for a random R. The matrix A'A is then
    approximated by Y (R'Y)^-1 Y', whose eigenvectors are returned.
    """
    width = min(RANK + EXTRA, len(terms))
    random = np.random.default_rng(seed).normal(size=(len(terms), width)).astype(np.float32)

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(terms), width), dtype=np.float32)
        for chunk in _chunks(parts, terms):
            if not len(chunk.at):
                continue
            weight = idf[chunk.term]
            halves, norms = _sums(weight**2, chunk.half)
            weight = (weight / np.sqrt(norms)[np.searchsorted(halves, chunk.half)]).astype(np.float32)[:, None]
            _, passages = _sums(weight * random[chunk.term], chunk.half)
            back = weight * passages[np.searchsorted(halves, chunk.half)]
            order = np.argsort(chunk.term, kind="stable")
            found, sums = _sums(back[order], chunk.term[order])
            total[found] += sums
        found = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"term": found, "row": pd.Series(list(total[found].astype(np.float64)), dtype=object)})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(terms), width))
        for part in parts:
            np.add.at(total, part["term"].to_numpy(), np.stack(part["row"]) if len(part) else np.zeros((0, width)))
        found = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"term": found, "row": pd.Series(list(total[found]), dtype=object)})

    kind = "term int, row array<double>"
    # Rows of one term meet in one task, which keeps a running sum.
    summed = docs.mapInPandas(sketch, kind).repartition(16, "term").mapInPandas(add, kind)
    y = np.zeros((len(terms), width))
    for row in summed.collect():  # one row per term
        y[row["term"]] = row["row"]
    core = random.astype(float).T @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(initial=0) * 1e-9, 1e-12)
    left, _, _ = np.linalg.svd(y @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left[:, :RANK]


def _search(items: Items, space: np.ndarray):
    """space: terms x rank, weighted by IDF."""
    vectors = np.zeros((len(items.passages), space.shape[1]), dtype=np.float32)
    needed = np.zeros(len(items.passages), dtype=int)
    for i, words in enumerate(items.passages):
        place = np.minimum(np.searchsorted(items.terms, words), len(items.terms) - 1)
        own = place[items.terms[place] == words]
        vectors[i] = space[own].sum(axis=0)
        needed[i] = min(LEAST_TERMS, len(own))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(parts, items.terms):
            if not len(chunk.at):
                continue
            halves, sums = _sums(space[chunk.term], chunk.half)
            _, terms = _sums(np.ones(len(chunk.half), dtype=int), chunk.half)
            # A passage is a half with the next one; the gaps keep documents apart.
            follows = np.concatenate([halves[1:] == halves[:-1] + 1, [False]])
            sums[follows] += sums[np.flatnonzero(follows) + 1]
            terms[follows] += terms[np.flatnonzero(follows) + 1]
            full = terms >= needed.min()
            halves, sums, terms = halves[full], sums[full], terms[full]
            sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for at in range(0, len(sums), 4_096):
                cosines = sums[at : at + 4_096] @ vectors.T
                for p, q in zip(*np.nonzero((cosines >= COSINE) & (terms[at : at + 4_096, None] >= needed))):
                    half, i = halves[at + p], int(items.owners[q])
                    doc = int(np.searchsorted(chunk.first_half, half, side="right")) - 1
                    if (doc, i) in found:
                        continue
                    size = items.patterns[i].size
                    start = chunk.edges[doc] + (half - chunk.first_half[doc]) * HALF
                    text = chunk.words[max(chunk.edges[doc], start - size) : min(chunk.edges[doc + 1], start + 2 * HALF + size)].tolist()
                    overlap = items.patterns[i].share(text, OVERLAP)
                    if overlap and items.answers[i].share(text, ANSWER_OVERLAP):
                        found[doc, i] = overlap, float(cosines[p, q])
            yield pd.DataFrame(
                [(chunk.keys[d], items.ids[i], *scores) for (d, i), scores in found.items()],
                columns=["key", "item_id", "overlap", "cosine"],
            )

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, overlap, cosine) for each document that contains a benchmark item.

    ``benchmark`` has item_id, text and possibly answer. Items without words,
    documents without a key, and NULL texts match nothing. Keys must be
    integers; rows that repeat a key give a line each.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = benchmark.where("text is not null and item_id is not null").select("item_id", "text", answer.alias("answer")).distinct()
    passes: dict[int, list] = {}
    n = 0
    for item in asked.orderBy("item_id", "text").toLocalIterator():
        if len(words := words_of(item["text"])):
            passes.setdefault(n // PASSAGES_PER_PASS, []).append(tuple(item))
            n += len(_passages(words))
    kind = "key long, item_id long, overlap double, cosine double"
    found = spark.createDataFrame([], kind)
    for block in passes.values():
        items = Items.read(block)
        if not len(items.terms):
            continue
        counts = document_frequencies(rows, items.terms)
        idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
        space = latent_space(rows, items.terms, idf)
        found = found.union(rows.mapInPandas(_search(items, (space * idf[:, None]).astype(np.float32)), kind))
    return found.select(F.col("key").alias(key), "item_id", "overlap", "cosine")
