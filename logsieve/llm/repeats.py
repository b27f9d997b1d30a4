"""Remove long byte strings that an earlier document already has.

Every string of ``LENGTH`` bytes is keyed by the smallest hash of the 8-byte
strings in it. Neighbouring strings mostly share that key, so a text falls
into segments, and equal strings of any two documents lie in segments of one
key. Segments are dealt to tasks by key. Copies of a whole segment are merged,
first in each block of documents, so a passage that many documents share
reaches a task once per block.

Segments that overlap others in part are left to a run-length index: the
Burrows-Wheeler transform of their text, compressed to runs of equal letters,
with the text positions of both ends of each run. Repetitive text gives few
runs. Segments are streamed through the index from right to left, which gives
for each place the longest match in the indexed text (matching statistics) and
the index row where it stands. Rows that agree in ``LENGTH`` bytes know the
smallest document among them; a match this long of a smaller document than
the segment's own marks its bytes as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import text_or_empty
from logsieve.llm.textarrays import RangeHashes, blocks, mixed, packed, unpacked

#: Bytes a repeated string has at least.
LENGTH = 50

#: Bytes in the strings whose smallest hash is a segment's key.
SEED = 8

#: Characters in a block of documents, bytes handled at once, and text bytes for each task's share of keys.
BLOCK, CHUNK, SHARE = 16_000_000, 1_000_000, 6_000_000


class RunIndex:
    """Run-length index of a text whose parts end with a zero byte."""

    def __init__(self, text: np.ndarray, owners: np.ndarray, length: int = LENGTH):
        """``owners`` names the document of each byte."""
        self.text, self.length = text, length
        suffixes = self._sorted_suffixes(text)
        letters = text[suffixes - 1]
        self.starts = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]]))
        self.letters = letters[self.starts]
        ends = np.append(self.starts[1:], len(text)) - 1
        self.first_at, self.last_at = suffixes[self.starts], suffixes[ends]
        # The row of a suffix grown by its run's letter: runs of smaller letters, then earlier runs of the same.
        order = np.argsort(self.letters, kind="stable")
        sizes = ends - self.starts + 1
        self.targets = np.empty(len(order), np.int64)
        self.targets[order] = np.cumsum(sizes[order]) - sizes[order]
        self.by_letter, self.letter_edges = order, np.searchsorted(self.letters[order], np.arange(257))
        self.letter_runs = self.letters[order].astype(np.int64) * len(order) + order
        new = np.concatenate([[True], ~self._agree(suffixes[1:], suffixes[:-1])])
        self.contexts = np.flatnonzero(new)
        self.smallest = np.minimum.reduceat(owners[suffixes], self.contexts)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffixes of the text, read as a ring, by doubling the compared length."""
        n = len(text)
        ring = np.concatenate([text, np.resize(text, 8)])
        rank = np.zeros(n, np.uint64)
        for k in range(8):
            rank = (rank << np.uint64(8)) | ring[k : k + n].astype(np.uint64)
        width = 8
        while True:
            order = np.argsort(rank)
            sorted_ = rank[order]
            level = np.cumsum(np.concatenate([[0], sorted_[1:] != sorted_[:-1]]))
            if level[-1] == n - 1 or width >= n:
                return order
            rank = np.empty(n, np.uint64)
            rank[order] = level
            rank = rank * np.uint64(n) + np.roll(rank, -(width % n))
            width *= 2

    def _agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two places of the text start with the same ``length`` bytes of one part."""
        n = len(self.text)
        ring = np.concatenate([self.text, np.resize(self.text, self.length + 8)])
        eights = np.ndarray(n + self.length, "<u8", ring, strides=(1,))
        # Eight bytes at a time; the last eight overlap those before.
        places = [*range(0, self.length - 7, 8), max(0, self.length - 8)]
        mask = np.uint64(2 ** (8 * min(8, self.length)) - 1)
        part_end = np.minimum.accumulate(np.where(self.text == 0, np.arange(n), n)[::-1])[::-1]
        same = part_end[a] - a >= self.length
        for k in places:
            left = np.flatnonzero(same)
            same[left] = (eights[a[left] + k] ^ eights[b[left] + k]) & mask == 0
        return same

    def _run(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, rows, side="right") - 1

    def statistics(self, pattern: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of the patterns: length of its longest match, up to the pattern's end, and a row it stands in.

        The patterns are the ranges of ``pattern``, all read backwards in step.
        """
        lengths, rows_at = np.zeros(len(pattern), np.int64), np.zeros(len(pattern), np.int64)
        rows, matched = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        active, place = np.arange(len(starts)), ends - 1
        while len(active := active[place[active] >= starts[active]]):
            at, row = place[active], rows[active]
            letter, run = pattern[at], self._run(row)
            follows = self.letters[run] == letter
            row = np.where(follows, self.targets[run] + row - self.starts[run], row)
            size = matched[active] + 1
            if not follows.all():
                off = np.flatnonzero(~follows)
                row[off], size[off] = self._jump(pattern, at[off], run[off], letter[off], matched[active[off]])
            rows[active], matched[active] = row, size
            lengths[at], rows_at[at] = size, row
            place[active] -= 1
        return lengths, rows_at

    def _jump(self, pattern, at, run, letter, matched) -> tuple[np.ndarray, np.ndarray]:
        """Go on from the nearest run of the letter above or below, whichever matches longer."""
        low, high = self.letter_edges[letter], self.letter_edges[letter.astype(int) + 1]
        order = self.by_letter
        below = np.searchsorted(self.letter_runs, letter.astype(np.int64) * len(order) + run)
        best_row, best_size = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for candidate, last in ((below - 1, True), (below, False)):
            there = (candidate >= low) & (candidate < high)
            r = order[np.clip(candidate, 0, len(order) - 1)]
            text_at = self.last_at[r] if last else self.first_at[r]
            size = np.where(there, 1 + self._extent(pattern, at + 1, text_at, matched), 0)
            sizes = np.append(self.starts[1:], len(self.text))[r] - self.starts[r]
            row = self.targets[r] + (sizes - 1 if last else 0)
            better = size > best_size
            best_row, best_size = np.where(better, row, best_row), np.where(better, size, best_size)
        return best_row, best_size

    def _extent(self, pattern, at, text_at, most) -> np.ndarray:
        """How far pattern and text agree, up to ``most`` bytes."""
        size = np.zeros(len(at), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            k = size[going]
            same = pattern[at[going] + k] == self.text[(text_at[going] + k) % len(self.text)]
            going = going[same]
            size[going] += 1
            going = going[size[going] < most[going]]
        return size

    def owners(self, rows: np.ndarray) -> np.ndarray:
        """Smallest document that has the ``length`` bytes at which a row stands."""
        return self.smallest[np.searchsorted(self.contexts, rows, side="right") - 1]


def segments(text: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and end of the segments of documents that lie end to end in ``text``."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds = np.ndarray(len(text) - SEED + 1, "<u8", np.ascontiguousarray(text), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    seeds ^= seeds >> np.uint64(32)
    left, width = LENGTH - SEED + 1, 1
    while 2 * width <= left:
        seeds = np.minimum(seeds[:-width], seeds[width:])
        width *= 2
    if left > width:
        seeds = np.minimum(seeds[: width - left], seeds[left - width :])
    whole = np.ones(len(seeds) + 1, dtype=bool)
    whole[-1] = False
    for e in edges[1:-1]:
        whole[max(0, e - LENGTH + 1) : e] = False
    change = np.concatenate([[True], seeds[1:] != seeds[:-1], [True]])
    starts = np.flatnonzero(whole & (change | ~np.roll(whole, 1)))
    lasts = np.flatnonzero(whole[:-1] & (change[1:] | ~whole[1:]))
    return seeds[starts], starts, lasts + LENGTH


def _gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of a text end to end."""
    ends = np.cumsum(sizes)
    return text[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _firsts(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each segment's content, and whether its document is the smallest with it."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    order = np.argsort(hashes)
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    content = np.empty(len(order), np.int64)
    content[order] = np.cumsum(new) - 1
    return content, keys == np.minimum.reduceat(keys[order], np.flatnonzero(new))[content]


def _merged(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each document in order, touching ones merged."""
    if not len(keys):
        return keys, starts, ends
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], ends[order]
    change = np.concatenate([[True], keys[1:] != keys[:-1]])
    doc = np.cumsum(change)
    reach = np.maximum.accumulate(ends + doc * 2**40) - doc * 2**40
    first = np.flatnonzero(change | np.concatenate([[True], starts[1:] > reach[:-1]]))
    return keys[first], starts[first], reach[np.append(first[1:], len(reach)) - 1]


def _packed_marks(marks: tuple[np.ndarray, ...]) -> bytes:
    return packed(np.concatenate(marks).astype(np.int64).view(np.uint64))


def _unpacked_marks(rows: pd.Series) -> list[tuple[np.ndarray, ...]]:
    """Documents, starts and ends of each row's spans."""
    return [tuple(np.split(unpacked(row).view(np.int64), 3)) for row in rows]


def _together(marks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return _merged(*(np.concatenate(part) for part in zip(*marks)))


def _unite(found: pd.DataFrame) -> pd.DataFrame:
    """A row per document with all its spans."""
    keys, starts, ends = _together(_unpacked_marks(found["marks"]))
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    both = np.stack([starts, ends], axis=1)
    return pd.DataFrame({"key": keys[cuts], "spans": [part.tobytes() for part in np.split(both, cuts[1:])]})


def _deal(shares: int):
    """Segments of each block by the share that their key falls into; copies within the block are settled."""

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(parts, BLOCK):
            texts, found = [], []
            for docs in blocks(iter([block]), CHUNK):
                raw = [t.encode() for t in docs["text"]]
                edges = np.cumsum([0, *map(len, raw)])
                text = np.frombuffer(b"".join(raw), np.uint8)
                keys, starts, ends = segments(text, edges)
                doc = np.searchsorted(edges, starts, side="right") - 1
                found.append((np.full(len(keys), len(texts)), keys, RangeHashes(text).of(starts, ends), docs["key"].to_numpy()[doc], starts, starts - edges[doc], ends - starts))
                texts.append(text)
            chunk, keys, hashes, docs, starts, at, sizes = map(np.concatenate, zip(*found))
            _, first = _firsts(hashes, docs)
            settled = _merged(docs[~first], at[~first], (at + sizes)[~first])
            if len(settled[0]):
                yield pd.DataFrame({"share": [int(settled[0][0]) % shares], "text": [b""], "facts": [_packed_marks(settled)]})
            share = (mixed(keys) % np.uint64(shares)).astype(np.int64)
            order = np.flatnonzero(first)[np.argsort(share[first], kind="stable")]
            cuts = np.searchsorted(share[order], np.arange(shares + 1))
            pieces: list[list[np.ndarray]] = [[] for _ in range(shares)]
            for c, text in enumerate(texts):
                own = order[chunk[order] == c]
                data = _gather(text, starts[own], sizes[own])
                bytes_at = np.concatenate([[0], np.cumsum(sizes[own])])[np.searchsorted(share[own], np.arange(shares + 1))]
                for s in range(shares):
                    pieces[s].append(data[bytes_at[s] : bytes_at[s + 1]])
            compress = zstandard.ZstdCompressor(level=3).compress
            for s in range(shares):
                # The order within a share is by chunk, as the pieces are.
                rows = order[cuts[s] : cuts[s + 1]]
                rows = rows[np.argsort(chunk[rows], kind="stable")]
                if len(rows):
                    facts = np.concatenate([docs[rows], at[rows], sizes[rows]]).astype(np.int64).view(np.uint64)
                    yield pd.DataFrame({"share": [s], "text": [compress(np.concatenate(pieces[s]).tobytes())], "facts": [packed(facts)]})

    return deal


def _settle(groups: int):
    """Spans of one share's segments that a smaller document has, a row for each group of documents."""

    def settle(dealt: pd.DataFrame) -> pd.DataFrame:
        known = dealt["text"].str.len() == 0
        marks = _unpacked_marks(dealt["facts"][known])
        if not known.all():
            marks.append(_repeated(dealt[~known]))
        keys, starts, ends = _together(marks)
        group = keys % groups
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(group[order]) != 0])) if len(keys) else order
        parts = np.split(order, cuts[1:]) if len(keys) else []
        return pd.DataFrame({"group": [group[p[0]] for p in parts], "marks": [_packed_marks((keys[p], starts[p], ends[p])) for p in parts]})

    return settle


def _repeated(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Documents, starts and ends of what a smaller document has."""
    text = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(t), np.uint8) for t in rows["text"]])
    docs, at, sizes = (np.concatenate(x) for x in zip(*(np.split(unpacked(f).view(np.int64), 3) for f in rows["facts"])))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # Hashes of the segments and of all their strings, a part of the text at a time.
    hashes, strings, string_of = np.empty(len(sizes), np.uint64), [], []
    cuts = np.unique(np.searchsorted(ends, np.append(np.arange(CHUNK, len(text), CHUNK), len(text)), side="left") + 1)
    parts = list(zip([0, *cuts[:-1].tolist()], np.minimum(cuts, len(sizes)).tolist()))
    for a, b in parts:
        hashes[a:b] = RangeHashes(text[starts[a] : ends[b - 1]]).of(starts[a:b] - starts[a], ends[a:b] - starts[a])
    content, first = _firsts(hashes, docs)
    one = np.zeros(content.max() + 1, np.int64)
    one[content[first]] = np.flatnonzero(first)  # a segment of the smallest document for each content
    chosen = np.zeros(len(sizes), dtype=bool)
    chosen[one] = True
    for a, b in parts:
        part = np.flatnonzero(chosen[a:b]) + a
        windows = RangeHashes(text[starts[a] : ends[b - 1]]).windows(LENGTH)
        strings.append(_gather(windows, starts[part] - starts[a], sizes[part] - LENGTH + 1))
        string_of.append(np.repeat(part, sizes[part] - LENGTH + 1))
    every, string_of = np.concatenate(strings), np.concatenate(string_of)
    ordered = np.sort(every)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marks = [(docs[~first], at[~first], (at + sizes)[~first])]
    if len(again):
        # A table of low bits rules out most strings before the exact search.
        low = np.uint64(2**24 - 1)
        table = np.zeros(2**24, dtype=bool)
        table[again & low] = True
        likely = np.flatnonzero(table[every & low])
        place = np.minimum(np.searchsorted(again, every[likely]), len(again) - 1)
        found = np.unique(string_of[likely[again[place] == every[likely]]])
        marks.append(_partial(text, docs, at, starts, sizes, found, content, first))
    return _together(marks)


def _partial(text, docs, at, starts, sizes, overlapping, content, first) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that the overlapping segments share with smaller documents, found with the index."""
    size = sizes[overlapping]
    ends = np.cumsum(size + 1)
    joined = np.zeros(ends[-1], np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[ends - 1] = False
    # Zero bytes end a part, so those of the text are replaced by one that UTF-8 never has.
    data = _gather(text, starts[overlapping], size)
    joined[inside] = np.where(data == 0, 255, data)
    index = RunIndex(joined, np.repeat(docs[overlapping], size + 1))
    lengths, rows = index.statistics(joined, ends - size - 1, ends - 1)
    places = np.flatnonzero(lengths >= LENGTH)
    part = np.searchsorted(ends, places, side="right")
    known = index.owners(rows[places]) < docs[overlapping][part]
    places, part = places[known], part[known]
    offset = places - (ends - size - 1)[part]
    # The smallest document may have a content more than once; each place gets the same marks.
    order = np.argsort(content, kind="stable")
    order = order[first[order]]
    low = np.searchsorted(content[order], content[overlapping[part]], side="left")
    copies = np.searchsorted(content[order], content[overlapping[part]], side="right") - low
    rows = order[np.repeat(low - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
    begin = at[rows] + np.repeat(offset, copies)
    return docs[rows], begin, begin + LENGTH


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for documents with bytes to remove; spans are packed (start, end) pairs."""
    rows = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= LENGTH)).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shares = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE + 1
    found = rows.mapInPandas(_deal(shares), "share long, text binary, facts binary").groupBy("share").applyInPandas(_settle(shares), "group long, marks binary")
    return found.groupBy("group").applyInPandas(_unite, "key long, spans binary")


def _kept(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in parts:
        rows = []
        for text, found in zip(texts, spans):
            raw = text.encode()
            if found is None:
                rows.append((raw, 0))
                continue
            pairs = np.minimum(np.frombuffer(found, np.int64).reshape(-1, 2), len(raw))
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            edges = [0, *pairs.ravel().tolist(), len(raw)]
            rows.append((b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), len(pairs)))
        yield pd.DataFrame(rows, columns=["kept", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes, n_spans and ``kept``, the bytes that remain.

    Keys are integers and order the documents. Rows that repeat a key should be
    copies: what is found in one of them is removed at the same place in all. A
    row without a key keeps its text, a NULL text counts as empty.
    """
    spans = repeated_spans(docs, key, text).withColumnRenamed("key", "_key")
    rows = docs.select(F.col(key), text_or_empty(text).alias("text")).join(spans, on=F.col(key) == F.col("_key"), how="left")
    cut = F.pandas_udf(_kept, "kept binary, n_spans long")
    return rows.select(key, F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        key, "n_bytes", "cut.n_spans", "cut.kept"
    )
