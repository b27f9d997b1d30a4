"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is halved until a part is short, the parts are encoded on their own,
and neighbours are joined on the way up. Encoding is a monoid up to the join:
only tokens near the seam can differ from those of the undivided text. The
join widens a window around the seam until both its ends lie where a blank
follows a character that is no white space. No token of the undivided text
crosses such a place: a blank can only be the first character of a piece of
the split pattern, and pieces are encoded separately. Hence everything
outside the window is final, and only the window is encoded again.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary
column, which Spark can hash, measure and store without Python.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits a text into pieces before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text part that is encoded without halving it further.
LEAF = 16_384

#: A blank after a character that is no white space: no piece spans it.
SEAM = re.compile(r"(?<=\S)[ \n]")


def read_ranks(path: str) -> bytes:
    """The rank file, read on the driver; it has about a megabyte."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Codec:
    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = LEAF):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.leaf = leaf
        self.base = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.widths = np.array([len(t) for t in self.tokens])

    def _plain(self, text: str) -> np.ndarray:
        return self.base.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, equal to those of encoding it in one piece."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        a, b = self._window(text, start, middle, end)
        keep = len(left) - self._count(left[::-1], text[a:middle])
        skip = self._count(right, text[middle:b])
        return np.concatenate([left[:keep], self._plain(text[a:b]), right[skip:]])

    @staticmethod
    def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
        """The smallest doubling window around the seam with settled ends."""
        width, a = 32, None
        while a is None:
            low = max(start, middle - width)
            places = [m.start() for m in SEAM.finditer(text, low + 1, middle)]
            a = places[-1] if places else start if low == start else None
            width *= 2
        after = SEAM.search(text, middle, end)
        return a, after.start() if after else end

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up the bytes of the text."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.widths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> Codec:
    return Codec(ranks, pattern)


def encode(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """Packed token ids of a text column; NULL stays NULL, an empty text has no ids."""

    @F.pandas_udf("binary")
    def packed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks, pattern)
        for texts in parts:
            yield texts.map(lambda t: None if t is None else codec.encode(t).astype("<u4").tobytes())

    return packed(text)


def decode(ids: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """UTF-8 bytes of packed token ids; NULL stays NULL."""

    @F.pandas_udf("binary")
    def joined(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks, pattern)
        for packed in parts:
            yield packed.map(lambda b: None if b is None else codec.decode(np.frombuffer(b, "<u4")))

    return joined(ids)


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """The rows with ``ids`` (packed) and ``decoded`` (bytes); a NULL text counts as empty.

    Both come from one Python step, so a task needs one Python process, not two.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def coded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks, pattern)
        for texts in parts:
            ids = texts.map(lambda t: codec.encode(t).astype("<u4").tobytes())
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(lambda b: codec.decode(np.frombuffer(b, "<u4")))})

    both = docs.withColumn("_coded", coded(F.coalesce(F.col(text), F.lit(""))))
    return both.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
