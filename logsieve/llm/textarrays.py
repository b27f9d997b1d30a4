"""Texts as numpy arrays: hashes of all words at once, and compact packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard

BASE = 0x9E3779B97F4A7C15

_blank = np.zeros(256, dtype=bool)
_blank[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2^64, to the powers 0 to size - 1."""
    if len(_powers["up"]) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """Hashes of any byte ranges of a text, equal for equal ranges wherever they lie."""

    def __init__(self, text: np.ndarray):
        up, self.down = _power(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each range of ``size`` bytes."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word; blanks are the six ASCII ones."""
    text = np.frombuffer(raw, np.uint8)
    word = np.concatenate([[False], ~_blank[text], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    return RangeHashes(text).of(starts, ends), starts, ends


def blocks(parts: Iterator[pd.DataFrame], size: int, text: str = "text") -> Iterator[pd.DataFrame]:
    """Regroup the rows of a task into frames of at least ``size`` characters, but for the last."""
    kept, held = [], 0
    for part in parts:
        lengths = part[text].str.len().fillna(0).to_numpy()
        groups = ((held + np.cumsum(lengths) - lengths) // size).astype(int)
        for group in np.unique(groups):
            rows = part[groups == group]
            if kept and group:
                yield pd.concat(kept, ignore_index=True)
                kept = []
            kept.append(rows)
        held = int(held + lengths.sum()) % size if len(part) else held
    if kept:
        yield pd.concat(kept, ignore_index=True)


def packed(values: np.ndarray, rising: bool = False) -> bytes:
    """A 64-bit array as compressed byte planes; of ``rising`` values the steps are kept."""
    values = values.astype(np.uint64)
    if rising and len(values):
        values = np.concatenate([values[:1], values[1:] - values[:-1]])
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if rising else values
