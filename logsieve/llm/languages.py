"""Tell the language of a text from its words, and from pieces of the words it does not know.

A word that the model knows scores by its logarithmic frequency in each
language. Any other word is cut into pieces of five characters, its edges
marked; if none of them is known, into pieces of four, and so on down to single
characters. The language with the highest sum wins.

The frequencies are learned from labelled texts. Counting is distributed, and
at most ``ROWS_PER_LANGUAGE`` texts of each language take part, so that learning
costs the same for a small corpus and a vast one. The model keeps the most
frequent words and pieces and so stays small enough to send to every task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import text_or_empty

#: About how many labelled texts of each language the model learns from.
ROWS_PER_LANGUAGE = 10_000

#: Languages learned, the most frequent ones, and entries of the model, shared equally by language and size of piece.
MAX_LANGUAGES = 100
MAX_ENTRIES = 600_000

#: Sizes of pieces, the longest first. Size 0 stands for whole words.
SIZES = (5, 4, 3, 2, 1)

#: Counts tasks hold before they pass them on.
HELD = 1_000_000

UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    return _WORDS.findall(text.lower())


def pieces(word: str, size: int) -> list[str]:
    """All pieces of ``size`` characters of a word whose edges are marked by blanks."""
    marked = f" {word} " if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each language has each word and piece, in several portions."""
    held: dict[str, Counter] = {}

    def portion() -> pd.DataFrame:
        rows = []
        for lang, known in held.items():
            rows += [(lang, 0, word, n) for word, n in known.items()]
            for size in SIZES:
                found: Counter = Counter()
                for word, n in known.items():
                    for piece in pieces(word, size):
                        found[piece] += n
                rows += [(lang, size, piece, n) for piece, n in found.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["lang", "size", "entry", "n"])

    for part in parts:
        for lang, text in zip(part["lang"], part["text"]):
            held.setdefault(lang, Counter()).update(words(text))
            if sum(map(len, held.values())) > HELD:
                yield portion()
    yield portion()


@dataclass
class Model:
    """Logarithmic frequency of words and pieces, a column per language."""

    languages: list[str]
    #: For words (size 0) and each size of piece, the row of each entry in ``scores``.
    rows: dict[int, dict[str, int]]
    scores: np.ndarray

    def lookup(self, word: str) -> tuple[int, ...]:
        """Rows whose mean scores the word: its own, or those of the longest known pieces."""
        row = self.rows[0].get(word)
        if row is not None:
            return (row,)
        for size in SIZES:
            known = self.rows[size]
            found = tuple(known[p] for p in pieces(word, size) if p in known)
            if found:
                return found
        return ()

    def judge(self, text: str) -> tuple[str, float]:
        """The likeliest language of a text and its probability among the learned ones."""
        used, weights = [], []
        for word, n in Counter(words(text)).items():
            rows = self.lookup(word)
            if rows:
                used += rows
                weights += [n / len(rows)] * len(rows)
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sums = np.array(weights) @ self.scores[used] if used else np.zeros(len(self.languages))
        chances = np.exp(sums - sums.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Model:
    """Learn from all rows that have a label, or a fixed choice of them where a language has very many.

    The choice depends on a row's key and text alone, so it is the same in
    every run. A NULL text counts as empty.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text"), F.xxhash64(key, text).alias("chance")
    )
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return Model([], {size: {} for size in (0, *SIZES)}, np.zeros((0, 0)))
    steps = 1_000_000
    share = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], -(-ROWS_PER_LANGUAGE * steps // r["n"]))])
    chosen = rows.where(F.pmod("chance", F.lit(steps)) < F.element_at(share, F.col("lang"))).drop("chance")
    counts = (
        chosen.mapInPandas(_count, "lang string, size int, entry string, n long")
        .groupBy("lang", "size", "entry")
        .agg(F.sum("n").alias("n"))
    )
    room = MAX_ENTRIES // (len(sizes) * (1 + len(SIZES)))
    frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
    kept = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= room).drop("place").toPandas()
    return _model(sorted(r["lang"] for r in sizes), kept)


def _model(languages: list[str], counts: pd.DataFrame) -> Model:
    column = {lang: i for i, lang in enumerate(languages)}
    rows, scores, first = {}, [], 0
    for size in (0, *SIZES):
        part = counts[counts["size"] == size]
        entries = sorted(set(part["entry"]))
        rows[size] = {entry: first + i for i, entry in enumerate(entries)}
        first += len(entries)
        table = np.full((len(entries), len(languages)), 0.5)
        np.add.at(table, ([rows[size][e] - first + len(entries) for e in part["entry"]], part["lang"].map(column).to_numpy(int)), part["n"])
        scores.append(np.log(table / table.sum(axis=0)) if len(entries) else table)
    return Model(languages, rows, np.concatenate(scores).astype(np.float32))


def predict(text: Column, model: Model) -> Column:
    """A struct of ``lang``, one of the learned languages, and ``score``, its probability.

    The whole text is judged. A text that is NULL or holds no letter, and any
    text if no language was learned, gives "und" with score 0.
    """
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.judge(t or "") for t in texts], columns=["lang", "score"])

    return F.pandas_udf(judge, "lang string, score double")(text)
