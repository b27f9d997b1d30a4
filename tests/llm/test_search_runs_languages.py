"""Ranked search, periodic runs and language prediction against plain statements of their results.

All texts are made up here. They include NULL and empty texts, copies, ties,
missing and repeated keys, and extra columns whose names the operators use.
"""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from logsieve.llm import jobs, languages, periodic, search

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefg") for _ in range(RNG.randint(1, 4))) for _ in range(120)]
BIG = 2**53 + 1


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


COPY = prose(30)
TEXTS = [None, "", " \n\t", "...", "Ünder-ünder x", COPY, COPY, COPY, COPY.upper(), prose(4000), *[prose(RNG.randint(1, 80)) for _ in range(60)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG + i, t, i, "k") for i, t in enumerate(TEXTS)] + [(None, COPY, 1, "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, key string").repartition(3)


# -- search -----------------------------------------------------------------------
def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, query, k):
    """Every document scored for one query, straight from the definition."""
    counts = [(key, collections.Counter(terms(text))) for key, text in documents]
    filled = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    scores = []
    for key, c in counts:
        damping = 10 + 90 * sum(c.values()) * filled // max(1, total)
        score = 0
        for term in set(terms(query)):
            holders = sum(1 for _, other in counts if other[term])
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders + 1)))
            score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * damping))
        if score > 0 and key is not None:
            scores.append((-score, key))
    return [(rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]


QUERIES = [(1, COPY), (2, prose(8)), (2, prose(5)), (None, "ünder"), (3, None), (4, "nowhereelse"), (5, COPY + " " + prose(60))]


@pytest.mark.parametrize("block", [8_000_000, 500])
def test_search_finds_the_best_documents_of_all(spark, docs, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 4)
    queries = spark.createDataFrame([(*q, 0) for q in QUERIES], "item_id int, text string, rank int")
    found = search.search(docs, queries, k=3)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    documents = [(r["doc_id"], r["text"]) for r in docs.collect()]
    want = [(item, *row) for item, text in QUERIES for row in ranked(documents, text, 3)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_no_accumulators_are_made_once_they_cannot_matter():
    """Of the common term's documents only the one that already has a score goes on."""
    scores = search.np.zeros(6, search.np.int64)
    rare = (search.np.array([2]), search.np.array([50]))
    common = (search.np.arange(6), search.np.full(6, 7))
    assert search._accumulate([rare, common], scores, 1, 1) == 50
    assert scores.tolist() == [0, 0, 57, 0, 0, 0]


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0


# -- periodic runs ----------------------------------------------------------------
def all_runs(words):
    """Every run found by trying every period."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(6, 4 * period):
                run = words[i : i + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * 8)[: rng.randint(1, 8 * len(unit))]
    return words


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        words = [w.encode() for w in repetitive(rng)]
        assert [tuple(r) for r in periodic.find_runs(words).tolist()] == all_runs(words)


def test_text_is_collapsed_to_first_periods(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a\x0bb　c " * 9, "é " * 6, "x " * 5, *[" ".join(repetitive(rng)) for _ in range(40)]]
    rows = [(BIG + i // 2 if i else None, t, "r") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    want = []
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeated)))
    got = [(r[0], r[1], [tuple(run) for run in r[2]], r[3]) for r in periodic.collapse_runs(frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic.collapse_runs(frame.limit(0)).count() == 0


def test_strongest_run_is_reported(spark):
    text = "a b " * 4 + "x " + "c " * 9 + "y " + "d e " * 9
    row = jobs.collapsed_documents(spark.createDataFrame([(1, text), (2, "no run here")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0]["n_runs"], row[0]["start"], row[0]["length"], row[0]["period"], row[0]["exponent_milli"]) == (3, 9, 9, 1, 9000)
    assert (row[1]["n_runs"], row[1]["start"], row[1]["exponent_milli"]) == (0, None, None)


# -- languages --------------------------------------------------------------------
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "ñe", "el", "os"]}


def speech(lang, rng, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [(i, speech(lang, rng, 30), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    return languages.fit(spark.createDataFrame([*rows, (None, None, "aa"), (1, "zz", None)], "doc_id long, text string, lang string"))


def test_languages_of_new_texts(spark, model):
    rng = random.Random(8)
    rows = [(lang, speech(lang, rng, n)) for lang in SYLLABLES for n in (3, 40, 5000)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    judged = frame.select("lang", languages.predict(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in judged)


def test_unknown_words_fall_back_to_ever_shorter_pieces(model):
    pieces = {row: (size, entry) for size, rows in model.rows.items() for entry, row in rows.items()}
    level = lambda word: {pieces[r] for r in model.lookup(word)}
    assert level("ka") == {(0, "ka")}
    assert {size for size, _ in level("karomitukaromitukaromitu")} == {5}
    assert level("qka") == {(3, "ka ")}
    assert level("qñq") == {(1, "ñ")}
    assert level("qqq") == set()


def test_texts_without_letters_have_no_language(model):
    for text in ("", "123 ²³ ...", "\n"):
        assert model.judge(text) == ("und", 0.0)
    assert model.judge("日本語")[0] in SYLLABLES


def test_nothing_learned_from_an_empty_table(spark):
    empty = languages.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert empty.judge("some words") == ("und", 0.0)
