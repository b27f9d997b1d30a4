"""Whole licence texts, compared with a plain search over every block. All documents are made up for the tests."""

import math
import random

import pytest

from logsieve.llm import licenses
from logsieve.llm.licence_texts import MIT, TEXTS

RNG = random.Random(9)
OTHER = ["".join(RNG.choice("uvwxyz") for _ in range(5)) for _ in range(200)]


def words(text):
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def contained(text):
    """Labels and containment by trying every licence text on every block."""
    run, best = words(text), {}
    for start in range(0, max(len(run) - licenses.STRETCH, 1), licenses.STRETCH):
        block = set(run[start : start + 2 * licenses.STRETCH])
        for licence, label in TEXTS:
            tokens = set(words(licence))
            if len(tokens & block) >= math.ceil(licenses.CONTAINMENT * len(tokens)):
                best[label] = max(best.get(label, 0), len(tokens & block) / len(tokens))
    return best


def altered(licence, lost):
    """The licence without a share of its distinct words, wrapped as a comment, somewhere in other text."""
    gone = set(RNG.sample(sorted(set(words(licence))), int(lost * len(set(words(licence))))))
    kept = [w.upper() if RNG.random() < 0.3 else w for w in words(licence) if w not in gone]
    lines = ["# " + " ".join(kept[i : i + 9]) for i in range(0, len(kept), 9)]
    around = [" ".join(RNG.choices(OTHER, k=RNG.choice([0, 5, 300, 1100]))) for _ in range(2)]
    return f"{around[0]}\n" + "\n".join(lines) + f"\n{around[1]}"


@pytest.fixture(scope="module")
def texts():
    rows = [altered(licence, lost) for licence, _ in TEXTS for lost in (0, 0.05, 0.09, 0.11, 0.2)]
    rows += [MIT * 8, " ".join(RNG.choices(words(MIT), k=40)), TEXTS[3][0] + TEXTS[4][0], "", " ".join(OTHER)]
    return rows


def test_licence_texts_are_those_that_some_block_contains(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = {label for _, label in TEXTS}
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    for k, text in enumerate(texts):
        best = contained(text)
        assert set(found[k]["labels"].split(",")) & names == set(best), text[:80]
        assert found[k]["score"] >= max(best.values(), default=0)
    whole = [i for i in range(0, 5 * len(TEXTS), 5)]
    assert all(label in found[i]["labels"].split(",") for i, (_, label) in zip(whole, TEXTS))


def test_each_row_is_judged_by_its_own_text(spark):
    rows = [(None, MIT), (None, "none"), (None, "Licensed under CC BY 4.0"), (7, MIT), (7, "other"), (7, None), (7, MIT)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = sorted((r["doc_id"] or 0, r["labels"]) for r in found)
    assert labels == [(0, ""), (0, "cc-by-4.0"), (0, "mit-grant,mit-text"), (7, ""), (7, ""), (7, "mit-grant,mit-text"), (7, "mit-grant,mit-text")]
