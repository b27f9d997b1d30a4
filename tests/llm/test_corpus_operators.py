"""Every corpus operator against a plain statement of its result, on small rows made up for the tests.

The rows include NULL and empty texts, ties, copies, odd white space, texts
without any blank, and extra columns whose names the operators use inside.
"""

import base64
import collections
import hashlib
import io
import math
import random
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.llm import bpe, decontaminate, licenses, lm, quality, repeats, secrets, sharding, simhash, warc

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


SHARED = prose(40)
LONG = prose(3000)
TEXTS = [
    None, "", " \n\t", "one", "two words", LONG, LONG + " end", LONG, prose(80) + "\n" + SHARED, SHARED + " " + prose(60),
    "x" * 400, "x" * 170, "é　ß \x1c\x85 日本語  'S it's 123 ..\r\n", SHARED, SHARED.upper(), "a\x00b " + SHARED,
    *[prose(RNG.randint(5, 90)) for _ in range(30)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


KNOWN = {i * 3 + 1: t or "" for i, t in enumerate(TEXTS)}


def test_tokens_equal_those_of_the_undivided_text(docs, empty):
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    whole, halved = bpe.Codec(ranks), bpe.Codec(ranks, leaf=5)
    for text in KNOWN.values():
        ids = whole.base.encode_ordinary(text)
        assert halved.encode(text).tolist() == ids
        assert halved.decode(np.array(ids, "<u4")) == text.encode()
    found = by_id(bpe.round_trip(docs, ranks))
    assert {k: bytes(r["decoded"]).decode() for k, r in found.items()} == KNOWN
    assert bpe.round_trip(empty, ranks).count() == 0
    apart = docs.select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids")).withColumn("bytes", bpe.decode(F.col("ids"), ranks))
    assert all(r["ids"] == found[r["doc_id"]]["ids"] and r["bytes"] == found[r["doc_id"]]["decoded"]
               for r in apart.collect() if r["ids"] is not None)


def test_shards_take_equal_bytes_and_number_their_rows(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(KNOWN)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, 4).count() == 0
    sizes = np.random.default_rng(1).pareto(1.5, (5000, 1)) + 1
    packed = np.bincount(sharding.pack(np.hstack([sizes, sizes, np.ones_like(sizes)]), 8), sizes[:, 0])
    assert packed.max() <= max(1.001 * packed.mean(), sizes.max())


def test_one_text_with_most_rows_is_spread_over_shards(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    counts = [r["count"] for r in sharding.assign_shards(rows, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 6


def test_copies_that_fit_a_shard_stay_together(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 60, "copy").otherwise((F.col("id") / 2).cast("int").cast("string")).alias("text"))
    dealt = sharding.assign_shards(rows, 4).join(rows, on="doc_id").collect()
    homes, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in dealt:
        homes[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(dealt) == 400 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) <= 104


def test_every_near_pair_is_linked(spark, docs, empty):
    masks = simhash.covering_masks(3)
    for _ in range(300):
        bits = sum(1 << b for b in RNG.sample(range(64), 3))
        assert any(m & bits == 0 for m in masks)
    found = by_id(simhash.near_duplicates(docs))
    prints = {k: simhash.fingerprint_of(t) for k, t in KNOWN.items()}
    for k, r in found.items():
        assert r["fingerprint"] % 2**64 == prints[k]
        reach, new = {k}, {k}
        while new:
            new = {b for a in new for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3} - reach
            reach |= new
        assert r["component_id"] == min(reach)
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_without_a_key_link_their_neighbours(spark, monkeypatch):
    # Fingerprints made up for the test: the middle one is near both others, which are six bits apart.
    prints = F.when(F.col("text") == "low", F.lit(0)).when(F.col("text") == "middle", F.lit(7)).otherwise(F.lit(63))
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: prints.cast("long"))
    rows = [(9, "low"), (None, "middle"), (2**53 + 1, "high"), (9, "high"), (9, "low")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and {r["component_id"] for r in found} == {9}
    alone = simhash.near_duplicates(spark.createDataFrame([(None, "low"), (None, "middle")], "doc_id long, text string")).collect()
    assert [r["component_id"] for r in alone] == [None, None]


def test_a_dense_bucket_is_connected_without_all_pairs():
    values = np.unique(np.array([sum(1 << b for b in RNG.sample(range(12), 2)) for _ in range(300)], np.uint64))
    whole = simhash.forest(values, 3, 2**64 - 1)
    assert len(whole) == len(values) - 1


def test_archives_give_back_every_page(spark, monkeypatch):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 50, "<p>a</p>", "x\r\n\r\ny"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_round_trip(pages).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        raw = (h or "").encode()
        last = max(j for j, g in enumerate(html) if (g or "") == (h or ""))
        row = found[i]
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if last == i else ("revisit", last))
        assert last != i or bytes(row["payload"]) == raw
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_archives_of_pages_with_large_missing_and_repeated_ids(spark):
    big = 2**53
    rows = [(big + 1, "same"), (big + 2, "same"), (None, "same"), (None, "alone"), (5, "twice"), (5, "twice")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string").repartition(2)
    found = collections.Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in warc.archive_round_trip(pages).collect())
    assert found == {
        (big + 1, "revisit", big + 2): 1, (big + 2, "response", None): 1, (None, "revisit", big + 2): 1,
        (None, "response", None): 1, (5, "response", None): 2,
    }


def test_large_archives_have_a_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"a" * 100)
        package.writestr("second", b"b" * 50)
    directory = warc.ZipDirectory(out, len(out.getvalue()))
    assert directory.read(*directory.locate("second")) == b"b" * 50


def test_only_later_copies_of_long_strings_go(docs, empty):
    first = {}
    raw = {k: t.encode() for k, t in KNOWN.items()}
    for k in sorted(raw):
        for i in range(len(raw[k]) - 49):
            first.setdefault(raw[k][i : i + 50], k)
    found = by_id(repeats.remove_repeats(docs))
    for k, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < k:
                gone[i : i + 50] = b"\1" * 50
        assert bytes(found[k]["kept"]) == bytes(c for c, g in zip(text, gone) if not g)
        assert found[k]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_of_documents_with_large_missing_and_repeated_ids(spark):
    big = 2**53
    rows = [(big + 1, SHARED), (big + 2, "x " + SHARED), (big + 3, SHARED + " y"), (None, SHARED), (big + 2, "short"), (big + 2, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    kept = sorted(((r["doc_id"] or 0) - big, bytes(r["kept"]).decode()) for r in found)
    assert (1, SHARED) in kept and (3, " y") in kept and (2, "x ") in kept and (-big, SHARED) in kept and len(kept) == 6


def test_run_index_gives_the_longest_matches():
    text = b"".join(bytes(RNG.choice(b"ab") for _ in range(30)) + b"\0" for _ in range(20))
    pattern = bytes(RNG.choice(b"abc") for _ in range(200))
    index = repeats.RunIndex(np.frombuffer(text, np.uint8), np.zeros(len(text), np.int64), length=5)
    lengths, _ = index.statistics(np.frombuffer(pattern, np.uint8), np.array([0]), np.array([200]))
    for i, size in enumerate(lengths):
        assert pattern[i : i + size] in text
        assert i + size == 200 or pattern[i : i + size + 1] not in text


def test_word_statistics_and_verdict(spark, docs, empty):
    trusted = docs.where("length(text) > 300").select("doc_id")
    model = quality.fit(docs, trusted)
    assert quality.fit(docs, trusted.limit(0)) is None
    found = by_id(quality.measure(docs.select("doc_id", "text"), model))
    for k, text in KNOWN.items():
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), covered)
        assert row["base_failed"] == (len(words) < 10 or 100 * covered > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    kept = {k for k, r in found.items() if r["kept"]}
    assert {r["doc_id"] for r in quality.keep_good(docs, model).collect()} == kept and len(kept) > 20
    assert quality.keep_good(empty, model).count() == 0


def test_short_trusted_texts_do_not_lower_the_threshold(spark):
    # Junk made up for the test.
    junk = lambda n: " ".join(RNG.choice(["#$%", "&&|", "<>*", "$$$", "|#|"]) + str(RNG.randint(0, 30)) for _ in range(n))
    rows = [(i, prose(60), 1) for i in range(200)] + [(200 + i, junk(3), 1) for i in range(10)] + [(300 + i, junk(40), 0) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, trusted int")
    model = quality.fit(df, df.where("trusted = 1").select("doc_id"))
    kept = {r["doc_id"] for r in quality.keep_good(df, model).collect()}
    assert len(kept & set(range(200))) >= 198 and not kept & set(range(300, 360))
    assert quality.fit(df, df.where("doc_id between 200 and 209").select("doc_id")) is None


def test_every_trusted_document_counts(spark):
    number = F.col("id").cast("string")
    text = F.concat_ws(" ", *[F.concat(F.lit(w), number) for w in "abcdefghijkl"])
    df = spark.range(21_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    model = quality.fit(df, df.select("doc_id"))
    # Where all documents are trusted, the trusted ones read exactly like the whole corpus.
    assert max(map(abs, model.ratios)) == 0
    assert model.threshold == -quality.MARGIN


def test_judging_at_once_equals_fitting_then_measuring(spark, docs):
    texts = docs.select("doc_id", "text")
    for trusted in (docs.where("length(text) > 300").select("doc_id"), docs.limit(0).select("doc_id")):
        apart = quality.measure(texts, quality.fit(texts, trusted)).drop("text")
        at_once = quality.judge(texts, trusted)
        assert at_once.columns == apart.columns
        assert at_once.exceptAll(apart).count() == 0 == apart.exceptAll(at_once).count()


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "see MIT-License, the mit license", 2: "x\nLicensed under the Apache License, Version 2.0.\ny", 3: None,
        4: "Licensed under CC BY-NC 4.0.", 5: "submit license", 6: "licensed works under no terms", 7: "GENERAL public\nlicense",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {k: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for k, r in by_id(licenses.scan(df)).items()}
    none = (0, None, None, "", "")
    assert found == {
        1: (2, 1, 4, "mit", "mit"), 2: (1, 4, 4, "apache", "apache,apache-2.0"), 3: none, 4: (0, None, None, "", "cc-by-nc-4.0"),
        5: none, 6: none, 7: (1, 0, 0, "gpl", "gpl"),
    }
    assert licenses.scan(df.limit(0)).count() == 0


def test_wrapped_and_neighbouring_notices_are_found(spark):
    texts = {
        1: "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software",
        2: " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted",
        3: "This is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        4: "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
        5: "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.",
        6: "Released yesterday " + "and so on " * 9 + "under the bridge, MIT has no license",
    }
    found = by_id(licenses.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {k: r["labels"] for k, r in found.items()} == {
        1: "mit-grant", 2: "bsd", 3: "mpl-2.0", 4: "apache,apache-2.0,mit,mit-notice", 5: "cc-by-4.0,cc-by-nc-4.0", 6: "",
    }


def test_scores_follow_the_counts_of_other_documents(docs, empty, monkeypatch):
    words = {k: t.encode().lower().split() for k, t in KNOWN.items()}
    one = collections.Counter(w for x in words.values() for w in x)
    two = collections.Counter(p for x in words.values() for p in zip(x, x[1:]))
    total = sum(one.values())
    found = by_id(lm.score(docs))
    for k, text in words.items():
        own, pairs, score = collections.Counter(text), collections.Counter(zip(text, text[1:])), 0.0
        for i, w in enumerate(text):
            chance = max(one[w] - own[w], 1) / total
            if i:
                pair = (text[i - 1], w)
                seen = two[pair] - pairs[pair]
                chance = seen / (one[pair[0]] - own[pair[0]]) if seen else 0.4 * chance
            score += math.log(chance)
        assert found[k]["n_words"] == len(text)
        assert found[k]["log_score"] == pytest.approx(score)
    assert lm.score(empty).count() == 0


def test_reworded_benchmark_items_are_found(spark, docs, empty):
    items = [(i, prose(30) + ". " + prose(8)) for i in range(8)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for i, text in items[:8]:
        words = text.split()
        words[5] = "other"
        del words[20]
        rows.append((1000 + i, f"{prose(50)} {' '.join(words)} {prose(50)}"))
    leaks = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contaminated(docs.select("doc_id", "text").union(leaks), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000 + i, i) for i in range(8)}
    assert decontaminate.contaminated(empty, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found(spark, docs):
    items = [(i, prose(size) + ". " + prose(8)) for i, size in enumerate([60, 100, 200, 400, 800, 800, 800, 1600])]
    leaks = spark.createDataFrame([(1000 + i, f"{prose(45)} {text} {prose(50)}") for i, text in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(docs.select("doc_id", "text").union(leaks), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1000 + i, i) for i, _ in items]


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key = lambda n: "".join(RNG.choice("0123456789abcdef") for _ in range(n))
    labelled = [(prose(3)[-20:] + " token = ", key(40), " so", 1) for _ in range(60)]
    labelled += [(prose(3)[-20:] + " ", "".join(RNG.choice("0123456789") for _ in range(16)), " so", 0) for _ in range(60)]
    scanner = secrets.fit(labelled)
    assert secrets.fit([]) is None
    held = [(a, v, b) for a, v, b, y in labelled if y]
    assert (scanner.probability(secrets._codes(held)) >= scanner.threshold).mean() > 0.9
    texts = [None, "", "Password: 'abcdef1'", "password=token: abcdefgh", "AKIA" + "B" * 16, "AKIA" + "B" * 15, key(23), key(24) + "g"]
    expected = [[], [], [(0, 0, 18)], [], [(0, 1, 20)], [], [], [(0, 2, 24)]]
    for text, spans in zip(texts, expected):
        assert secrets.base_spans(text or "") == spans
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r[0] for r in df.select(secrets.redact(F.col("text"), None)).collect()][:3] == [None, "", "<SECRET>'"]


def test_tokens_of_other_kinds_are_found_where_a_corpus_has_many(spark):
    # Credentials made up for the test.
    draw = lambda n: "".join(RNG.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(n))
    tokens = [f"ghp_{draw(36)}" for _ in range(60)] + [f"eyJhbGciOiJIUzI1NiJ9.eyJ{draw(50)}.{draw(43)}" for _ in range(60)]
    plain = ["4845168114407329", "mail7.example.com", "release-notes-for-2024", "www.example.org/news/item12"] * 15
    texts = [f"{prose(8)} {value} {prose(8)}" for value in tokens + plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanner = secrets.fit(secrets.labelled_findings(docs))
    behind_links = [f"{prose(4)} https://www.example.com/{'/'.join(prose(9).split())}/file?id={value} {prose(4)}" for value in tokens[:60]]
    links = [text.split("?")[0] for text in behind_links]
    assert sum(bool(secrets.spans_of(t, scanner)) for t in behind_links) >= 57
    assert sum(bool(secrets.spans_of(t, scanner)) for t in links) <= 3
    found = [bool(secrets.spans_of(t, scanner)) for t in texts]
    assert sum(found[:120]) >= 114 and sum(found[120:]) <= 3
