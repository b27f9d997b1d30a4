"""Corpus jobs over a small folder of tables: names, order and values of all their columns.

The texts are made up for the tests, and so are the secrets in them.
"""

import base64
import collections
import hashlib
import random
import re
import zlib

import pytest
import tiktoken

from logsieve.llm import bpe, jobs

RNG = random.Random(21)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


SHARED = prose(30)
CHORUS = prose(7)
TEXTS = [
    None, "", "\x0b \n", "one", SHARED, SHARED, SHARED.upper(), f"{prose(40)}\n{SHARED} é日本 {prose(20)}",
    "\n".join([CHORUS, "", CHORUS, prose(12), " ", CHORUS]), "# * $5 & 10% | <b>bold</b> " + prose(30),
    f'{prose(20)} Password = "hunter2hunter2" {prose(20)} api_key:abc token=xyz123',
    f"{prose(9)} AKIA{'Q7' * 8} AKIA123 {'0f' * 12} {'0f' * 11} secret: {'ab12' * 8}",
    f"Under the MIT License, or the General Public License. {prose(30)} apache\nlicense {prose(5)}",
    prose(3000), *[prose(RNG.randint(3, 90)) for _ in range(40)],
]
KNOWN = {7 * i + 2: t or "" for i, t in enumerate(TEXTS)}
PAGES = {i: html for i, html in enumerate([None, "", "<p>é</p>", "<p>é</p>", "<p>one</p>", "<p>é</p>"], 11)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, columns):
        spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/{name}.parquet")

    documents = [(7 * i + 2, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    write("documents", documents, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(k, k % 2, 0) for k in KNOWN], "doc_id long, quality int, toxic int")
    write("pages", [(k, f"http://host/{k}", html) for k, html in PAGES.items()], "page_id long, url string, html string")
    write("benchmark", [(1, SHARED), (2, prose(30)), (3, None)], "item_id long, text string")
    return path


def found(df, *columns):
    """Rows by id, after a look at the first columns' names and order."""
    assert df.columns[: len(columns)] == list(columns)
    rows = df.collect()
    by_id = {r[0]: r for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_secrets_of_the_fixed_patterns(spark, folder):
    rows = found(jobs.documents_with_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for k, text in KNOWN.items():
        kinds = [
            [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6],
            [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        assert tuple(rows[k])[1:4] == tuple(map(len, kinds))
        # The sort is stable, so of spans with the same start the kind listed first stays first.
        base = [":".join(map(str, s)) for s in sorted(sum(kinds, []), key=lambda s: s[1])]
        assert [s for s in rows[k]["spans"].split(",") if s and not s.startswith("model")] == base
        assert rows[k]["base_sha256"] == sha256(",".join(base).encode())
    assert sum(r["n_assign"] for r in rows.values()) == 3


def test_archived_pages(spark, folder):
    rows = found(jobs.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    last = {html or "": k for k, html in PAGES.items()}
    for k, html in PAGES.items():
        payload = (html or "").encode()
        kept = last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(rows[k]) == (k, len(payload), digest, *(("response", None) if k == kept else ("revisit", kept)))


def test_token_digests(spark, folder):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, bpe.read_ranks(bpe.default_ranks_path()).splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = found(jobs.tokenized_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    for k, text in KNOWN.items():
        ids = plain.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(rows[k]) == (k, len(ids), sha256(packed), sha256(text.encode()))


def test_shards(spark, folder):
    rows = found(jobs.sharded_documents(spark, folder, 4), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = collections.defaultdict(list)
    for k, text in KNOWN.items():
        assert tuple(rows[k])[1:4] == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        slots[rows[k]["shard"]].append(rows[k]["slot"])
    assert set(slots) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_digests_of_what_repeats_leave(spark, folder):
    rows = found(jobs.documents_without_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    first = {}
    for k, text in KNOWN.items():
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i : i + 50], k) < k:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert tuple(rows[k]) == (k, len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha256(kept))


def test_word_statistics(spark, folder):
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    rows = found(jobs.judged_documents(spark, folder), "doc_id", *measures)
    for k, text in KNOWN.items():
        own = words(text)
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        often = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (k, len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(rows[k])[:7] == expected
        assert not (failed and rows[k]["kept"])


def test_licence_phrases(spark, folder):
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    rows = found(jobs.licensed_documents(spark, folder), *columns)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for k, text in KNOWN.items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for p, label in phrases.items() for i in range(len(own)) if own[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        labels = sorted({label for _, label in places})
        assert tuple(rows[k])[1:6] == (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(rows[k]["labels"].split(",")) and 0 <= rows[k]["score"] <= 1


def test_the_other_jobs_return_each_document_once(spark, folder):
    near = found(jobs.near_duplicate_documents(spark, folder), "doc_id", "fingerprint", "component_id")
    ids = {text: k for k, text in reversed(KNOWN.items())}
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in near.values())
    assert near[ids[SHARED.upper()]]["component_id"] == ids[SHARED] and near[ids[""]]["fingerprint"] == "0" * 16
    scored = found(jobs.scored_documents(spark, folder), "doc_id", "n_words")
    assert {k: r["n_words"] for k, r in scored.items()} == {k: len(words(t)) for k, t in KNOWN.items()}
    judged = found(jobs.documents_by_language(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {k: r["held_out"] for k, r in judged.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in KNOWN}
    assert judged[ids[""]]["lang_pred"] == "und" and judged[ids[SHARED]]["lang_pred"] == "en"
    assert near.keys() == scored.keys() == judged.keys() == KNOWN.keys()


def test_benchmark_items_in_documents(spark, folder):
    leaks = jobs.contaminated_documents(spark, folder).collect()
    assert {r["doc_id"] for r in leaks} == {k for k, t in KNOWN.items() if SHARED.lower() in t.lower()}
    top = jobs.benchmark_search(spark, folder)
    assert top.columns == ["item_id", "rank", "doc_id", "score"]
    copies = sorted(k for k, t in KNOWN.items() if t.lower() == SHARED.lower())
    best = sorted((r["rank"], r["doc_id"]) for r in top.collect() if r["item_id"] == 1)
    assert [k for _, k in best[: len(copies)]] == copies and [r for r, _ in best] == list(range(1, len(best) + 1))
