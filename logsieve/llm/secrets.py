"""Find secrets in texts with fixed patterns and a character-level network.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. A small convolutional network written in numpy then reads
every other long run of key-like characters together with the text around it
and adds those that look like secrets. It is trained on labelled findings:
spans with their surroundings and a verdict. They are the patterns' findings,
strings of shapes known to be harmless, and made-up tokens in the documented
formats of well-known services. Strings of any other shape are not trained on,
since they may be secrets. The network's scores are
calibrated to probabilities on findings held out from training, and the
threshold is set so that it recalls a set share of them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import text_or_empty

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A text without any of these has no assigned secret.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

KINDS = ("assign", "access", "hex", "model")

#: Runs that may be a key or token; one without a digit is taken for a word.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

#: Harmless shapes: numbers, and words or short numbers with signs between them, as in names, hosts and paths.
NUMBER = re.compile(r"[0-9+/_.=-]+")
SIGNS = re.compile(r"[+/_.=-]")
WORDY = re.compile(r"([A-Z]?[a-z]{1,14}|[A-Z]{1,8})?[0-9]{0,4}")

_LETTERS, _UPPER = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits

#: Documented token formats: fixed parts, and the alphabet and length of random ones.
TOKEN_FORMATS = (
    ("ghp_", (_LETTERS, 36)),  # GitHub
    ("github_pat_", (_LETTERS, 22), "_", (_LETTERS, 59)),
    ("glpat-", (_LETTERS + "_-", 20)),  # GitLab
    ("xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (_LETTERS, 24)),  # Slack
    ("sk_live_", (_LETTERS, 24)),  # Stripe
    ("AIza", (_LETTERS + "_-", 35)),  # Google
    ("SG.", (_LETTERS + "_-", 22), ".", (_LETTERS + "_-", 43)),  # SendGrid
    ("npm_", (_LETTERS, 36)),
    ("pypi-AgEIcHlwaS5vcmc", (_LETTERS + "_-", 60)),
    ("eyJhbGciOiJIUzI1NiJ9.eyJ", (_LETTERS + "_-", 60), ".", (_LETTERS + "_-", 43)),  # signed web tokens
    ("eyJhbGciOiJSUzI1NiIsInR5cCI6IkpXVCJ9.eyJ", (_LETTERS + "_-", 60), ".", (_LETTERS + "_-", 86)),
    ((_LETTERS + "+/", 40),),  # secret keys of Amazon Web Services
)

#: Made-up findings of each token format, and as many harmless ones in all.
EXAMPLES = 30

BEFORE, VALUE, AFTER = 24, 48, 8

#: At most this many labelled findings train the network.
MAX_FINDINGS = 4_000

#: Documents, chosen by a hash of their key, from which findings are taken.
SAMPLE_DOCS = 8_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, ordered by start and kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text) if not m[0].isalpha() and any(c.isdigit() for c in m[0])]


def _codes(windows: list[tuple[str, str, str]]) -> np.ndarray:
    """Character codes of the text before, the candidate and the text after, at fixed places."""
    rows = b"".join(
        (a.encode("ascii", "replace")[-BEFORE:].rjust(BEFORE, b"\0")
         + v.encode("ascii", "replace")[:VALUE].ljust(VALUE, b"\0")
         + b.encode("ascii", "replace")[:AFTER].ljust(AFTER, b"\0"))
        for a, v, b in windows
    )
    return np.frombuffer(rows, np.uint8).reshape(len(windows), BEFORE + VALUE + AFTER).astype(np.int64)


def _window(text: str, start: int, end: int) -> tuple[str, str, str]:
    """What the network sees of a candidate from ``start`` on: its surroundings and as much of it as fits."""
    return text[max(0, start - BEFORE) : start], text[start : min(end, start + VALUE)], text[end : end + AFTER]


def _places(start: int, end: int) -> range:
    """Where to look at a candidate: at its start, and for long ones in overlapping steps up to its end."""
    return range(start, max(start + 1, end - VALUE // 2), VALUE // 2)


def harmless(value: str) -> bool:
    """Whether a candidate is a number, words, or a mail address or link made of words."""
    return bool(NUMBER.fullmatch(value)) or all(map(WORDY.fullmatch, SIGNS.split(value)))


def example_findings(seed: int = 7) -> list[tuple[str, str, str, int]]:
    """Made-up tokens of the documented formats, and harmless strings in the same surroundings."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(2, 9)))
    digits = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    shapes = (
        lambda: digits(rng.randint(16, 20)),
        lambda: f"{word()}{digits(1)}.example.com/{word()}/{word()}",
        lambda: "-".join([word(), word(), word(), digits(4)]),
        lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}/{word()}_{word()}.txt",
    )
    around = lambda: (f"{word()} {word()} {rng.choice(['', '', 'key: ', 'Bearer ', 'https://', word() + '@', '= '])}", rng.choice([" ", ".", "\n", ", "]) + word())
    tokens = [
        "".join(part if isinstance(part, str) else "".join(rng.choice(part[0]) for _ in range(part[1])) for part in shape)
        for shape in TOKEN_FORMATS for _ in range(EXAMPLES)
    ]
    rows = [(t, 1) for t in tokens] + [(shapes[i % len(shapes)](), 0) for i in range(len(tokens))]
    return [(a[-BEFORE:], value[:VALUE], b[:AFTER], label) for value, label in rows for a, b in [around()]]


class CharNet:
    """Embedding, one convolution, the maximum over all places, one output."""

    def __init__(self, dim: int = 8, width: int = 5, filters: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.width = width
        self.p = {
            "embed": rng.normal(0, 0.5, (128, dim)),
            "conv": rng.normal(0, (width * (dim + 1)) ** -0.5, (width * (dim + 1), filters)),
            "conv_bias": np.zeros(filters),
            "out": rng.normal(0, filters**-0.5, filters),
            "bias": np.zeros(1),
        }

    def _forward(self, codes: np.ndarray):
        inside = np.zeros((*codes.shape, 1))
        inside[:, BEFORE : BEFORE + VALUE] = 1
        x = np.concatenate([self.p["embed"][codes], inside], axis=2)
        steps = x.shape[1] - self.width + 1
        patches = np.concatenate([x[:, k : k + steps] for k in range(self.width)], axis=2)
        maps = patches @ self.p["conv"] + self.p["conv_bias"]
        top = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, top[:, None], axis=1)[:, 0], 0)
        return patches, top, pooled, pooled @ self.p["out"] + self.p["bias"]

    def score(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(codes[i : i + 512])[3] for i in range(0, len(codes), 512)] or [np.zeros(0)])

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7):
        rng = np.random.default_rng(seed)
        mean, var = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        weight = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // batch)):
                step += 1
                for name, grad in self._gradients(codes[part], labels[part], weight[part]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * grad
                    var[name] = 0.999 * var[name] + 0.001 * grad**2
                    self.p[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(var[name] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        patches, top, pooled, score = self._forward(codes)
        error = weight * (1 / (1 + np.exp(-score)) - labels) / len(labels)
        to_map = error[:, None] * self.p["out"] * (pooled > 0)
        rows = np.arange(len(codes))[:, None]
        chosen = patches[rows, top]  # the patch behind each filter's maximum
        to_patch = to_map[:, :, None] * self.p["conv"].T
        dim = self.p["embed"].shape[1]
        embed = np.zeros_like(self.p["embed"])
        for k in range(self.width):
            np.add.at(embed, codes[rows, top + k], to_patch[:, :, k * (dim + 1) : k * (dim + 1) + dim])
        return {
            "embed": embed,
            "conv": np.einsum("nfp,nf->pf", chosen, to_map),
            "conv_bias": to_map.sum(axis=0),
            "out": pooled.T @ error,
            "bias": np.array([error.sum()]),
        }


@dataclass
class Scanner:
    """A trained network, its calibration and the probability from which a candidate counts."""

    net: CharNet
    slope: float
    offset: float
    threshold: float

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.net.score(codes) + self.offset, -30, 30)))


def _varied(window: tuple[str, str, str], rng: random.Random) -> tuple[str, str, str]:
    """The finding with other characters of the same kind, so that its shape is learnt and not its text."""
    hexadecimal = set(window[1]) <= set(string.hexdigits.lower())
    draw = lambda c: (
        rng.choice("0123456789abcdef") if hexadecimal and c.isalnum()
        else rng.choice(string.digits) if c.isdigit()
        else rng.choice(string.ascii_uppercase) if c.isupper()
        else rng.choice(string.ascii_lowercase) if c.islower() else c
    )
    return window[0], "".join(map(draw, window[1])), window[2]


def fit(findings: list[tuple[str, str, str, int]], recall: float = 0.98, seed: int = 7) -> Scanner | None:
    """Train on labelled findings (before, value, after, label 0 or 1).

    A fifth of them is held out to calibrate the scores and to set the
    threshold. Without both labels among the rest there is no network.
    """
    rng = random.Random(seed)
    rows = sorted(set(findings))
    rng.shuffle(rows)
    rows = rows[:MAX_FINDINGS]
    held, known = rows[: len(rows) // 5], rows[len(rows) // 5 :]
    if len({r[3] for r in known}) < 2 or not any(r[3] for r in held):
        return None
    known = known + [(*_varied(r[:3], rng), r[3]) for r in known for _ in range(min(4, MAX_FINDINGS // len(known)))]
    net = CharNet(seed=seed)
    net.train(_codes([r[:3] for r in known]), np.array([r[3] for r in known], float))
    scores, labels = net.score(_codes([r[:3] for r in held])), np.array([r[3] for r in held], float)
    slope, offset = _calibrate(scores, labels)
    scanner = Scanner(net, slope, offset, 0.5)
    chances = scanner.probability(_codes([r[:3] for r in held]))
    positive = np.sort(chances[labels > 0])
    lowest = positive[int((1 - recall) * len(positive))]
    # Any threshold down to the next negative recalls the same share; the middle leaves room on both sides.
    scanner.threshold = float(lowest + chances[(labels == 0) & (chances < lowest)].max(initial=0.0)) / 2
    return scanner


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the held-out scores.

    The targets stay off 0 and 1, so perfectly separated scores get a finite slope.
    """
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    middle, spread = scores.mean(), scores.std() + 1e-9
    x = np.stack([(scores - middle) / spread, np.ones_like(scores)])
    w = np.array([1.0, 0.0])
    for _ in range(2_000):
        w -= 0.5 * x @ (1 / (1 + np.exp(-(w @ x))) - target) / len(scores)
    slope = max(w[0], 1e-3) / spread
    return float(slope), float(w[1] - slope * middle)


def labelled_findings(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SAMPLE_DOCS) -> list[tuple]:
    """Findings to train on: those of the fixed patterns, harmless ones and made-up tokens.

    The first two come from at most ``limit`` documents that hold a candidate, chosen
    by a hash of the key. Half of the positive ones lose their variable's
    name, so that the network also learns from the value itself.
    """

    def label(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for content in part["text"]:
                spans = base_spans(content)
                for start, end in candidates(content):
                    known = any(s < end and start < e for s, _, e in spans)
                    before, value, after = _window(content, start, end)
                    if not known:
                        # Others may be secrets of another kind.
                        places = _places(start, end) if harmless(content[start:end]) else ()
                        rows += [(*_window(content, at, end), 0) for at in places]
                        continue
                    if len(rows) % 2:
                        before = re.sub(r"\w+(\W*)$", r"key\1", before)
                    rows.append((before, value, after, 1))
            yield pd.DataFrame(rows, columns=["before", "value", "after", "label"])

    likely = docs.select(F.col(key), text_or_empty(text).alias("text")).where(F.col("text").rlike(r"[A-Za-z0-9+/_.=-]{15}[0-9]"))
    # Ids are chosen first, so that no task ever holds the texts of all.
    chosen = likely.select(key).orderBy(F.xxhash64(key), key).limit(limit).distinct()
    texts = docs.select(F.col(key), text_or_empty(text).alias("text")).join(F.broadcast(chosen), on=key, how="left_semi")
    found = texts.select("text").mapInPandas(label, "before string, value string, after string, label int")
    found = found.distinct().orderBy(F.xxhash64(*found.columns)).limit(MAX_FINDINGS - 2 * EXAMPLES * len(TOKEN_FORMATS))
    return [tuple(r) for r in found.collect()] + example_findings()


def spans_of(text: str, scanner: Scanner | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans of a text, base ones first to last and then merged with the network's."""
    return _all_spans([text], scanner)[0]


def _all_spans(texts: list[str], scanner: Scanner | None) -> list[list[tuple[int, int, int]]]:
    spans = [base_spans(t) for t in texts]
    if scanner is None:
        return spans
    open_ = [
        (i, start, end)
        for i, t in enumerate(texts)
        for start, end in candidates(t)
        if not any(s < end and start < e for s, _, e in spans[i])
    ]
    # A secret may stand anywhere in a candidate, as behind a link, so the highest of its windows counts.
    looks = [(n, at) for n, (_, start, end) in enumerate(open_) for at in _places(start, end)]
    chances = np.zeros(len(open_))
    for some in range(0, len(looks), 50_000):
        part = looks[some : some + 50_000]
        windows = [_window(texts[open_[n][0]], at, open_[n][2]) for n, at in part]
        np.maximum.at(chances, [n for n, _ in part], scanner.probability(_codes(windows)))
    for (i, start, end), chance in zip(open_, chances):
        if chance >= scanner.threshold:
            spans[i].append((start, KINDS.index("model"), end))
    return [sorted(s) for s in spans]


SPANS = "array<struct<start:int,kind:int,end:int>>"


def find(text: Column, scanner: Scanner | None) -> Column:
    """Spans of a text column, in code points; ``kind`` indexes ``KINDS``. NULL counts as empty."""

    @F.pandas_udf(SPANS)
    def spans(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = _all_spans([t or "" for t in texts], scanner)
            yield pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in x] for x in found])

    return spans(text)


def redact(text: Column, scanner: Scanner | None, mask: str = "<SECRET>") -> Column:
    """The text with every span replaced; texts without one, and NULL, stay as they are."""

    @F.pandas_udf("string")
    def masked(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = _all_spans([t or "" for t in texts], scanner)
            yield pd.Series([_masked(t, s, mask) if s else t for t, s in zip(texts, found)])

    return masked(text)


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
