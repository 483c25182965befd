"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags each word as the begin of a secret, inside one, or outside,
from the word's shape, its neighbours' shapes and the kind of file, and is
decoded by Viterbi. It is trained on the corpus itself: in a bounded sample of
documents, the words that the patterns match are its examples. As it sees
shapes and not the patterns, it also finds keys in other formats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import in_sample

KINDS = ("assign", "access", "hex", "field")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[^ \t-\r]+")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end (exclusive), in characters


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns match: keys assigned to a name, access key ids, long hexadecimal runs."""
    found: list[Span] = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        found += ((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    found += ((m.start(), 2, m.end()) for m in HEX.finditer(text))
    return sorted(found)


# ---- features ----------------------------------------------------------------

SHAPES = (
    "word", "number", "marks", "assignment sign", "secret's name", "secret's name with value", "long mixed", "long hex",
    "long capitals and digits", "short mixed", "address", "other", "edge",
)
NAME = re.compile(r"(?i)passw|passwd|secret|token|api_?key|credential|private_?key|auth")
CORE = re.compile(r"[A-Za-z0-9+/_=.-]+")


def shape(word: str) -> int:
    """The place of a word's shape in SHAPES."""
    if word.isalpha() and not NAME.match(word):
        return 0
    core = max(CORE.findall(word), key=len, default="")
    digits = sum(c.isdigit() for c in core)
    letters = sum(c.isalpha() for c in core)
    if NAME.search(word):
        return 5 if re.search(r"[:=].{6,}", word) else 4
    if "@" in word or "://" in word or word.count("/") > 2:
        return 10
    if word.strip("\"'") in ("=", ":", ":=", "=>"):
        return 3
    if len(core) >= 16 and digits >= 2 and letters >= 2 and core.count(".") < 2 and core.count("-") < 3:
        if re.fullmatch(r"[0-9a-f]+", core):
            return 7
        return 8 if core.isupper() else 6
    if digits and not letters:
        return 1
    if digits and letters:
        return 9
    return 0 if letters else 2


class Shapes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = shape(word)
        return value


def file_kind(shapes: np.ndarray) -> int:
    """0 for prose, 1 for texts in which more than a tenth of the words are not plain words."""
    return int(len(shapes) > 0 and np.count_nonzero(shapes) > 0.1 * len(shapes))


def feature_rows(shapes: np.ndarray) -> np.ndarray:
    """For each word the numbers of its active features: own shape, the shapes before and after it, kind of file."""
    edge, n = len(SHAPES) - 1, len(SHAPES)
    around = np.concatenate([[edge, edge], shapes, [edge, edge]])
    return np.stack(
        [around[2:-2], n + around[1:-3], 2 * n + around[:-4], 3 * n + around[3:-1],
         np.full(len(shapes), 4 * n + file_kind(shapes))], axis=1,
    )


FEATURES = 4 * len(SHAPES) + 2
OUTSIDE, BEGIN, INSIDE = range(3)


class Field:
    """Weights of a linear-chain conditional random field over three tags."""

    def __init__(self) -> None:
        self.emission = np.zeros((FEATURES, 3))
        self.transition = np.zeros((3, 3))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> "Field":
        """Gradient ascent on the likelihood of tagged texts: (shapes, tags). Without a secret among them nothing is learned."""
        texts = [(feature_rows(s), t) for s, t in texts if len(s)]
        if not any(t.any() for _, t in texts):
            return self
        total = sum(len(t) for _, t in texts)
        square_e, square_t = np.full((FEATURES, 3), 1e-8), np.full((3, 3), 1e-8)
        for _ in range(rounds):
            grad_e, grad_t = -decay * total * self.emission / 100, -decay * total * self.transition / 100
            for rows, tags in texts:
                score = self.emission[rows].sum(axis=1)
                ahead, back = np.empty_like(score), np.zeros_like(score)
                ahead[0] = score[0]
                for i in range(1, len(score)):
                    ahead[i] = score[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.transition, axis=0)
                for i in range(len(score) - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.transition + (score[i + 1] + back[i + 1])[None], axis=1)
                whole = np.logaddexp.reduce(ahead[-1])
                miss = -np.exp(ahead + back - whole)
                miss[np.arange(len(tags)), tags] += 1
                for column in rows.T:
                    np.add.at(grad_e, column, miss)
                if len(tags) > 1:
                    both = ahead[:-1, :, None] + self.transition[None] + (score + back)[1:, None, :] - whole
                    grad_t -= np.exp(both).sum(axis=0)
                    np.add.at(grad_t, (tags[:-1], tags[1:]), 1)
            square_e += grad_e**2
            square_t += grad_t**2
            self.emission += rate * grad_e / np.sqrt(square_e)
            self.transition += rate * grad_t / np.sqrt(square_t)
        return self

    def tags(self, shapes: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi).

        A word whose own score for "outside" exceeds the others by more than
        any change of its two transitions can bring back is outside in every
        best path, so only the stretches between such words are searched."""
        out = np.zeros(len(shapes), np.int64)
        if not len(shapes) or not self.emission.any():
            return out
        t = self.transition
        swing = max((t[a, y] + t[y, b]) - (t[a, 0] + t[0, b]) for a in range(3) for b in range(3) for y in (1, 2))
        score = self.emission[feature_rows(shapes)].sum(axis=1)
        swing = max(swing, (t - t[:, :1]).max(), (t - t[:1]).max())  # at an end there is one transition only
        open_at = np.flatnonzero(score[:, 0] - score[:, 1:].max(axis=1) <= swing)
        if not len(open_at):
            return out
        for run in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            a, b = run[0], run[-1] + 1
            best = score[a] + (t[0] if a else 0)
            came = []
            for i in range(a + 1, b):
                ways = best[:, None] + t
                came.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + score[i]
            tag = int((best + (t[:, 0] if b < len(shapes) else 0)).argmax())
            for i in range(b - 1, a - 1, -1):
                out[i] = tag
                if i > a:
                    tag = int(came[i - a - 1][tag])
        return out


def tagged(text: str, known: Shapes, margin: int = 12) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training stretches of a text: the words around each pattern match, or its first words if there is none."""
    words = list(WORD.finditer(text))
    shapes = np.array([known[w[0]] for w in words], np.int64)
    spans = pattern_spans(text)
    tags = np.zeros(len(words), np.int64)
    for start, _, end in spans:
        inside = [i for i, w in enumerate(words) if w.start() < end and w.end() > start]
        tags[inside] = INSIDE
        tags[inside[0]] = BEGIN
    if not spans:
        return [(shapes[:60], tags[:60])]
    at = np.flatnonzero(tags == BEGIN)[:20]
    return [(shapes[max(0, i - margin) : i + margin], tags[max(0, i - margin) : i + margin]) for i in at]


def train_field(docs: DataFrame, sample_rows: int = 3000) -> Field:
    """A field trained on about `sample_rows` documents, chosen by a hash of their id.

    The sample's size does not grow with the table. Trained on the driver."""
    rows = docs.count()
    share = min(1.0, sample_rows / max(1, rows))
    chosen = docs.where(in_sample(F.col("doc_id"), share))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Shapes()
        for frame in frames:
            found = [x for text in frame["text"] for x in tagged(text or "", known)]
            yield pd.DataFrame({"shapes": [s.tolist() for s, _ in found], "tags": [t.tolist() for _, t in found]})

    found = chosen.select("text").mapInPandas(run, "shapes array<bigint>, tags array<bigint>").collect()
    found.sort(key=lambda r: (r["tags"], r["shapes"]))
    plain = [r for r in found if not any(r["tags"])]
    kept = [r for r in found if any(r["tags"])][:400] + plain[:: max(1, len(plain) // 200)]
    return Field().fit([(np.array(r["shapes"], np.int64), np.array(r["tags"], np.int64)) for r in kept])


def secret_spans(text: str, field: Field, known: Shapes) -> list[Span]:
    """Pattern matches, and the words tagged by the field that no pattern match touches."""
    found = pattern_spans(text)
    shapes = np.fromiter(map(known.__getitem__, WORD.findall(text)), np.int64)
    tags = field.tags(shapes)
    if tags.any():
        words = list(WORD.finditer(text))
        more: list[list[int]] = []
        for i in np.flatnonzero(tags):
            if tags[i] == INSIDE and more and more[-1][2] == i - 1:
                more[-1][1:] = [words[i].end(), i]
            else:
                more.append([words[i].start(), words[i].end(), i])
        base = list(found)
        found += ((a, 3, b) for a, b, _ in more if not any(s < b and e > a for s, _, e in base))
    return sorted(found)


def scan_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """`doc_id` and `spans` of every text: array of (start, kind, end), in characters, end exclusive."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Shapes()
        for frame in frames:
            found = [secret_spans(text or "", field, known) for text in frame["text"]]
            spans = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in x] for x in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, spans array<struct<start: int, kind: string, end: int>>"
    )


def masked(docs: DataFrame, field: Field, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; other columns and null texts stay as they are."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        known = Shapes()
        out = []
        for text in texts:
            at, kept = 0, []
            for start, _, end in secret_spans(text or "", field, known):
                if end > at:
                    kept += [text[at:start], mask] if start >= at else []
                    at = end
            out.append(text if not kept else "".join(kept) + text[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", hide("text"))
