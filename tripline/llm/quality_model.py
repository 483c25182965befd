"""Quality classifier: a factorisation machine over hashed words and structure statistics.

A pair of features x_i, x_j counts with the product of two short vectors,
<v_i, v_j> x_i x_j. The sum over all pairs is half of (the square of the sum of
v_i x_i, less the sum of their squares), so a text is scored in time linear in
its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import WordHashes, gram_hashes, in_sample, text_slices, word_hashes

WORD_SLOTS = 2048
STATISTICS = (
    "log words", "letters per word", "capitals", "digits", "symbols", "stops and commas", "repeated lines",
    "distinct words", "repeated word pairs", "words per line", "exclamation marks", "few words",
)
WIDTH = WORD_SLOTS + len(STATISTICS)


def count_of(raw: bytes, wanted: bytes) -> int:
    return len(raw) - len(raw.translate(None, wanted))


def statistics(text: str, words: np.ndarray) -> list[float]:
    """The structure statistics of a text, each about between 0 and 1; all defined for an empty text."""
    raw = text.encode("utf-8", "replace")
    size, n = max(1, len(raw)), max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = gram_hashes(words, 2)
    return [
        np.log1p(len(words)) / 10, min(2.0, size / n / 10), count_of(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
        count_of(raw, b"0123456789") / size, min(1.0, 5 * count_of(raw, b"#*$%&|<>{}[]=_~^\\") / size),
        min(1.0, 10 * count_of(raw, b".,;:") / size), 1 - len(set(lines)) / max(1, len(lines)),
        len(np.unique(words)) / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)),
        min(1.0, n / max(1, len(lines)) / 100), min(1.0, 10 * count_of(raw, b"!?") / size), float(len(words) < 10),
    ]


def features(text: str, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features: words by their hash, scaled to length 1, then the statistics."""
    counts = np.bincount((words % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=WORD_SLOTS)
    used = np.flatnonzero(counts)
    values = counts[used] / max(1.0, np.sqrt(np.square(counts[used], dtype=np.float64).sum()))
    return np.concatenate([used, np.arange(WORD_SLOTS, WIDTH)]), np.concatenate([values, statistics(text, words)])


class FactorisationMachine:
    def __init__(self, rank: int = 6, seed: int = 1):
        self.bias = 0.0
        self.weight = np.zeros(WIDTH)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (WIDTH, rank))

    def margins(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts whose features stand one after another, and each text's sum of v_i x_i."""
        scaled = self.vectors[at] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(np.square(scaled).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weight[at] * values, starts) + (np.square(sums).sum(axis=1) - squares) / 2, sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 256,
            rate: float = 0.05, decay: float = 1e-4, seed: int = 1) -> "FactorisationMachine":
        """Minimise the log loss by AdaGrad; with no rows the machine stays at even odds."""
        random = np.random.default_rng(seed)
        square_w, square_v, square_b = np.full(WIDTH, 1e-6), np.full(self.vectors.shape, 1e-6), 1e-6
        for _ in range(epochs if len(rows) else 0):
            order = random.permutation(len(rows))
            for chosen in np.split(order, np.arange(batch, len(order), batch)):
                at = np.concatenate([rows[i][0] for i in chosen])
                values = np.concatenate([rows[i][1] for i in chosen])
                sizes = np.array([len(rows[i][0]) for i in chosen])
                margins, sums = self.margins(at, values, np.cumsum(sizes) - sizes)
                error = (1 / (1 + np.exp(-margins)) - labels[chosen]) / len(chosen)
                pull = np.repeat(error, sizes) * values
                grad_w = np.bincount(at, pull, WIDTH) + decay * self.weight
                each = pull[:, None] * (np.repeat(sums, sizes, axis=0) - self.vectors[at] * values[:, None])
                grad_v = np.stack([np.bincount(at, column, WIDTH) for column in each.T], axis=1) + decay * self.vectors
                square_w += grad_w**2
                square_v += grad_v**2
                square_b += error.sum() ** 2
                self.weight -= rate * grad_w / np.sqrt(square_w)
                self.vectors -= rate * grad_v / np.sqrt(square_v)
                self.bias -= rate * error.sum() / np.sqrt(square_b)
        return self

    def scores(self, texts: list[str], known: WordHashes) -> np.ndarray:
        """The chance of label 1 for each text."""
        words, at = word_hashes(texts, known, lower=True)
        rows = [features(t, words[a:b]) for t, a, b in zip(texts, at, at[1:])]
        sizes = np.array([len(r[0]) for r in rows])
        margins, _ = self.margins(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes)
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FactorisationMachine:
    """A machine trained on labelled texts, at most about `sample_rows`, chosen by a hash of their id.

    `labels` has doc_id and quality (0 or 1; rows with a null are left out).
    The sample's size does not grow with the tables. Trained on the driver.
    Labels of which none leads to a document are an error."""
    rated = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    labelled = rated.count()
    chosen = in_sample(F.col("doc_id"), min(1.0, sample_rows / max(1, labelled)))
    rows = docs.where(chosen).select("doc_id", "text").join(rated.where(chosen), "doc_id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames):
            words, at = word_hashes(part["text"], known, lower=True)
            found = [features(t, words[a:b]) for t, a, b in zip(part["text"], at, at[1:])]
            yield pd.DataFrame(
                {"doc_id": part["doc_id"], "quality": part["quality"], "at": [a.astype("<i2").tobytes() for a, _ in found],
                 "vals": [v.astype("<f4").tobytes() for _, v in found]}
            )

    taken = rows.mapInPandas(run, "doc_id bigint, quality int, at binary, vals binary").collect()
    if labelled and not taken and not docs.isEmpty():
        raise ValueError("no labelled document is in the training sample")
    taken.sort(key=lambda r: (r["doc_id"], r["at"]))
    data = [(np.frombuffer(r["at"], "<i2").astype(np.int64), np.frombuffer(r["vals"], "<f4").astype(np.float64)) for r in taken]
    return FactorisationMachine().fit(data, np.array([r["quality"] for r in taken], np.float64))


def score_column(machine: FactorisationMachine):
    """A function of a text column that gives each text's score, 0 to 1; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        known = WordHashes()
        parts = text_slices([pd.DataFrame({"text": texts})])
        return pd.Series(np.concatenate([machine.scores(p["text"].tolist(), known) for p in parts]))

    return score


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """`docs` with the column `score` (replaced if there was one); all rows and other columns stay."""
    return docs.withColumn("score", score_column(machine)("text"))
