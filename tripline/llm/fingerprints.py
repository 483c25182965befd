"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch keeps the k smallest distinct hashes of a document's five-word
shingles. Sketches of parts merge into the sketch of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles;
a document with at most k shingles is compared exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.words import WordHashes, block_count, shingle_set, text_slices, word_hashes

SKETCH_SIZE = 256
FIRST_ID = -(2**63)


def sketch(words: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The k smallest shingle hashes, ascending."""
    return shingle_set(words)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts taken together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity of the two shingle sets; 1 if both are empty."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both)


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated size of the shingle set; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    if not len(a):
        return 1.0
    j = resemblance(a, b, k)
    return min(1.0, j / (1 + j) * (distinct_shingles(a, k) + distinct_shingles(b, k)) / distinct_shingles(a, k))


def packed(a: np.ndarray) -> str:
    """A sketch as text (base64 of little-endian 64-bit hashes)."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def parsed(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8").astype(np.uint64)


def document_fingerprints(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """`doc_id` and `fingerprint` (text) of every row. A text without words has an empty fingerprint."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames):
            words, at = word_hashes(part["text"], known, lower=True)
            yield pd.DataFrame(
                {"doc_id": part["doc_id"], "fingerprint": [packed(sketch(words[a:b], k)) for a, b in zip(at, at[1:])]}
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, fingerprint string")


def merged_fingerprints(prints: DataFrame, key: str, k: int = SKETCH_SIZE, salts: int = 64) -> DataFrame:
    """One fingerprint for all rows of each `key`.

    Rows of a key are merged in `salts` groups first and those results then, so
    a key with most of the rows is not merged by one task. Null fingerprints count as empty."""

    def run(names: list[str]):
        def fold(group: pd.DataFrame) -> pd.DataFrame:
            out = np.zeros(0, np.uint64)
            for text in group["fingerprint"].dropna():
                out = merge(out, parsed(text), k)
            return group.iloc[:1][names].assign(fingerprint=packed(out))

        return fold

    kind = prints.schema[key].dataType.simpleString()
    rows = prints.select(F.col(key), "fingerprint", F.pmod(F.xxhash64("fingerprint"), F.lit(salts)).alias("salt"))
    part = rows.groupBy(key, "salt").applyInPandas(run([key, "salt"]), f"`{key}` {kind}, salt bigint, fingerprint string")
    return part.groupBy(key).applyInPandas(run([key]), f"`{key}` {kind}, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and `next_text`, the text of the row with the next doc_id (after the last: the first).

    Ids are cut into ranges of about equal counts and each range is ordered by
    itself. The first row of a range is sent to the range before it as well,
    where it only serves as the last row's successor. Rows with the same id
    follow each other by text; a null id comes before all others."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "at", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID))
    )
    parts = 4 * block_count(spark)
    found = rows.select(F.percentile_approx("at", [i / parts for i in range(parts)], 20 * parts)).first()[0]
    if not found:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    edges = np.unique(np.array(found, np.int64))

    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(edges, ids.to_numpy(np.int64), side="right") - 1, 0))

    number = F.pandas_udf(range_of, "bigint")
    starts = rows.select("at", number("at").alias("part")).groupBy("part").agg(F.min("at").alias("at")).collect()
    first = np.array(sorted(r["at"] for r in starts), np.int64)

    def places(ids: pd.Series) -> pd.Series:
        at = ids.to_numpy(np.int64)
        own = np.searchsorted(first, at, side="right") - 1
        return pd.Series([[p, (p - 1) % len(first)] if first[p] == x else [p] for p, x in zip(own, at)])

    spread = rows.select("*", F.posexplode(F.pandas_udf(places, "array<bigint>")("at")).alias("guest", "part"))
    order = Window.partitionBy("part").orderBy("guest", "at", "text")
    return (
        spread.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "next_text")
    )


def edited_fingerprints(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it.

    The edited copy has the last quarter of its characters replaced by as many
    from the start of the next document. Columns: doc_id, n_chars, edited_sha256
    (of the copy), fingerprint, edited_fingerprint, near_edited, near_next (estimated
    resemblance to the edited copy and to the next document)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames, 3_000_000):
            texts, following = part["text"].tolist(), part["next_text"].tolist()
            edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
            sketches = []
            for column in (texts, edited, following):
                words, at = word_hashes(column, known, lower=True)
                sketches.append([sketch(words[a:b], k) for a, b in zip(at, at[1:])])
            own, changed, after = sketches
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_chars": [len(t) for t in texts],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                    "fingerprint": [packed(s) for s in own],
                    "edited_fingerprint": [packed(s) for s in changed],
                    "near_edited": [resemblance(a, b, k) for a, b in zip(own, changed)],
                    "near_next": [resemblance(a, b, k) for a, b in zip(own, after)],
                }
            )

    return with_next_text(docs).mapInPandas(
        run,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
