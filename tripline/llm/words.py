"""Words, word-sequence hashes, and rows that carry packed arrays between tasks.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Hashes are 64 bits wide; two different word
sequences are taken as equal with a chance of about 1 in 10^19 per comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 250_000


class WordHashes(dict):
    """Hash of each word (bytes), remembered while the table of words is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def text_slices(frames: Iterable[pd.DataFrame], max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of `frames` in slices of about `max_chars` characters of text; null texts become empty."""
    for frame in frames:
        if not len(frame):
            continue
        frame = frame.assign(text=frame["text"].fillna(""))
        part = np.cumsum(frame["text"].str.len().to_numpy(np.int64)) // max_chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(frame)]
        for a, b in zip(cuts, cuts[1:]):
            yield frame.iloc[a:b]


def word_hashes(texts: Iterable[str], known: WordHashes, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and where each text begins (and the last ends).

    `lower` lower-cases A-Z first."""
    words: list[bytes] = []
    bounds = [0]
    for text in texts:
        raw = text.encode("utf-8", "replace")
        words += (raw.lower() if lower else raw).split()
        bounds.append(len(words))
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.array(bounds)


def finish(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of `n` consecutive words."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out ^ (out >> np.uint64(29))) * MIX + words[k : k + count]
    return finish(out)


def shingle_set(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the `n`-word shingles; of the whole sequence if it is shorter."""
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


def block_count(spark: SparkSession) -> int:
    """Blocks into which hashes are dealt: as many as the session has shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_sample(ids: Column, share: float) -> Column:
    """Whether the hash of an id lies in the lowest `share` of all 64-bit hashes, however small that share is."""
    return F.xxhash64(ids) <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))


def dealt(block: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each block that occurs, its number and the positions of its entries, in their order."""
    order = np.argsort(block.astype(np.uint16 if blocks < 65536 else np.uint32), kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b] : cuts[b + 1]]


def unpacked(column: Iterable[bytes], dtype) -> np.ndarray:
    """The arrays packed in the cells of a column, one after another."""
    return np.frombuffer(b"".join(column), dtype)


def shortened(values: np.ndarray) -> bytes:
    """The low five bytes of each value."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def lengthened(column: Iterable[bytes]) -> np.ndarray:
    """The values packed by `shortened` in the cells of a column, one after another."""
    low = np.frombuffer(b"".join(column), np.uint8).reshape(-1, 5)
    out = np.zeros((len(low), 8), np.uint8)
    out[:, :5] = low
    return out.view("<u8").ravel().astype(np.uint64)
