"""Removal of passages that an earlier document has too, by a join on hashed phrases.

Every 13-word phrase of the corpus is dealt into blocks. A phrase
goes to the block chosen by its least five-word hash, so neighbouring phrases
mostly stay together and a repeated passage meets its original in few blocks.
Each block marks the phrases that a document with a smaller id has as well.
All phrases are looked up, so a passage of 13 words or more is found wherever it
begins and ends.

Documents travel in slices. Within a slice only the smallest document with a
phrase sends it on; the others already know that they repeat it. A phrase that
very many documents have so reaches its block once from each slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import WordHashes, block_count, dealt, gram_hashes, text_slices, unpacked, word_hashes

PHRASE = 13
SEED = 5
LAST = 2**63 - 1
SLICE = "slice bigint, docs binary, keys binary, ends binary, marked binary"
WORD = re.compile(r"[^ \t-\r]+")


def least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """For each position the least of `n` values from there on (n between 8 and 16)."""
    for step in (1, 2, 4):
        values = np.minimum(values[:-step], values[step:])
    return np.minimum(values[: len(values) - (n - 8)], values[n - 8 :])


def packed_positions(at: np.ndarray) -> bytes:
    """Ascending positions as their distances, which compress well."""
    return np.diff(at, prepend=0).astype(np.int32).tobytes()


def positions(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.int32).astype(np.int64))


def deal_phrases(part: pd.DataFrame, known: WordHashes, blocks: int) -> pd.DataFrame:
    """The phrases of a slice by block, and one row, in any block, that describes the slice itself."""
    part = part.sort_values(["at", "key"], kind="stable")
    docs, keys = part["at"].to_numpy(np.int64), part["key"].to_numpy(np.int64)
    words, bounds = word_hashes(part["text"], known)
    name = xxhash.xxh3_64_intdigest(docs.tobytes() + keys.tobytes()) - 2**63
    owner = np.repeat(np.arange(len(docs)), np.diff(bounds))
    phrases = gram_hashes(words, PHRASE)
    whole = np.flatnonzero(owner[: len(phrases)] == owner[PHRASE - 1 :]) if len(phrases) else np.zeros(0, np.int64)
    marked = np.zeros(0, np.int64)
    rows = []
    if len(whole):
        values, of = phrases[whole], docs[owner[whole]]
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(of[order[starts]], np.diff(np.append(starts, len(order))))
        repeats = of > least
        marked, whole = whole[repeats], whole[~repeats]
        block = least_of_next(gram_hashes(words, SEED), PHRASE - SEED + 1)[whole] % np.uint64(blocks)
        for b, at in dealt(block, blocks):
            chosen = whole[at]
            owners, counts = np.unique(docs[owner[chosen]], return_counts=True)
            rows.append((b, name, owners.tobytes(), counts.astype(np.uint32).tobytes(), phrases[chosen].tobytes(), packed_positions(chosen), None, None, None))
    rows.append((name % blocks, name, docs.tobytes(), None, None, None, keys.tobytes(), bounds[1:].astype(np.int64).tobytes(), packed_positions(marked)))
    return pd.DataFrame(rows, columns=["block", "slice", "docs", "counts", "phrases", "places", "keys", "ends", "marked"])


def mark_phrases(group: pd.DataFrame) -> pd.DataFrame:
    """For each slice the places of phrases that a smaller document of another slice has."""
    about = group[group["keys"].notna()]
    sent = group[group["keys"].isna()]
    out = [about[["slice", "docs", "keys", "ends", "marked"]]]
    if len(sent):
        values = unpacked(sent["phrases"], np.uint64)
        of = np.repeat(unpacked(sent["docs"], np.int64), unpacked(sent["counts"], np.uint32))
        order = np.argsort(values)
        ordered = values[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.minimum.reduceat(of[order], starts)
        repeats = np.empty(len(order), bool)
        repeats[order] = of[order] > np.repeat(least, np.diff(np.append(starts, len(order))))
        at, rows = 0, []
        for name, places in zip(sent["slice"], sent["places"]):
            places = positions(places)
            found = places[repeats[at : at + len(places)]]
            at += len(places)
            if len(found):
                rows.append((name, packed_positions(found)))
        out.append(pd.DataFrame(rows, columns=["slice", "marked"]))
    return pd.concat(out).reindex(columns=["slice", "docs", "keys", "ends", "marked"]).astype(object).where(lambda x: x.notna(), None)


def slice_spans(group: pd.DataFrame) -> pd.DataFrame:
    """For each document of a slice with repeated phrases the words that they cover, as runs from start to end."""
    about = group[group["keys"].notna()].iloc[0]
    docs, keys, ends = (np.frombuffer(about[c], np.int64) for c in ("docs", "keys", "ends"))
    size = int(ends[-1])
    change = np.zeros(size + PHRASE + 1, np.int32)
    for packed in group["marked"]:
        at = positions(packed)
        np.add.at(change, at, 1)
        np.add.at(change, at + PHRASE, -1)
    covered = np.cumsum(change)[:size] > 0
    rows, begin = [], 0
    for doc, key, end in zip(docs, keys, ends):
        own = np.concatenate([[0], covered[begin:end], [0]]).astype(np.int8)
        if own.any():
            rows.append((doc, key, np.flatnonzero(np.diff(own)).astype(np.int32).tobytes()))
        begin = end
    return pd.DataFrame(rows, columns=["at", "key", "runs"])


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `at`, the id by which documents are ordered (a null comes last), and `key`, a hash of the text."""
    return docs.withColumns({"at": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)), "key": F.xxhash64("text")})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """`at`, `key` and `runs` (packed starts and ends, in words) for every document that repeats a smaller one's phrases."""
    blocks = block_count(docs.sparkSession)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames):
            yield deal_phrases(part, known, blocks)

    sent = keyed(docs.select("doc_id", "text")).select("at", "key", "text").mapInPandas(
        deal,
        "block int, slice bigint, docs binary, counts binary, phrases binary, places binary, keys binary, ends binary, marked binary",
    )
    marked = sent.groupBy("block").applyInPandas(mark_phrases, SLICE)
    return marked.groupBy("slice").applyInPandas(slice_spans, "at bigint, key bigint, runs binary").dropDuplicates(["at", "key"])


def with_runs(docs: DataFrame) -> DataFrame:
    """Every row of `docs` as the struct `doc`, with `runs`, which is null where nothing is repeated."""
    found = repeated_runs(docs)
    rows = keyed(docs.select("doc_id", "text", F.struct("*").alias("doc"))).select("at", "key", "doc")
    return rows.join(found, ["at", "key"], "left").select("doc", "runs")


def kept_words(text: str, runs: bytes | None) -> tuple[int, list[bytes]]:
    """How many words a text has, and those that stay."""
    words = text.encode("utf-8", "replace").split()
    if runs is None:
        return len(words), words
    cuts = [0, *np.frombuffer(runs, np.int32).tolist(), len(words)]
    return len(words), [w for a, b in zip(cuts[::2], cuts[1::2]) for w in words[a:b]]


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, with the white space before each cut word.

    All rows and columns stay; a text may become empty."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for text, packed in zip(texts, runs):
            if packed is not None:
                words = [m.end() for m in WORD.finditer(text)]
                at, parts = 0, []
                edges = np.frombuffer(packed, np.int32).tolist()
                for start, end in zip(edges[::2], edges[1::2]):
                    parts.append(text[at : words[start - 1] if start else 0])
                    at = words[end - 1]
                text = "".join([*parts, text[at:]]).lstrip(" \t\n\v\f\r") if edges[0] == 0 else "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    cells = [cut("doc.text", "runs").alias(n) if n == "text" else F.col("doc")[n].alias(n) for n in docs.columns]
    return with_runs(docs).select(*cells)
