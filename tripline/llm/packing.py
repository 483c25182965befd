"""Packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

A solution is a list of bins (sequences). Crossover takes the fullest bins of
one parent whole, removes the other parent's bins that share a document with
them, and puts the displaced documents back by best fit, longest first.
Documents are dealt into blocks; each block is evolved on several islands at
once, and the islands' best solutions then meet and are crossed once more.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 2
SEQUENCE_TOKENS = 1024
# White space in long runs is encoded apart: the pattern's matcher cannot look back over a million characters.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")
#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and the special tokens, of a byte-level BPE `tokenizer.json`."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    symbols = byte_symbols()
    return {bytes(map(symbols.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in special}, special


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text. A run of white space is one piece, but for its last character if more text follows."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all"), [END_ID]]).astype("<u4")


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids (and the end id) as pieces of at most `size` tokens.

    A document that fits is one piece; of a longer one the first piece is the
    short one and all others are full. Columns: doc_id, piece, start, length,
    ids_crc32 (of the piece's ids as little-endian 32-bit integers)."""
    ranks, special = load_vocabulary(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("documents", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = token_ids(encoding, text or "")
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc_id, p, a, b - a, zlib.crc32(ids[a:b].tobytes())) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


class Packing:
    """Bins of items of given lengths, none over the capacity."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] | None = None):
        self.lengths, self.capacity = lengths, capacity
        self.bins = bins or []
        self.free = [capacity - sum(lengths[i] for i in b) for b in self.bins]

    def best_fit(self, items: list[int]) -> "Packing":
        """Put each item into the open bin that it fills most, or into a new one."""
        by_free: dict[int, list[int]] = {}
        open_sizes = 0
        for b, free in enumerate(self.free):
            by_free.setdefault(free, []).append(b)
            open_sizes |= 1 << free
        for i in items:
            need = self.lengths[i]
            fitting = open_sizes >> need
            if fitting:
                free = need + (fitting & -fitting).bit_length() - 1
                b = by_free[free].pop()
                if not by_free[free]:
                    open_sizes ^= 1 << free
                self.bins[b].append(i)
            else:
                free, b = self.capacity, len(self.bins)
                self.bins.append([i])
                self.free.append(0)
            self.free[b] = left = free - need
            by_free.setdefault(left, []).append(b)
            open_sizes |= 1 << left
        return self

    def fitness(self) -> tuple[int, float]:
        """Fewer bins first; among equals, free space gathered in few bins."""
        return len(self.bins), -float(np.square(np.array(self.free, np.float64)).sum())

    def crossed(self, other: "Packing", share: float) -> "Packing":
        """This packing with `share` of the bins of `other`, its fullest, put in whole."""
        taken = sorted(range(len(other.bins)), key=other.free.__getitem__)[: max(1, int(share * len(other.bins)))]
        new = [list(other.bins[b]) for b in taken]
        inside = {i for b in new for i in b}
        displaced: list[int] = []
        for b in self.bins:
            if inside.isdisjoint(b):
                new.append(list(b))
            else:
                displaced += (i for i in b if i not in inside)
        displaced.sort(key=self.lengths.__getitem__, reverse=True)
        return Packing(self.lengths, self.capacity, new).best_fit(displaced)


def evolve(population: list[Packing], generations: int, random: np.random.Generator) -> Packing:
    """The best packing after `generations` crossovers, or as soon as no packing can be better."""
    lengths, capacity = population[0].lengths, population[0].capacity
    least = -(-sum(lengths) // capacity)
    population.sort(key=Packing.fitness)
    for _ in range(generations):
        if len(population[0].bins) <= least or len(population) < 2:
            break
        a, b = random.choice(len(population), 2, replace=False)
        child = population[a].crossed(population[b], random.uniform(0.2, 0.8))
        if child.fitness() < population[-1].fitness():
            population[-1] = child
            population.sort(key=Packing.fitness)
    return population[0]


def pack_pieces(
    pieces: DataFrame, rows: int, size: int = SEQUENCE_TOKENS, block_rows: int = 8192, islands: int = 2,
    population: int = 6, generations: int = 24,
) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, in as few sequences as the search finds.

    `rows` is about how many pieces there are; blocks of about `block_rows` are
    packed separately, each wasting less than one sequence beyond what the
    search leaves. All columns are kept. Repeated rows are separate pieces."""
    blocks = max(1, round(rows / block_rows))
    names = pieces.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    order = ["length", "doc_id", "piece", "start"]

    def on_island(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng([key[0], key[1]])
        group = group.sort_values(order, ascending=False, kind="stable")
        lengths = group["length"].tolist()
        first = []
        for n in range(population):
            spread = np.array(lengths) * (1 + (0.1 * n + 0.05 * key[1]) * random.random(len(lengths)))
            first.append(Packing(lengths, size).best_fit(np.argsort(-spread, kind="stable").tolist()))
            if len(first[-1].bins) * size - sum(lengths) < size:
                break
        best = evolve(first, generations, random)
        place = np.empty(len(lengths), np.int64)
        for number, items in enumerate(best.bins):
            place[items] = number
        return group.assign(bin=place)

    def migrated(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([*order, "island"], ascending=False, kind="stable")
        elites = []
        for _, own in group.groupby("island"):
            bins: list[list[int]] = [[] for _ in range(int(own["bin"].max()) + 1)]
            for i, b in enumerate(own["bin"]):
                bins[b].append(i)
            elites.append(Packing(own["length"].tolist(), size, bins))
        best = evolve(elites, generations, np.random.default_rng(key[0]))
        out = group[group["island"] == group["island"].iloc[0]].copy()
        number, offset = np.empty(len(out), np.int64), np.empty(len(out), np.int64)
        for n, items in enumerate(best.bins):
            at = np.cumsum([0, *(best.lengths[i] for i in items)])
            number[items], offset[items] = n, at[:-1]
        return out.assign(sequence_id=key[0] * 2**32 + number, offset=offset)[[*names, "sequence_id", "offset"]]

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))).withColumn(
        "island", F.explode(F.array(*[F.lit(i) for i in range(islands)]))
    )
    evolved = dealt.groupBy("block", "island").applyInPandas(on_island, f"{kinds}, block bigint, island int, bin bigint")
    return evolved.groupBy("block").applyInPandas(migrated, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents packed into sequences of at most `size` tokens: one row per piece.

    A null or empty text is a piece of one token, the end id."""
    # About four characters make a token; long documents are many pieces.
    rows = docs.agg(F.sum(1 + F.coalesce(F.length("text"), F.lit(0)) / (4 * size))).first()[0] or 0
    return pack_pieces(token_pieces(docs, vocabulary, size), rows, size)
