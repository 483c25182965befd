"""Similarity join of documents on the Jaccard similarity of their five-word shingles, by PartEnum signatures.

Steps:

1. Documents with equal shingle sets form one set; everything after works on sets.
2. Shingles are dealt into blocks by hash. Each block reports, for every set,
   the shingles that other sets have too. A set with too few of them has no
   similar partner and is left out from here on. The others need only their
   shared shingles: the rest never meet.
3. PartEnum: similar sets differ in at most a third of a set's size, k. The
   shingle domain is cut into more than k/2 partitions, so in one of them two
   similar sets differ by one shingle at most. Each partition is cut into three
   parts, of which two must then agree: the three choices of two parts are the
   partition's signatures. The partitioning depends on the size band; bands
   overlap so that any two similar sets share one.
4. Sets with a common signature are candidates. In a large group every member
   is compared with the group's most central member instead of with all.
5. Candidates are compared exactly, and the links joined into components.
6. Large groups may leave similar sets in different components. Two similar
   sets share one of their rarest shingles, so sets of different components that
   do are compared too, and components with such a link become one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import (
    WordHashes, block_count, dealt, finish, lengthened, shingle_set, shortened, text_slices, unpacked, word_hashes,
)
from tripline.session import checkpoint_root

#: Two sets link when LEAST_SHARE[1] * intersection >= LEAST_SHARE[0] * union.
LEAST_SHARE = (75, 100)
SMALL_SET = 32
#: Bytes of a set's marks: one bit for each shingle, at a place that its hash names.
MARK_BYTES = 256


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set (signed)."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def shingle_sets(part: pd.DataFrame, known: WordHashes) -> list[np.ndarray]:
    words, at = word_hashes(part["text"], known, lower=True)
    return [shingle_set(words[a:b]) for a, b in zip(at, at[1:])]


def named_sets(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `set_id` of every text; a text without words has no shingles and a null set_id."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames):
            sets = shingle_sets(part, known)
            names = pd.array([set_id(s) if len(s) else None for s in sets], dtype="Int64")
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets], "set_id": names})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, n_shingles bigint, set_id bigint")


def marks(shingles: np.ndarray) -> bytes:
    """The places of the shingles as bits."""
    bits = np.zeros(8 * MARK_BYTES, np.uint8)
    bits[(mixed(shingles, 77) % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def shared_shingles(docs: DataFrame) -> DataFrame:
    """The sets that may have a similar partner: `set_id`, `size`, their shared `shingles` (packed, the rarest first), the `marks` of these and how `common` they are.

    Blocks of shingles report packed rows to blocks of sets, where each set is
    put together. Within its block a shingle is named by 40 bits of its hash; two
    different ones of a pair of sets are mixed up in about 1 of 10^8 pairs."""
    blocks = block_count(docs.sparkSession)
    least, whole = LEAST_SHARE

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(frames):
            sets = {set_id(s): s for s in shingle_sets(part, known) if len(s)}
            if not sets:
                continue
            names = np.fromiter(sets, np.int64, len(sets))
            sizes = np.array([len(s) for s in sets.values()], np.uint32)
            shingles, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), sizes)
            rows = []
            for block, at in dealt(shingles % np.uint64(blocks), blocks):
                owners, counts = np.unique(owner[at], return_counts=True)
                rows.append((block, names[owners].tobytes(), sizes[owners].tobytes(), counts.astype(np.uint32).tobytes(), shortened(shingles[at] // np.uint64(blocks))))
            yield pd.DataFrame(rows, columns=["block", "sets", "sizes", "counts", "shingles"])

    def shared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        names, sizes = unpacked(group["sets"], np.int64), unpacked(group["sizes"], np.uint32)
        counts = unpacked(group["counts"], np.uint32)
        shingles = lengthened(group["shingles"]) * np.uint64(blocks) + np.uint64(key[0])
        first = np.zeros(len(names), bool)  # a set met in several tasks counts once
        first[np.unique(names, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(names)), counts)
        kept = first[owner]
        owner, shingles = owner[kept], shingles[kept]
        order = np.argsort(shingles)
        ordered = shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        together = np.diff(np.append(starts, len(ordered)))
        sharing = np.empty(len(order), np.int64)
        sharing[order] = np.repeat(together, together)
        kept = sharing > 1
        owner, shingles, sharing = owner[kept], shingles[kept], sharing[kept]
        rows = []
        for part, at in dealt(names[owner] % blocks, blocks):
            owners, counts = np.unique(owner[at], return_counts=True)
            rows.append((part, names[owners].tobytes(), sizes[owners].tobytes(), counts.astype(np.uint32).tobytes(), shingles[at].tobytes(), sharing[at].astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["part", "sets", "sizes", "counts", "shingles", "sharing"])

    def whole_sets(group: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(unpacked(group["sets"], np.int64), return_inverse=True)
        sizes = np.zeros(len(names), np.int64)
        sizes[at] = unpacked(group["sizes"], np.uint32)
        owner = np.repeat(at, unpacked(group["counts"], np.uint32))
        found = np.bincount(owner, minlength=len(names))
        common = np.bincount(owner, np.log(unpacked(group["sharing"], np.uint32)), len(names)) / sizes
        shingles, sharing = unpacked(group["shingles"], np.uint64), unpacked(group["sharing"], np.uint32)
        shingles = shingles[np.lexsort((shingles, sharing, owner))]
        ends = np.cumsum(found)
        kept = np.flatnonzero(found * whole >= sizes * least)
        of_set = [shingles[ends[i] - found[i] : ends[i]] for i in kept]
        return pd.DataFrame(
            {"set_id": names[kept], "size": sizes[kept], "common": common[kept], "shingles": [s.tobytes() for s in of_set],
             "marks": [marks(s) for s in of_set]}
        )

    schema = "block int, sets binary, sizes binary, counts binary, shingles binary"
    found = docs.select("text").mapInPandas(deal, schema).groupBy("block")
    by_set = found.applyInPandas(shared, "part int, sets binary, sizes binary, counts binary, shingles binary, sharing binary")
    return by_set.groupBy("part").applyInPandas(whole_sets, "set_id bigint, size bigint, common double, shingles binary, marks binary")


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    return finish(values ^ np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64))


def signatures(shingles: np.ndarray, size: int) -> np.ndarray:
    """The PartEnum signatures of a set of `size` shingles, of which `shingles` are shared with others.

    Sets of 2^b up to 2^(b+1) shingles are in band b, and in band b-1 too if a
    set of that band can be similar to them. In the smallest bands every
    shingle is a partition of its own."""
    band = size.bit_length() - 1
    bands = [band] + [band - 1] * (band > 0 and 3 * size < 2**band * 4 + 3)
    out = []
    for b in bands:
        if 2**b < SMALL_SET:
            out.append(mixed(shingles, b))
            continue
        count = 2**b * 4 // 9 + 2 + 2**b // 10  # more than half of the largest difference in this band
        place = mixed(shingles, 1000 + b)
        part = ((place >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
        third = (place % np.uint64(3)).astype(np.int64)
        # Sums of mixed shingles name what a set has in each third of each partition.
        named = np.zeros((count, 3), np.uint64)
        np.add.at(named, (part, third), mixed(shingles, b))
        filled = named != 0
        sound = np.count_nonzero(filled.sum(axis=1) >= 2) > size // 6
        for left, right, salt in ((0, 1, 1), (0, 2, 2), (1, 2, 3)):
            # With enough partitions that are not nearly empty, one of those is shared: empty choices aren't needed.
            used = filled[:, left] | filled[:, right] | (not sound)
            value = mixed(named[:, left], salt) + mixed(named[:, right], 10 + salt) + np.arange(count, dtype=np.uint64)
            out.append(mixed(value[used], 100 * b + salt))
    return np.concatenate(out)


def packed_pairs(found: list[np.ndarray], blocks: int) -> pd.DataFrame:
    """The distinct pairs of names in `found`, lesser name first, dealt into `blocks` parts."""
    both = np.sort(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=1)
    both = np.unique(both[both[:, 0] != both[:, 1]], axis=0)
    rows = [(part, both[at].tobytes()) for part, at in dealt(both.sum(axis=1) % blocks, blocks)]
    return pd.DataFrame(rows, columns=["part", "pairs"])


def distinct_pairs(packed: DataFrame) -> DataFrame:
    """Each pair (`a`, `b`) once, from rows made by `packed_pairs`."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        both = np.unique(unpacked(group["pairs"], np.int64).reshape(-1, 2), axis=0)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    return packed.groupBy("part").applyInPandas(run, "a bigint, b bigint")


def candidate_pairs(sets: DataFrame, small_group: int = 4) -> DataFrame:
    """Pairs (`a`, `b`) of sets with a common signature; in a group of more than `small_group` sets, each with the centre.

    The centre is the set whose shingles are the most common ones: of a group
    of edited copies, the least edited. A set has many signatures and so meets
    the centres of many groups."""
    blocks = block_count(sets.sparkSession)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                found = [signatures(np.frombuffer(s, np.uint64), int(n)) for s, n in zip(part["shingles"], part["size"])]
                values, owner = np.concatenate(found), np.repeat(np.arange(len(part)), [len(x) for x in found])
                names, common = part["set_id"].to_numpy(np.int64), part["common"].to_numpy(np.float64)
                rows = []
                for block, at in dealt(values % np.uint64(blocks), blocks):
                    owners, counts = np.unique(owner[at], return_counts=True)
                    rows.append((block, names[owners].tobytes(), common[owners].tobytes(), counts.astype(np.uint32).tobytes(), values[at].tobytes()))
                yield pd.DataFrame(rows, columns=["block", "sets", "common", "counts", "signatures"])

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        names, common = unpacked(group["sets"], np.int64), unpacked(group["common"], np.float64)
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort((names, -common))] = np.arange(len(names))
        values = unpacked(group["signatures"], np.uint64)
        owner = np.repeat(np.arange(len(names)), unpacked(group["counts"], np.uint32))
        order = np.lexsort((rank[owner], values))
        values, owner = values[order], owner[order]
        starts = np.concatenate([[True], values[1:] != values[:-1]])
        begin = np.maximum.accumulate(np.where(starts, np.arange(len(values)), 0))
        total = np.bincount(begin, minlength=len(values))[begin]
        found = []
        for centre in range(small_group - 1):
            at = np.flatnonzero((np.arange(len(values)) - begin > centre) & ((centre == 0) | (total <= small_group)))
            found.append(np.stack([names[owner[begin[at] + centre]], names[owner[at]]], axis=1))
        return packed_pairs(found, blocks)

    schema = "block int, sets binary, common binary, counts binary, signatures binary"
    return distinct_pairs(sets.mapInPandas(deal, schema).groupBy("block").applyInPandas(pairs, "part int, pairs binary"))


def separated_pairs(sets: DataFrame, rooted: DataFrame) -> DataFrame:
    """Pairs (`a`, `b`) of sets that may be similar although their roots (`set_id`, `root`) differ.

    A set of n shingles has at least 75% of n in common with any similar one, so
    the first they share, in order of rarity, is among the rarest quarter of both.
    What follows it in each set must still suffice for the whole intersection.
    A group whose members all have one root, such as thousands of copies, gives
    no pair; in others only members outside the most frequent root are compared
    with the rest."""
    least, whole = LEAST_SHARE
    blocks = block_count(sets.sparkSession)
    pair_cells = 4_000_000

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                names, roots = part["set_id"].to_numpy(np.int64), part["root"].to_numpy(np.int64)
                sizes, found = part["size"].to_numpy(np.uint32), part["found"].to_numpy(np.int64)
                used = np.array([len(s) // 8 for s in part["rarest"]])
                values, owner = unpacked(part["rarest"], np.uint64), np.repeat(np.arange(len(part)), used)
                place = np.arange(len(values)) - np.repeat(np.cumsum(used) - used, used)
                left = (found[owner] - place).astype(np.uint32)
                rows = []
                for block, at in dealt(values % np.uint64(blocks), blocks):
                    who = owner[at]
                    rows.append((block, names[who].tobytes(), roots[who].tobytes(), sizes[who].tobytes(), left[at].tobytes(), values[at].tobytes()))
                yield pd.DataFrame(rows, columns=["block", "sets", "roots", "sizes", "left", "shingles"])

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        values, roots = unpacked(group["shingles"], np.uint64), unpacked(group["roots"], np.int64)
        order = np.lexsort((roots, values))
        values, roots, names = values[order], roots[order], unpacked(group["sets"], np.int64)[order]
        sizes, left = (unpacked(group[c], np.uint32)[order].astype(np.int64) for c in ("sizes", "left"))
        cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if roots[a] == roots[b - 1]:
                continue
            kinds, counts = np.unique(roots[a:b], return_counts=True)
            strays = a + np.flatnonzero(roots[a:b] != kinds[counts.argmax()])
            step = max(1, pair_cells // (b - a))
            for some in (strays[i : i + step, None] for i in range(0, len(strays), step)):
                enough = np.minimum(left[some], left[a:b]) * (whole + least) >= least * (sizes[some] + sizes[a:b])
                x, y = np.nonzero(enough & (roots[some] != roots[a:b]))
                found.append(np.stack([names[some[x, 0]], names[a + y]], axis=1))
        return packed_pairs(found, blocks)

    found = F.length("shingles") / 8
    rarest = sets.select(
        "set_id", "size", found.cast("bigint").alias("found"),
        F.expr(f"substring(shingles, 1, cast(length(shingles) - 8 * ceil(size * {least} / {whole}) + 8 as int))").alias("rarest"),
    )
    schema = "block int, sets binary, roots binary, sizes binary, left binary, shingles binary"
    dealt_rows = rarest.join(rooted, "set_id").mapInPandas(deal, schema)
    return distinct_pairs(dealt_rows.groupBy("block").applyInPandas(pairs, "part int, pairs binary"))


def similar_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, by their exact intersection.

    The marks go to every pair first, the sets only to those that these leave open: a shingle whose place is
    not marked in the other set is certainly not in the intersection."""
    least, whole = LEAST_SHARE

    @F.pandas_udf("boolean")
    def open_pair(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series, found_a: pd.Series, found_b: pd.Series) -> pd.Series:
        x, y = (unpacked(c, np.uint8).reshape(len(a), MARK_BYTES) for c in (a, b))
        alone = lambda own, other: np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64)
        most = np.minimum(found_a - alone(x, y), found_b - alone(y, x))
        return whole * most >= least * (size_a + size_b - most)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        out = []
        for x, y, m, n in zip(a, b, size_a, size_b):
            both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            out.append(whole * both >= least * (m + n - both))
        return pd.Series(out, dtype=bool)

    found = (F.length("shingles") / 8).cast("bigint")
    light = lambda name: sets.select(
        F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), found.alias(f"found_{name}"), F.col("marks").alias(f"marks_{name}")
    )
    near = pairs.join(light("a"), "a").join(light("b"), "b")
    near = near.where(F.least("size_a", "size_b") * whole >= F.greatest("size_a", "size_b") * least)
    near = near.where(open_pair("marks_a", "marks_b", "size_a", "size_b", "found_a", "found_b")).select("a", "b", "size_a", "size_b")
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    full = near.join(side("a"), "a").join(side("b"), "b")
    return full.where(similar("set_a", "set_b", "size_a", "size_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` for every node of the links (`a`, `b`): nodes that are connected have the same root.

    Each round points every node at the least root among its neighbours and
    then at that root's root, so chains shorten by half or more. Rounds are
    written to the checkpoint folder; they end when no root changes."""
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")).checkpoint()
    while True:
        of = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        near = edges.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        # A root that meets a lesser one takes its whole tree along.
        moved = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        told = moved.groupBy("root").agg(F.min("near").alias("new"))
        joined = moved.join(told, "root").select("node", F.col("root").alias("old"), F.least("near", "new").alias("mid"))
        top = told.select(F.col("root").alias("mid"), F.col("new").alias("top"))
        after = joined.join(top, "mid", "left").select("node", "old", F.least("mid", F.coalesce("top", "mid")).alias("root")).checkpoint()
        if after.where("old <> root").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def set_roots(sets: DataFrame) -> DataFrame:
    """`set_id` and `root` of every set that may have a similar partner; sets connected by links have one root."""
    near = components(similar_pairs(sets, candidate_pairs(sets))).withColumnRenamed("node", "set_id")
    rooted = sets.select("set_id").join(near, "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root")).checkpoint()
    links = similar_pairs(sets, separated_pairs(sets, rooted))
    for side in ("a", "b"):
        links = links.join(rooted.select(F.col("set_id").alias(side), F.col("root").alias(f"root_{side}")), side)
    wider = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    wider = wider.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return rooted.join(wider, "root", "left").select("set_id", F.coalesce("top", "root").alias("root"))


def document_components(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    The component's id is the least doc_id that links reach. A text without
    words links with nothing; texts of under five words link if their words are
    the same. Rows with the same doc_id are treated as separate texts; a null id is
    never a component's id if there is another."""
    checkpoint_root(docs.sparkSession)
    named = named_sets(docs).checkpoint()
    sets = shared_shingles(docs).checkpoint()
    least = named.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = least.join(set_roots(sets), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of = grouped.join(groups, "root").select("set_id", "component_id")
    return named.join(of, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
