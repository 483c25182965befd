"""Conversations that begin alike, as a tree of their shared prefixes.

A node stands for one sequence of turns (role and text) with which at least one
conversation begins; the root for the empty one. Conversations that share a node can share
the work done on it, for instance a model's cached state, and the tree tells how much that saves.

Totals over subtrees are found by parallel tree contraction, in rounds of joins: chains of
nodes with one child each are skipped by pointer jumping, then all leaves give their
totals to their parents. A round leaves at most half of the leaves, however deep the tree is.
Afterwards the skipped nodes get their totals back, last round first.

Turns are ordered by `turn`, null first; equal ones in an order that does not depend
on the input's. A null role or text is an empty one; rows without a conversation are left out.
Repeated rows are repeated turns. Prefixes are told apart by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.running import with_running
from tripline.session import new_work_dir

TURNS_IN_PART = 256
IDS_IN_PART = 65_536
ROOT = "X'" + "00" * 16 + "'"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _node(first: Column, second: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0")))


def prefixes(turns: DataFrame, work: str) -> DataFrame:
    """One row per turn: `conv_id`, `depth` (from 1), `node` of the prefix that ends there, `up` of the one before, `chars` of the text.

    A prefix is named by the exclusive or of its turns' hashes, each taken with the turn's place."""
    texts = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / TURNS_IN_PART), F.lit(-(2**62))).alias("part"),
        F.xxhash64(F.lit(1), *texts).alias("a"), F.xxhash64(F.lit(2), *texts).alias("b"), F.length(texts[1]).cast("bigint").alias("chars"),
    )
    hashed = _written(hashed, f"{work}/turns")
    placed = with_running(hashed, ["conv_id"], "part", ["turn", "a", "b"], {"depth": F.lit(1).cast("bigint")})
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    summed = with_running(placed, ["conv_id"], "part", ["depth"], {"all_a": F.col("a"), "all_b": F.col("b")}, xor=True)
    before = [F.col(f"all_{c}").bitwiseXOR(F.col(c)) for c in "ab"]
    return summed.select("conv_id", "depth", _node(F.col("all_a"), F.col("all_b")).alias("node"), _node(*before).alias("up"), "chars")


def _skipping(rows: DataFrame, chain: DataFrame, values: list[str]) -> DataFrame:
    """`rows` with `up` moved past the chain node that it names, if it names one; `above` grows by what is skipped."""
    skipped = chain.select(*[F.col(c).alias(f"_{c}") for c in ("node", "up", "top", *values, *[f"above_{v}" for v in values])])
    above = {f"above_{v}": F.col(f"above_{v}") + F.coalesce(F.col(f"_{v}") + F.col(f"_above_{v}"), F.lit(0)) for v in values}
    moved = rows.join(skipped, F.col("up") == F.col("_node"), "left").withColumns(
        {"up": F.coalesce("_up", "up"), "top": F.coalesce("_top", "top"), "moved": F.col("_node").isNotNull(), **above}
    )
    return moved.select(*[c for c in moved.columns if not c.startswith("_")])


def subtree_totals(tree: DataFrame, values: list[str], work: str) -> DataFrame:
    """For every node the sums of the columns `values` over its subtree, itself included.

    Input: `node` (binary, unique), `up` (its parent; null for a root) and the values, whole numbers.
    While contracting, a node holds what it has been given so far, and `above_` of each value is what
    the nodes skipped between it and `up` hold. The total of a skipped node is that of the first
    node kept below its chain, plus what is above that one, less what is above itself."""
    spark = tree.sparkSession
    kids = tree.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    left = tree.join(kids, "node", "left").select(
        "node", "up", F.coalesce("kids", F.lit(0)).alias("kids"), *values, *[F.lit(0).cast("bigint").alias(f"above_{v}") for v in values]
    )
    left = _written(left, f"{work}/left-0")
    rounds = 0
    while not left.isEmpty():
        at = f"{work}/round-{rounds}"
        single = (F.col("kids") == 1) & F.col("up").isNotNull()
        chain = left.where(single).withColumn("top", F.col("node"))
        jumps, more = 0, True
        while more:
            chain = _written(_skipping(chain, chain, values), f"{at}/jump-{jumps}")
            jumps, more = jumps + 1, not chain.where("moved").isEmpty()
        chain.select("node", "top", *[f"above_{v}" for v in values]).write.parquet(f"{at}/chain")
        rest = left.where(~single).withColumn("top", F.lit(None).cast("binary"))
        rest = _written(_skipping(rest, chain, values), f"{at}/rest")
        leaves = rest.where("kids = 0")
        leaves.select("node", *values).write.parquet(f"{at}/totals")
        given = leaves.groupBy(F.col("up").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"given_{v}") for v in values]
        )
        left = rest.where("kids > 0").join(given, "node", "left").select(
            "node", "up", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *[(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values], *[f"above_{v}" for v in values],
        )
        rounds += 1
        left = _written(left, f"{work}/left-{rounds}")

    known: list[str] = []
    for number in reversed(range(rounds)):
        at = f"{work}/round-{number}"
        known.append(f"{at}/totals")
        below = spark.read.parquet(f"{at}/rest").where(F.col("top").isNotNull()).select("node", "top", *[f"above_{v}" for v in values])
        below = below.join(spark.read.parquet(*known), "node").select("top", *[(F.col(v) + F.col(f"above_{v}")).alias(v) for v in values])
        again = spark.read.parquet(f"{at}/chain").join(below, "top")
        again.select("node", *[(F.col(v) - F.col(f"above_{v}")).alias(v) for v in values]).write.parquet(f"{at}/again")
        known.append(f"{at}/again")
    return spark.read.parquet(*known) if known else left.select("node", *values)


def id_digests(ends: DataFrame) -> DataFrame:
    """For every `node` the SHA-256 of its `conv_id`s in ascending order, joined by commas: `ends_sha256`.

    Stretches of ids are joined first; the task that then digests a node reads them one after another and keeps none."""
    part = F.floor(F.col("conv_id") / IDS_IN_PART).alias("part")
    listed = ends.groupBy("node", part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            done = []
            for now, ids in zip(frame["node"], frame["ids"]):
                if now != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    dealt = listed.repartition("node").sortWithinPartitions("node", "part")
    return dealt.select("node", "ids").mapInPandas(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of the prefixes of all conversations, one row per node.

    Input: `conv_id`, `turn`, `role`, `text`; `conversations` (`conv_id`) names those that may have no turns.
    Columns: `conv_id` (smallest of the conversations that begin so), `depth`, `parent_conv_id` (the parent's `conv_id`),
    `n_convs`, `n_children`, `n_leaves` (childless nodes of the subtree), `saved_tokens` (characters that need not be
    read again if every node of the subtree is read once), `ends_sha256` (see `id_digests`; of the conversations that end there).
    Without conversations there are no nodes."""
    work = new_work_dir(turns.sparkSession, "trie")
    steps = _written(prefixes(turns, work), f"{work}/prefixes")
    root = F.expr(ROOT)
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", F.col("last.node").alias("node"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        last = last.join(named, "conv_id", "full").select("conv_id", F.coalesce("node", root).alias("node"))
    last = _written(last, f"{work}/last")

    counted = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    top = last.agg(*counted).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("binary").alias("up"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(0).cast("bigint").alias("chars"), "conv_id", "n_convs",
    )
    nodes = steps.groupBy("node", "up", "depth", "chars").agg(*counted).unionByName(top)
    kids = nodes.groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(kids, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = _written(nodes, f"{work}/nodes")

    own = nodes.select(
        "node", "up", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"], work), "node").join(id_digests(last), "node", "left")
    return full.join(parents, "up", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
