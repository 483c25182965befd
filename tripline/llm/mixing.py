"""A corpus mixed from its sources in given proportions, in an order that keeps them everywhere.

Each source has a weight. Its share of the mix is a number of words; a source is
repeated at most `repeats` times, and what it cannot give goes to the others. The
documents of a source follow one another in a shuffled order, again and again, and are
cut into blocks of equal length. The mix is a row of slots: the slot's number, turned
into a van der Corput point between 0 and 1, falls into the interval of one source,
and the source's next block goes there. Such points fill the line evenly, so every
stretch of the mix holds the sources in nearly the right proportions.

A null text has no words; null is a source of its own. Repeated rows are documents
of their own. Documents without words are never in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.running import with_running
from tripline.llm.words import block_count
from tripline.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
REPEATS = 3
SLOTS_IN_PART = 65_536
CELLS = 1024


def source_targets(sizes: DataFrame, weight: str, repeats: int = REPEATS) -> DataFrame:
    """One row per source: `number` (from 1, by code point, null last), `source_size`, `target` words.

    `weight` is a SQL expression over `source` and `number`; a source without a positive one gets nothing.
    The table has a row for each source, not for each document, so one task can order it.

    Sources are filled like vessels up to one level, the target per unit of weight. Those
    that are full at it are the first in the order of the level at which they are full."""
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = known.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    known = known.withColumn("weight", F.greatest(F.coalesce(F.expr(weight).cast("double"), F.lit(0.0)), F.lit(0.0)))
    known = known.withColumn("most", F.when(F.col("weight") > 0, repeats * F.col("source_size")).otherwise(0))
    by_level = Window.orderBy(F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)), "number")
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    level = F.try_divide(rest, F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    known = known.withColumn("level", level)
    known = known.withColumn("full", F.coalesce(F.col("level") * F.col("weight") >= F.col("most"), F.lit(True)))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(common * F.col("weight"))
    return known.select("source", "number", "source_size", target.alias("target"))


def slots_of_sources(targets: DataFrame, slots: int) -> DataFrame:
    """The slots 0 to `slots` - 1 dealt to the sources: `number` of the source, `block` (from 0), `slot`.

    The point of a slot is its number's binary digits mirrored at the point."""
    spark = targets.sparkSession
    end = F.sum("target").over(Window.orderBy("number"))
    whole = F.sum("target").over(Window.partitionBy())
    ends = targets.select("number", F.try_divide(end - F.col("target"), whole).alias("low"), F.try_divide(end, whole).alias("high"))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    ends = ends.where("low < high").withColumn("cell", F.explode(cells))
    digits = F.bin("slot")
    point = F.conv(F.reverse(digits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(digits))
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    dealt = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(ends, "cell")
    dealt = dealt.where("low <= point and point < high").select("number", "slot", F.expr(f"slot div {SLOTS_IN_PART}").alias("part"))
    ranked = with_running(dealt, ["number"], "part", ["slot"], {"rank": F.lit(1).cast("bigint")})
    return ranked.select("number", (F.col("rank") - 1).alias("block"), "slot")


def mix_sources(
    docs: DataFrame, weight: str, repeats: int = REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """The mix as pieces of documents, and the documents that are not in it.

    Input: `doc_id`, `text`, `source`. One row per piece: `slot` (order of the mix), `place` (order within
    the slot), `first_word` (from 0) and `words` of the document taken there. Documents of which nothing is
    taken have one row with null `slot` and no `words`. Further columns: `doc_id`, `source`, `size` (words of
    the document), `source_size`, `target`, and `start` and `row`, which tell repeated rows apart.

    Blocks for which a source has no slot left follow at the end. The last block of a source ends at its target."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    source_targets(sizes, weight, repeats).write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(-(-total // block_words))

    known = targets.withColumnRenamed("source", "its_source")
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    chance = F.xxhash64("doc_id", F.lit(seed))
    rows = rows.withColumns({"chance": chance, "part": F.pmod(chance, F.lit(block_count(spark)))})
    rows = with_running(
        rows, ["number"], "part", ["chance", "doc_id", "size"], {"end": F.col("size"), "row": F.lit(1).cast("bigint")}
    ).withColumns({"start": F.col("end") - F.col("size"), "quota": F.round("target").cast("bigint")})

    again = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda n: F.col("start") + n * F.col("source_size"))
    taken = F.filter(again, lambda at: (F.col("size") > 0) & (at < F.col("quota")))
    rows = rows.select("*", F.explode_outer(taken).alias("at"))
    until = F.least(F.col("at") + F.col("size"), F.col("quota"))
    blocks = F.sequence(F.expr(f"at div {block_words}"), F.floor((until - 1) / block_words))
    rows = rows.withColumn("until", until).select("*", F.explode_outer(blocks).alias("block"))
    low = F.greatest(F.col("at"), F.col("block") * block_words)
    high = F.least(F.col("until"), (F.col("block") + 1) * block_words)
    late = slots + F.col("block") * F.lit(2**20) + F.col("number")
    return rows.join(slots_of_sources(targets, slots), ["number", "block"], "left").select(
        F.when(F.col("block").isNotNull(), F.coalesce("slot", late)).alias("slot"), low.alias("place"),
        (low - F.col("at")).alias("first_word"), F.coalesce(high - low, F.lit(0)).alias("words"),
        "doc_id", "source", "size", "source_size", "target", "start", "row",
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """One row per document: `size`, `source_size`, `target` of its source, and `taken`, the words that the mix has of it."""
    own = ["doc_id", "source", "size", "source_size", "target", "start", "row"]
    return mix.groupBy(*own).agg(F.sum("words").alias("taken")).select("doc_id", "size", "source_size", "target", "taken")
