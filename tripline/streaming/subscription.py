"""A subscription that reads queue shards, saves how far it has come, and can be set back while it runs.

The position of a shard can be set anew at any time. Reading then starts another pass over the shard from there; what an
earlier pass has read is read again but not delivered again. Each micro-batch publishes a version with

* `packets`: the decoded packets that it delivers, each `seq` once over all versions;
* `saves`: the positions saved, one after every `SAVE_EVERY` packets read from a shard and one for what is left;
* `positions`: the range that each pass has read of each shard. It is written last and publishes the version.

So a saved position and the output up to it are published together, and packets read again after a failure
are known by the ranges. Each shard must be read in the order of `seq`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.operators import decode
from tripline.session import new_work_dir
from tripline.sources.tables import read_packets, read_table, table_path
from tripline.streaming import jobs

SAVE_EVERY = 1000
SLICE = 65_536
POSITIONS = "shard_id bigint, pass int, low bigint, high bigint, read bigint"
MARKER = "positions/_SUCCESS"


def numbered(packets: DataFrame) -> DataFrame:
    """Packets, copies dropped, with `n`, their number within their shard from 1.

    They are numbered in slices of `seq`; a shard's window has one row for each slice."""
    rows = packets.withColumn("_slice", F.expr(f"seq div {SLICE}")).dropDuplicates(["shard_id", "_slice", "seq"])
    rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy("shard_id", "_slice").orderBy("seq")))
    before = Window.partitionBy("shard_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard_id", "_slice").agg(F.max("_n").cast("bigint").alias("_size"))
    carried = sizes.select("shard_id", "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(carried, ["shard_id", "_slice"]).withColumn("n", F.col("_before") + F.col("_n")).drop("_slice", "_n", "_before")


def take_in(packets: DataFrame, pass_no: int, out_dir: str, as_of_ms: int, save_every: int = SAVE_EVERY) -> None:
    """Read raw packets in a pass over their shards and publish the next version."""
    spark, version = packets.sparkSession, jobs.newest_version(packets.sparkSession, out_dir, MARKER)
    at = jobs.version_folder(out_dir, version + 1)
    had = spark.read.parquet(f"{jobs.version_folder(out_dir, version)}/positions")
    shards = had.groupBy("shard_id").agg(
        F.sum("read").alias("_read"), F.max(F.when(F.col("pass") == pass_no, F.col("high"))).alias("_reached"),
        F.collect_list(F.struct("low", "high")).alias("_ranges"),
    )
    fresh = packets.join(shards, "shard_id", "left").where("_reached is null or seq > _reached")
    seen = F.exists("_ranges", lambda r: F.col("seq").between(r["low"], r["high"]))
    rows = numbered(fresh).withColumns({"n": F.col("n") + F.coalesce("_read", F.lit(0)), "again": F.coalesce(seen, F.lit(False))})
    rows = rows.withColumn("save_no", F.expr(f"(n - 1) div {save_every} + 1")).drop("_read", "_reached", "_ranges")
    rows.select("shard_id", "seq", "system_time", "n", "save_no", "again").write.mode("overwrite").parquet(f"{at}/read")
    read = spark.read.parquet(f"{at}/read")

    # `save_no` stays beside the decoded columns, so that what each save covers can be counted.
    new = decode.classified(rows.where(~F.col("again")), as_of_ms).where("reason is null")
    new.select("shard_id", "save_no", F.inline(F.array(decoded_struct()))).write.mode("overwrite").parquet(f"{at}/packets")
    delivered = spark.read.parquet(f"{at}/packets").groupBy("shard_id", "save_no").agg(F.count("seq").alias("delivered"))
    saves = read.groupBy("shard_id", "save_no").agg(F.max(F.struct("n", "seq", "system_time")).alias("last"))
    saves.join(delivered, ["shard_id", "save_no"], "left").fillna(0, ["delivered"]).write.mode("overwrite").parquet(f"{at}/saves")

    now = read.groupBy("shard_id").agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("seq").alias("read"))
    parts = had.unionByName(now.withColumn("pass", F.lit(pass_no)))
    ranges = parts.groupBy("shard_id", "pass").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("read").alias("read"))
    ranges.write.mode("overwrite").parquet(f"{at}/positions")


def decoded_struct():
    """The columns of a decoded packet, from those of a classified one."""
    names = {"obd_time": "pkg_ts", "series": "veh_series"}
    return F.struct(*[F.col(names.get(c, c)).alias(c) for c in decode.DECODED_COLUMNS])


def run_pass(spark: SparkSession, source: str, starts: DataFrame, pass_no: int, out_dir: str, checkpoint: str, as_of_ms: int,
             upto_seq: int | None = None, save_every: int = SAVE_EVERY, max_files_per_trigger: int | None = None) -> None:
    """Read each shard from its position in `starts` (see `jobs.start_positions`) through `upto_seq`, as far as `source` goes now.

    Called again with the same pass it goes on where it stopped; a reset is the next pass, with other `starts`."""
    if jobs.newest_version(spark, out_dir, MARKER) is None:
        spark.createDataFrame([], POSITIONS).write.mode("overwrite").parquet(f"{jobs.version_folder(out_dir, 0)}/positions")
    packets = jobs.from_start(jobs.packet_stream(spark, source, max_files_per_trigger), starts)
    if upto_seq is not None:
        packets = packets.where(F.col("seq") <= upto_seq)
    sink = lambda df, batch_id: take_in(df, pass_no, out_dir, as_of_ms, save_every)
    jobs.run_stream(packets, sink, f"{checkpoint}/pass-{pass_no}")


def reset_positions(packets: DataFrame, to_seq: int, to_ms: int | None = None) -> DataFrame:
    """Where each shard goes on after a reset: behind `to_seq`; if nothing lies there, with what arrived since `to_ms`.

    Shards that have neither get no row and are read whole."""
    since = F.timestamp_millis(F.lit(to_ms).cast("bigint"))
    ends = packets.groupBy("shard_id").agg(F.max("seq").alias("seq"), F.max("system_time").alias("newest"))
    behind = F.col("seq") > F.lit(int(to_seq))
    return ends.where(behind | (F.col("newest") >= since)).select(
        "shard_id", F.lit(int(to_seq)).cast("bigint").alias("after_seq"), F.when(~behind, since).alias("since")
    )


def saved_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every position saved, and how many packets were delivered since the one before."""
    newest = jobs.newest_version(spark, out_dir, MARKER)
    schema = "shard_id bigint, save_no bigint, last struct<n: bigint, seq: bigint, system_time: timestamp>, delivered bigint"
    paths = [f"{jobs.version_folder(out_dir, v)}/saves" for v in range(1, (newest or 0) + 1)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    # A save whose packets were read in several micro-batches has a row in each.
    found = rows.groupBy("shard_id", "save_no").agg(F.max("last").alias("last"), F.sum("delivered").alias("delivered"))
    return found.select(
        "shard_id", "save_no", F.col("last.seq").alias("committed_seq"), F.col("last.system_time").alias("committed_at"), "delivered"
    )


def packet_subscription_reset(
    spark: SparkSession, base: str, subscription_id: str = "sub-trip-route", reset_after_seq: int | None = None,
    reset_to_seq: int = -1, reset_to_ms: int | None = None,
) -> DataFrame:
    """Positions saved by a subscription that is set back once, after all packets up to `reset_after_seq` have been read."""
    work, packets = new_work_dir(spark, "subscription"), read_packets(spark, base)
    as_of = decode.resolve_as_of(packets, None)
    # Written first, so that their size is known and they are sent to the packets, not those to them.
    jobs.start_positions(packets, read_table(spark, base, "queue_offsets"), subscription_id).write.parquet(f"{work}/starts-0")
    reset_positions(packets, reset_to_seq, reset_to_ms).write.parquet(f"{work}/starts-1")
    if reset_after_seq is None:
        reset_after_seq = packets.agg(F.max("seq")).first()[0]
    for number, upto in enumerate((reset_after_seq, None)):
        starts = spark.read.parquet(f"{work}/starts-{number}")
        run_pass(spark, table_path(base, "telemetry_packets"), starts, number, f"{work}/out", f"{work}/ckpt", as_of, upto)
    return saved_positions(spark, f"{work}/out")
