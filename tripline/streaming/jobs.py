"""Structured Streaming jobs beside the live trip job: decoding, consumer lag, configuration; what all jobs share.

Sources are file streams of raw packets read with the declared schema, oldest
files first, so packets arrive in `seq` order. Sinks are `foreachBatch`
writers that put each micro-batch under its own `batch=<id>` folder with
overwrite, so a batch replayed after a failure replaces its own output and
nothing is written twice; progress and state live in the checkpoint folder.

`run_*` functions start a query, wait until the available input is consumed
(`availableNow`) and return the output folder; the registered query functions
read the packet table of a folder as the stream and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import decode, fleet
from tripline.params import TRIP_EVENT_CODE
from tripline.plans.batch import series_caps
from tripline.plans.reports import consumer_lag_of
from tripline.session import new_work_dir
from tripline.sources.tables import PACKET_SCHEMA, read_table, table_path

#: How far behind the newest arrival a packet may be read.
DISORDER = "1 hour"

#: What names an offset row of a subscription.
LAG_KEY = ("offset_id", "subscription_id", "shard_id", "committed_seq")


def packet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw packets as a stream from the parquet files of the folder `source`.

    `source` may also be a single file or `<folder>/<file pattern>`: then only
    the matching files of the folder are read (e.g. one table of a folder that
    holds several).
    """
    reader = spark.readStream.schema(PACKET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, _, name = source.rstrip("/").rpartition("/")
    if "*" in name or not _is_folder(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _place(spark: SparkSession, path: str):
    """A path of any file system that Spark reads, and that file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder; a missing path is an error."""
    place, files = _place(spark, path)
    return files.getFileStatus(place).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _place(spark, path)
    return files.exists(place)


def version_folder(out_dir: str, version: int) -> str:
    return f"{out_dir}/v={version:09d}"


def newest_version(spark: SparkSession, out_dir: str, marker: str = "_SUCCESS") -> int | None:
    """The number of the newest version that is published whole, as `marker` shows. Versions have no gaps, so halving finds it."""
    published = lambda version: exists(spark, f"{version_folder(out_dir, version)}/{marker}")
    if not published(0):
        return None
    low, high = 0, 1
    while published(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if published(middle) else (low, middle)
    return low


def run_stream(stream: DataFrame, sink, checkpoint: str) -> None:
    """Give `sink` what the stream holds now, in micro-batches, and wait until it is done."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _unique_packets(packets: DataFrame) -> DataFrame:
    """Drop redelivered copies of a seq.

    Shards are read side by side, so packets may come up to `DISORDER` of arrival
    time behind the newest one. The watermark stands on a clock that runs ahead
    by as much: it reaches the newest arrival at once, so timers on the arrival
    clock are punctual, and only rows further behind are dropped as late. Copies
    are identical and so share the arrival time by which their seq is forgotten."""
    ahead = F.col("system_time") + F.expr(f"INTERVAL {DISORDER}")
    return packets.withColumn("clock", ahead).withWatermark("clock", DISORDER).dropDuplicatesWithinWatermark(["seq"])


# ---- decoding ------------------------------------------------------------------


def run_packet_decode(spark: SparkSession, source: str, out_dir: str, checkpoint: str, as_of_ms: int | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Decode a packet stream into `decoded/` and `rejects/` (one row per seq)."""
    as_of = as_of_ms if as_of_ms is not None else now_ms(spark)
    stream = packet_stream(spark, source, max_files_per_trigger)
    rows = _unique_packets(decode.classified(stream, as_of, TRIP_EVENT_CODE)).drop("clock")

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        decode.to_decoded(df.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
            f"{out_dir}/decoded/batch={batch_id}"
        )
        df.where(F.col("reason").isNotNull()).select(*decode.RAW_COLUMNS, "reason").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/rejects/batch={batch_id}")
        df.unpersist()

    run_stream(rows, sink, checkpoint)
    return out_dir


def now_ms(spark: SparkSession) -> int:
    return int(spark.range(1).select(F.unix_millis(F.current_timestamp())).first()[0])


def stream_packet_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded packets of the packet table read as a stream (rejects written beside)."""
    work = new_work_dir(spark, "stream-decode")
    run_packet_decode(spark, table_path(base, "telemetry_packets"), f"{work}/out", f"{work}/ckpt")
    return spark.read.parquet(f"{work}/out/decoded").drop("batch")


# ---- start positions ------------------------------------------------------------------


def start_positions(packets: DataFrame, offsets: DataFrame, subscription_id: str, start_ms: int | None = None) -> DataFrame:
    """Where a subscription goes on, one row per shard that it has read before: `shard_id`, `after_seq`, `since`.

    It goes on after the committed seq or, with `start_ms`, with the packets that
    arrived since then. Shards without a row are read whole, and so are those in
    which nothing arrived since `start_ms`."""
    committed = offsets.where(F.col("subscription_id") == subscription_id).groupBy("shard_id").agg(
        F.max("committed_seq").alias("after_seq")
    ).where("after_seq >= 0")
    if not start_ms or start_ms < 0:
        return committed.withColumn("since", F.lit(None).cast("timestamp"))
    since = F.timestamp_millis(F.lit(int(start_ms)))
    reached = packets.where(F.col("system_time") >= since).select("shard_id").distinct()
    return committed.join(reached, "shard_id").select("shard_id", F.lit(-1).cast("bigint").alias("after_seq"), since.alias("since"))


def from_start(packets: DataFrame, starts: DataFrame) -> DataFrame:
    """The packets from each shard's start position on."""
    wanted = F.when(F.col("since").isNotNull(), F.col("system_time") >= F.col("since")).otherwise(F.col("seq") > F.col("after_seq"))
    joined = packets.join(starts, "shard_id", "left")
    return joined.where(F.col("after_seq").isNull() | wanted).select(*packets.columns)


# ---- side tables ---------------------------------------------------------------------


def run_consumer_lag(spark: SparkSession, source: str, offsets: DataFrame, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the lag of every offset row current from the packet stream; returns the newest figures.

    Micro-batch n adds its counts to version n and writes version n + 1, one row per offset row, so a
    replayed batch rewrites its own version. Each shard must be read in the order of `seq`: a packet at or
    before the shard's newest `seq` is a copy, which counts as a row but not as another `seq`."""
    if newest_version(spark, out_dir) is None:
        nothing = consumer_lag_of(spark.createDataFrame([], PACKET_SCHEMA), offsets)
        nothing.withColumn("reached", F.lit(-1).cast("bigint")).write.mode("overwrite").parquet(version_folder(out_dir, 0))

    def sink(df: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(version_folder(out_dir, batch_id))
        reached = before.groupBy("shard_id").agg(F.max("reached").alias("reached"))
        rows = consumer_lag_of(df, offsets).withColumn("pending_seqs", F.lit(0).cast("bigint"))
        first = consumer_lag_of(df.join(reached, "shard_id").where("seq > reached"), offsets)
        newest = df.groupBy("shard_id").agg(F.max("seq").alias("_seq"))
        parts = before.drop("reached").unionByName(rows).unionByName(first.select("offset_id", "pending_seqs"), allowMissingColumns=True)
        sums = parts.groupBy("offset_id").agg(
            F.sum("pending_rows").alias("pending_rows"), F.sum("pending_seqs").alias("pending_seqs"),
            F.min("oldest_pending").alias("oldest_pending"), F.max("newest").alias("newest"),
        )
        lag = (F.unix_millis("newest") - F.unix_millis("oldest_pending")).alias("lag_ms")
        now = before.select(*LAG_KEY, "reached").join(sums, "offset_id").join(newest, "shard_id", "left")
        now.select(
            *LAG_KEY, "pending_rows", "pending_seqs", "oldest_pending", "newest", lag, F.greatest("reached", "_seq").alias("reached"),
        ).write.mode("overwrite").parquet(version_folder(out_dir, batch_id + 1))

    run_stream(packet_stream(spark, source, max_files_per_trigger), sink, checkpoint)
    return spark.read.parquet(version_folder(out_dir, newest_version(spark, out_dir))).drop("reached")


def stream_consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """The lag of every offset row after the packet table has been read as a stream."""
    work = new_work_dir(spark, "stream-lag")
    return run_consumer_lag(
        spark, table_path(base, "telemetry_packets"), read_table(spark, base, "queue_offsets"), f"{work}/out", f"{work}/ckpt"
    )


def run_config_refresh(spark: SparkSession, source: str, base: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, as_of_ms: int | None = None) -> str:
    """Decoded packets joined with configuration read afresh for every micro-batch.

    Run with a five-minute processing-time trigger, every batch sees the
    register and standards as they are at that moment."""
    as_of = as_of_ms if as_of_ms is not None else now_ms(spark)
    stream = packet_stream(spark, source, max_files_per_trigger)
    dec = _unique_packets(decode.decoded_rows(stream, as_of)).drop("clock")

    def sink(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        fl = fleet.fleet_dim(read_table(s, base, "trucks"))
        caps = series_caps(s, base)
        out = df.join(fl, "vin", "left").join(caps, "series", "left").select(
            *decode.DECODED_COLUMNS,
            F.col("truck_id").isNotNull().alias("in_fleet"),
            "truck_id", "company_id", "team_id", "max_oil", "max_urea",
        )
        out.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    run_stream(dec, sink, checkpoint)
    return out_dir


def stream_config_refresh(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream-config")
    run_config_refresh(spark, table_path(base, "telemetry_packets"), base, f"{work}/out", f"{work}/ckpt")
    return spark.read.parquet(f"{work}/out").drop("batch")
