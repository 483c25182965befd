"""A feed of what changes in the live job's trip table, hour by hour.

Readers that keep a copy of the trip table need not read it whole again: they apply
the rows that each hourly state added or changed. The live trip job keeps, as one of its views, the first and the
last emission of every trip within each hour. The feed is made of these, so neither the ends of the
job's micro-batches, nor a restart, nor a batch that is run again changes a row of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.operators import decode, trips
from tripline.params import HOUR_MS, TripParams
from tripline.session import new_work_dir
from tripline.sources.tables import read_packets, read_table, table_path
from tripline.streaming import live_trips

VIEW = "changes"
BODY = ("end_obd_timestamp", "mileage", "max_speed", "delay_time")


def changes_by_hour(params: TripParams, every_ms: int = HOUR_MS) -> live_trips.View:
    """View: per trip and state of the table (`until_ms`, a multiple of `every_ms`) the first emission's measures and the last one's stop."""

    def view(rows: DataFrame, before: DataFrame | None, ticked_ms: int) -> DataFrame:
        new = trips.emissions(rows, params).where((F.col("kind") == "gap") | (F.col("emitted_ms") > ticked_ms))
        until = F.col("emitted_ms") + F.pmod(-F.col("emitted_ms"), F.lit(every_ms))
        place = F.struct("emitted_ms", F.col("kind") == "gap", "seq")
        stop = F.struct("stop_obd_timestamp", (F.col("stop_obd_timestamp") - F.col("end_obd_timestamp")).alias("stop_time"))
        return new.withColumns({"until_ms": until, "first_at": place, "last_at": place, "body": F.struct(*BODY), "stop": stop}).groupBy(
            *trips.TRIP_KEY, "until_ms"
        ).agg(*_ends())

    return view


def _ends() -> list:
    return [
        F.min("first_at").alias("first_at"), F.min_by("body", "first_at").alias("body"),
        F.max("last_at").alias("last_at"), F.max_by("stop", "last_at").alias("stop"),
    ]


def change_feed(spark: SparkSession, out_dir: str, upto_ms: int | None = None) -> DataFrame:
    """The rows that each state of the trip table added (`insert`) or changed (`update`), with the trip's values in that state.

    Only states that are complete are given: those before the time up to which the job has released packets. If no
    packets follow any more, `upto_ms`, the job's last moment, closes the last state."""
    hours = live_trips.kept_view(spark, out_dir, VIEW)
    if upto_ms is None:
        released = live_trips.released_ms(spark, out_dir)
        hours = hours.where(F.col("until_ms") < released)
    else:
        hours = hours.withColumn("until_ms", F.least("until_ms", F.lit(upto_ms)))
    states = hours.groupBy(*trips.TRIP_KEY, "until_ms").agg(*_ends())
    of_trip = Window.partitionBy(*trips.TRIP_KEY).orderBy("until_ms")
    before = F.lag("stop").over(of_trip)
    change = F.when(before.isNull(), "insert").when(before != F.col("stop"), "update")
    found = states.withColumns({"change": change, "body": F.first("body").over(of_trip)}).where("change is not null")
    return found.select(F.col("until_ms").alias("version_ms"), *trips.TRIP_KEY, "change", "body.*", "stop.*")


def trip_change_feed(spark: SparkSession, base: str, every_ms: int = HOUR_MS) -> DataFrame:
    """The live job over the packet table read as a stream: every change of its trip table, up to the last arrival."""
    work, as_of = new_work_dir(spark, "change-feed"), decode.resolve_as_of(read_packets(spark, base), None)
    live_trips.run_live_trips(
        spark, table_path(base, "telemetry_packets"), lambda: live_trips.current_register(read_table(spark, base, "trucks")),
        f"{work}/out", f"{work}/ckpt", as_of, as_of, views={VIEW: changes_by_hour(TripParams(), every_ms)},
    )
    return change_feed(spark, f"{work}/out", as_of)
