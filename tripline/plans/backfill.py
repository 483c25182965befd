"""Trips rebuilt in device-time order, with the packets that arrived late.

A device that buffers packets sends them after newer ones, and the trip rules,
which follow arrival, drop them. This job reads the same packets in the order in
which the device recorded them. It runs the same scan: the device time takes the
place of the arrival time, so a vehicle's slices are cut by it and no packet is late.

The stored trip table, whose measures are those of each trip's first emission, can be corrected from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.operators import scan, trips
from tripline.params import TripParams
from tripline.plans.pipeline import run_from_folder, write_time_literal
from tripline.session import new_work_dir
from tripline.sinks.tables import write_table
from tripline.sources.tables import TRIP_STORE_SCHEMA, read_table

STORE_COLUMNS = [f.name for f in TRIP_STORE_SCHEMA.fields]
#: What a stored trip takes from the rebuilt one with its key. Its ids, flags and consumption stay.
REBUILT = (
    "start_lng", "start_lat", "end_obd_timestamp", "end_lng", "end_lat", "mileage", "max_speed", "delay_time", "run_time",
    "stop_obd_timestamp", "stop_time",
)


def trips_by_device_time(marked: DataFrame, params: TripParams) -> DataFrame:
    """One row per trip, from packets marked late or not (`scan.mark_late`); both kinds count."""
    recorded = marked.select(
        F.struct("obd_time", "seq").alias("seq"), F.timestamp_millis("obd_time").alias("system_time"),
        "vin", "obd_time", "series", "mileage", "speed", "lng", "lat", F.col("late").alias("arrived_late"),
    )
    scanned = scan.scan_trips(scan.mark_late(recorded, params), params, keep=("arrived_late",))
    late = F.count_if("arrived_late").alias("late_packets")
    return trips.trip_state(scanned, more=(late,)).select(
        *trips.TRIP_KEY, "start_lng", "start_lat", "end_obd_timestamp", "end_lng", "end_lat",
        F.col("run_mileage").alias("mileage"), F.col("run_max_speed").alias("max_speed"), F.col("run_delay").alias("delay_time"),
        (F.col("end_obd_timestamp") - F.col("start_obd_timestamp")).alias("run_time"), "packets", "late_packets",
    )


def trip_route_backfill(
    spark: SparkSession, base: str, as_of_ms: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all trips of the packet table in device-time order; writes and returns the trip table."""
    out_dir = out_dir or new_work_dir(spark, "trip-backfill")
    run = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms))
    write_table(trips_by_device_time(run.marked, run.params), f"{out_dir}/trips")
    return spark.read.parquet(f"{out_dir}/trips")


def corrected_store(store: DataFrame, rebuilt: DataFrame, fleet: DataFrame, write_time: Column) -> DataFrame:
    """The stored trip table after a rebuild, with `action`: what became of each row.

    * `replaced`: a trip with this key was rebuilt, and the row takes its measures;
    * `deleted`: the row overlaps rebuilt trips of its vehicle but is none of them, and is flagged as deleted;
    * `kept`: no rebuilt trip has to do with the row;
    * `inserted`: a rebuilt trip that was not stored; its `id` is null.

    A trip's stop is the start of its vehicle's next rebuilt trip, and null if none follows. An address stays
    while its position does. Running it again on its result changes no trip."""
    following = F.lead("start_obd_timestamp").over(Window.partitionBy("vin").orderBy("start_obd_timestamp"))
    rebuilt = rebuilt.withColumn("stop_obd_timestamp", following)
    rebuilt = rebuilt.withColumn("stop_time", F.col("stop_obd_timestamp") - F.col("end_obd_timestamp"))

    known = store.join(rebuilt.select(*trips.TRIP_KEY, F.struct(*REBUILT).alias("_new")), trips.TRIP_KEY, "left")
    moved = lambda end: F.struct(f"{end}_lng", f"{end}_lat") != F.struct(f"_new.{end}_lng", f"_new.{end}_lat")
    values = {c: F.col("_new")[c] for c in REBUILT} | {"update_time": write_time}
    values |= {f"{end}_address": F.when(moved(end), "").otherwise(F.col(f"{end}_address")) for end in ("start", "end")}
    replaced = known.where("_new is not null").select(*[values.get(c, F.col(c)).alias(c) for c in STORE_COLUMNS], F.lit("replaced").alias("action"))

    # Rebuilt trips of a vehicle do not overlap: of those that start by a row's end, the last one ends last.
    rest = known.where("_new is null").select("vin", F.col("end_obd_timestamp").alias("at"), F.struct(*STORE_COLUMNS).alias("row"), F.lit(None).cast("bigint").alias("until"))
    starts = rebuilt.select("vin", F.col("start_obd_timestamp").alias("at"), F.lit(None).cast(rest.schema["row"].dataType).alias("row"), F.col("end_obd_timestamp").alias("until"))
    so_far = Window.partitionBy("vin").orderBy("at", F.col("row").isNotNull())
    seen = rest.unionByName(starts).withColumn("until", F.max("until").over(so_far)).where("row is not null")
    overlaps = F.coalesce((F.col("until") >= F.col("row.start_obd_timestamp")) & F.col("at").isNotNull(), F.lit(False))
    others = seen.select("row.*", F.when(overlaps, "deleted").otherwise("kept").alias("action"))
    others = others.withColumns({
        "update_time": F.when((F.col("action") == "deleted") & ~F.coalesce("deleted", F.lit(False)), write_time).otherwise(F.col("update_time")),
        "deleted": F.when(F.col("action") == "deleted", True).otherwise(F.col("deleted")),
    })

    new = rebuilt.join(store.select(*trips.TRIP_KEY), trips.TRIP_KEY, "left_anti")
    new = new.withColumnsRenamed({"mileage": "run_mileage", "max_speed": "run_max_speed", "delay_time": "run_delay"})
    new = trips.sink_rows(trips.with_fleet_ids(new, fleet), write_time)
    new = new.select(F.lit(None).cast("bigint").alias("id"), "*", F.lit("inserted").alias("action"))
    return replaced.unionByName(others).unionByName(new)


def trip_store_backfill(
    spark: SparkSession, base: str, as_of_ms: int | None = None, write_time_ms: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Correct the stored trip table from a full rebuild; writes the whole table and returns what became of each trip."""
    out_dir = out_dir or new_work_dir(spark, "store-backfill")
    run = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms))
    write_table(trips_by_device_time(run.marked, run.params), f"{out_dir}/trips")
    corrected = corrected_store(
        read_table(spark, base, "trip_store"), spark.read.parquet(f"{out_dir}/trips"), run.fleet, write_time_literal(write_time_ms)
    )
    write_table(corrected, f"{out_dir}/trip_store")
    return spark.read.parquet(f"{out_dir}/trip_store").select(
        F.col("id").alias("stored_id"), *trips.TRIP_KEY, "end_obd_timestamp", "mileage", "max_speed", "delay_time", "run_time",
        "stop_obd_timestamp", "stop_time", "deleted", "action",
    )
