"""Stretches in which a truck was driven for longer than allowed without a proper break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.plans import batch

FOUR_HOURS_MS = 14_400_000
TWENTY_MINUTES_MS = 1_200_000


def driven_stretches(driven: DataFrame, break_ms: int = TWENTY_MINUTES_MS) -> DataFrame:
    """The stretches of each vehicle: `vin`, `start_ms`, `end_ms`, `drive_ms`.

    `driven` has one row per moment (`vin`, `obd_time`) at which the vehicle moved. Neighbours less than `break_ms`
    apart are in one stretch. Moments within one cell of a time grid of that width always are, so each
    task first reduces them to the cell's ends; the order of a vehicle's cells is all that one task has to
    see, and repeated packets vanish on the way."""
    cells = driven.groupBy("vin", (F.col("obd_time") - F.pmod("obd_time", F.lit(break_ms))).alias("cell")).agg(
        F.min("obd_time").alias("start_ms"), F.max("obd_time").alias("end_ms")
    )
    in_order = Window.partitionBy("vin").orderBy("cell")
    rested = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_order) >= break_ms, F.lit(True))
    numbered = cells.withColumn("rested", rested).withColumn("stretch", F.count_if("rested").over(in_order))
    found = numbered.groupBy("vin", "stretch").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    return found.select("vin", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("drive_ms"))


def driving_hours_breaches(
    spark: SparkSession, base: str, as_of_ms: int | None = None, limit_ms: int = FOUR_HOURS_MS, break_ms: int = TWENTY_MINUTES_MS
) -> DataFrame:
    """Stretches of fleet vehicles longer than `limit_ms`; packets that arrived late count as well."""
    driven = batch.fleet_rows(spark, base, as_of_ms).where("speed > 0").select("vin", "obd_time")
    return driven_stretches(driven, break_ms).where(F.col("drive_ms") > limit_ms)
