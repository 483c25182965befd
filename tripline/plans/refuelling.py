"""Refuellings of each truck, read off the rises of its tank level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.signals import valid_tank
from tripline.params import TripParams
from tripline.plans.pipeline import run_from_folder


def tank_rises(marked: DataFrame, min_litres: float = 20.0) -> DataFrame:
    """Every rise of `min_litres` or more: a longest run of readings of which each is higher than the one before.

    `marked` are packets from `scan.mark_late` with the `max_oil` of their series. Runs are first found within
    the slices of a vehicle. Only a slice's first and last run can go on in another slice, so just these and the rises
    that are large enough already are then put in order for the whole vehicle."""
    readings = marked.where(~F.col("late") & valid_tank(F.col("oil"), F.col("max_oil")))
    in_slice = Window.partitionBy("vin", "chunk").orderBy("seq")
    turns = F.coalesce(F.col("oil") <= F.lag("oil").over(in_slice), F.lit(True))
    numbered = readings.withColumn("turns", turns).withColumn("run", F.count_if("turns").over(in_slice))
    reading = F.struct("seq", "obd_time", "oil", "lng", "lat")
    litres = F.round(F.col("after.oil") - F.col("before.oil"), 3)
    ends = [F.min_by("before", "before.seq").alias("before"), F.max_by("after", "after.seq").alias("after")]
    whole_slice = Window.partitionBy("vin", "chunk")
    runs = (
        numbered.withColumns({"before": reading, "after": reading}).groupBy("vin", "chunk", "run").agg(*ends)
        .withColumns({"opens": F.col("run") == 1, "closes": F.col("run") == F.max("run").over(whole_slice)})
        .where(F.col("opens") | F.col("closes") | (litres >= min_litres))
    )
    of_vehicle = Window.partitionBy("vin").orderBy("chunk", "run")
    goes_on = F.col("opens") & F.lag("closes").over(of_vehicle) & (F.col("before.oil") > F.lag("after.oil").over(of_vehicle))
    joined = runs.withColumn("starts", ~F.coalesce(goes_on, F.lit(False))).withColumn("rise", F.count_if("starts").over(of_vehicle))
    return joined.groupBy("vin", "rise").agg(*ends).where(litres >= min_litres).select(
        "vin", F.col("before.seq").alias("first_seq"), F.col("after.seq").alias("last_seq"),
        F.col("before.obd_time").alias("before_ms"), F.col("after.obd_time").alias("after_ms"),
        F.col("before.oil").alias("oil_before"), F.col("after.oil").alias("oil_after"), litres.alias("litres"), "after.lng", "after.lat",
    )


def refuel_log(spark: SparkSession, base: str, as_of_ms: int | None = None, min_litres: float = 20.0) -> DataFrame:
    """Every refuelling with its time, position and litres, from the accepted packets."""
    return tank_rises(run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms, consumption=True)).marked, min_litres)
