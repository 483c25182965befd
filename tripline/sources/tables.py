"""Declared schemas of the input tables and readers that use them.

Every table is read with its schema declared, never inferred, so that a
changed or damaged file fails loudly instead of silently changing types.
Readers take the folder that holds the tables; nothing here names a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard_id", T.LongType()),
        T.StructField("system_time", T.TimestampType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("pkg_ts", T.LongType()),
        T.StructField("veh_series", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

TRUCK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

TRUCK_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

SERIES_STANDARD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vehicle_series", T.StringType()),
        T.StructField("fuel_tank_volume", T.DoubleType()),
        T.StructField("urea_tank_volume", T.DoubleType()),
    ]
)

BATTERY_STANDARD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sap_code_flag", T.StringType()),
        T.StructField("battery_pkg_capacity", T.DoubleType()),
        T.StructField("battery_cell_capacity", T.DoubleType()),
    ]
)

# The stored trip table (25 columns of the sink plus its row id).
TRIP_TABLE_COLUMNS = [
    ("vin", T.StringType()),
    ("start_obd_timestamp", T.LongType()),
    ("start_lng", T.StringType()),
    ("start_lat", T.StringType()),
    ("end_obd_timestamp", T.LongType()),
    ("mileage", T.DoubleType()),
    ("max_speed", T.DoubleType()),
    ("end_lng", T.StringType()),
    ("end_lat", T.StringType()),
    ("stop_obd_timestamp", T.LongType()),
    ("deleted", T.BooleanType()),
    ("create_time", T.TimestampType()),
    ("update_time", T.TimestampType()),
    ("start_address", T.StringType()),
    ("end_address", T.StringType()),
    ("oil", T.DoubleType()),
    ("urea", T.DoubleType()),
    ("power", T.DoubleType()),
    ("power_kwh", T.DoubleType()),
    ("delay_time", T.LongType()),
    ("company_id", T.LongType()),
    ("team_id", T.LongType()),
    ("truck_id", T.LongType()),
    ("run_time", T.LongType()),
    ("stop_time", T.LongType()),
]
TRIP_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_TABLE_COLUMNS])
TRIP_STORE_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + list(TRIP_TABLE_SCHEMA.fields))

QUEUE_OFFSET_SCHEMA = T.StructType(
    [
        T.StructField("offset_id", T.LongType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("shard_id", T.LongType()),
        T.StructField("committed_seq", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

SCHEMAS = {
    "telemetry_packets": PACKET_SCHEMA,
    "trucks": TRUCK_SCHEMA,
    "truck_changes": TRUCK_CHANGE_SCHEMA,
    "series_standards": SERIES_STANDARD_SCHEMA,
    "battery_standards": BATTERY_STANDARD_SCHEMA,
    "trip_store": TRIP_STORE_SCHEMA,
    "queue_offsets": QUEUE_OFFSET_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder `base` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_packets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "telemetry_packets")


def packet_scan(spark: SparkSession, base: str, shard_id: int | None = None) -> DataFrame:
    """Raw packets of one shard (or all), every value unchanged.

    The shard filter is a plain predicate on a column, so it reaches the
    parquet reader as a pushed filter and row groups of other shards are
    skipped by their statistics.
    """
    df = read_packets(spark, base)
    if shard_id is not None:
        df = df.where(F.col("shard_id") == F.lit(shard_id))
    return df


def epoch_ms(col) -> "F.Column":
    """Whole epoch milliseconds of a timestamp (floored)."""
    return F.unix_millis(col)
