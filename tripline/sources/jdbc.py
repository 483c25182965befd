"""The register and standard tables read from a relational database over JDBC.

The live configuration (trucks, series tank standards, battery standards) is
usually kept in a database rather than in files. These readers return the same
columns and types as the folder readers in `sources.tables`, so every job that
takes the lookup tables as DataFrames (`plans.pipeline.build_run`, the lookups
in `operators.fleet`) accepts either.

Filters written on the result (the fleet rules `deleted = false`,
`team_id <> 0`) are pushed into the database query by Spark's JDBC source.
In a stream-static join a JDBC table is read again in every micro-batch, so a
streaming job built on these readers sees register changes without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.sources.tables import BATTERY_STANDARD_SCHEMA, SERIES_STANDARD_SCHEMA, TRUCK_SCHEMA


def read_jdbc_table(
    spark: SparkSession, url: str, dbtable: str, schema: T.StructType, **options: str
) -> DataFrame:
    """One database table, projected and cast onto `schema`.

    `options` go to the JDBC source unchanged: `user`, `password`, `driver`,
    `fetchsize`, and for a large table `partitionColumn`, `lowerBound`,
    `upperBound` and `numPartitions` to read it in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trucks(spark: SparkSession, url: str, dbtable: str, **options: str) -> DataFrame:
    """The truck register (id, vin, company_id, team_id, deleted)."""
    return read_jdbc_table(spark, url, dbtable, TRUCK_SCHEMA, **options)


def read_series_standards(spark: SparkSession, url: str, dbtable: str, **options: str) -> DataFrame:
    """Tank volumes per vehicle series (id, vehicle_series, fuel_tank_volume, urea_tank_volume)."""
    return read_jdbc_table(spark, url, dbtable, SERIES_STANDARD_SCHEMA, **options)


def read_battery_standards(spark: SparkSession, url: str, dbtable: str, **options: str) -> DataFrame:
    """Battery capacities per SAP code flag (id, sap_code_flag, battery_pkg_capacity, battery_cell_capacity)."""
    return read_jdbc_table(spark, url, dbtable, BATTERY_STANDARD_SCHEMA, **options)
