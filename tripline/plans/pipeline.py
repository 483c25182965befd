"""Assembly of the trip pipeline from the tables of one folder.

read -> filter and decode (narrow) -> fleet semi-join -> one shuffle on
(vin, chunk) -> late marking -> trip scan -> per-trip group-bys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import decode, fleet, scan
from tripline.params import TripParams
from tripline.sources.tables import read_packets, read_table


@dataclass
class TripRun:
    """The intermediate results of one batch run, built lazily."""

    params: TripParams  # with as_of_ms resolved
    packets: DataFrame  # raw packet table
    decoded: DataFrame  # decoded packets (copies of a seq may remain)
    fleet: DataFrame  # fleet lookup, one row per vin
    marked: DataFrame  # decoded fleet packets, one per seq, with `late`
    scan: DataFrame  # accepted packets with trip membership and running measures


def with_caps(decoded: DataFrame, caps: DataFrame) -> DataFrame:
    """Tank caps of each packet's series (null when the series has no row)."""
    return decoded.join(caps.select("series", "max_oil", "max_urea"), "series", "left")


def build_run(
    packets: DataFrame,
    trucks: DataFrame,
    params: TripParams,
    series_standards: DataFrame | None = None,
) -> TripRun:
    as_of = decode.resolve_as_of(packets, params.as_of_ms)
    params = params.with_(as_of_ms=as_of, packets=packets.count())
    decoded = decode.decoded_rows(packets, as_of)
    fl = fleet.fleet_dim(trucks)
    members = decoded.join(fl.select("vin"), "vin", "left_semi")
    if params.consumption:
        if series_standards is None:
            raise ValueError("consumption measures need the series standards table")
        members = with_caps(members, fleet.series_caps_dim(series_standards))
    marked = scan.mark_late(members, params)
    scanned = scan.scan_trips(marked, params)
    return TripRun(params, packets, decoded, fl, marked, scanned)


def run_from_folder(
    spark: SparkSession, base: str, params: TripParams | None = None, with_standards: bool = False
) -> TripRun:
    params = params or TripParams()
    std = read_table(spark, base, "series_standards") if (params.consumption or with_standards) else None
    return build_run(read_packets(spark, base), read_table(spark, base, "trucks"), params, std)


def write_time_literal(ms: int | None) -> "F.Column":
    """The write time of a run: a given epoch ms, or the current timestamp."""
    if ms is None:
        return F.current_timestamp()
    return F.timestamp_millis(F.lit(int(ms)))
