"""Batch jobs over the tables of one folder.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame; keyword parameters carry the run time and the rule
constants. Jobs that write tables take an output folder and default to a
fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.signals import valid_mileage
from tripline.operators import decode, fleet, trips
from tripline.params import FIFTEEN_MINUTES_MS, FIVE_MINUTES_MS, TripParams
from tripline.plans.pipeline import build_run, run_from_folder, with_caps, write_time_literal
from tripline.session import new_work_dir
from tripline.sinks.tables import write_table
from tripline.sources.tables import epoch_ms, packet_scan, read_packets, read_table

TRIP_KEY = trips.TRIP_KEY


def _params(as_of_ms=None, **kw) -> TripParams:
    return TripParams(as_of_ms=as_of_ms, **kw)


# ---- packets ---------------------------------------------------------------


def scan_packets(spark: SparkSession, base: str, shard_id: int | None = None) -> DataFrame:
    """Raw packets of one shard or all, read with the declared schema."""
    return packet_scan(spark, base, shard_id)


def drivetimer_packets(spark: SparkSession, base: str) -> DataFrame:
    """Packets of the trip event code, every column unchanged."""
    return decode.event_code_filter(read_packets(spark, base))


def timely_packets(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Packets with a device time that is present and not after the run time
    (default: now)."""
    if as_of_ms is None:
        as_of = F.unix_millis(F.current_timestamp())
        p = read_packets(spark, base)
        return p.where(F.col("pkg_ts").isNotNull() & (F.col("pkg_ts") <= as_of))
    return decode.event_time_guard(read_packets(spark, base), as_of_ms)


def signal_extract(spark: SparkSession, base: str) -> DataFrame:
    return decode.json_signal_extract(read_packets(spark, base))


def decoded_packets(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    p = read_packets(spark, base)
    return decode.packet_projection(p, decode.resolve_as_of(p, as_of_ms))


def rejected_packets(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    p = read_packets(spark, base)
    return decode.packet_rejects(p, decode.resolve_as_of(p, as_of_ms))


def deduplicated_packets(spark: SparkSession, base: str) -> DataFrame:
    return decode.packet_dedup(read_packets(spark, base))


def ingest_packets(
    spark: SparkSession, base: str, as_of_ms: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Decode the packet table into a decoded table and a quarantine table.

    Both are written below `out_dir` (`decoded/`, `rejects/`); the written
    decoded table is returned. Writing replaces earlier output, so running
    twice gives the same tables.
    """
    out_dir = out_dir or new_work_dir(spark, "packet-ingest")
    p = read_packets(spark, base)
    as_of = decode.resolve_as_of(p, as_of_ms)
    write_table(decode.packet_rejects(p, as_of), f"{out_dir}/rejects")
    write_table(decode.packet_projection(p, as_of), f"{out_dir}/decoded")
    return spark.read.parquet(f"{out_dir}/decoded")


def replay_packets(
    spark: SparkSession,
    base: str,
    subscription_id: str = "sub-trip-route",
    shard_id: int = 0,
    start_ms: int | None = None,
) -> DataFrame:
    """Packets a restarted subscription reads on one shard.

    Never read (no offset row or committed_seq < 0): the whole shard. Else,
    with a start time > 0: packets arrived at or after it, or the whole shard
    if none did. Else: packets after the committed sequence number.
    """
    p = packet_scan(spark, base, shard_id)
    off = read_table(spark, base, "queue_offsets").where(
        (F.col("subscription_id") == subscription_id) & (F.col("shard_id") == F.lit(shard_id))
    )
    committed = off.select(F.max("committed_seq")).first()[0]
    if committed is None or committed < 0:
        return p
    if start_ms is not None and start_ms > 0:
        since = p.where(F.col("system_time") >= F.timestamp_millis(F.lit(int(start_ms))))
        if since.limit(1).count() == 0:
            return p
        return since
    return p.where(F.col("seq") > F.lit(int(committed)))


# ---- configuration -----------------------------------------------------------


def fleet_lookup(spark: SparkSession, base: str) -> DataFrame:
    return fleet.fleet_dim(read_table(spark, base, "trucks"))


def series_caps(spark: SparkSession, base: str) -> DataFrame:
    return fleet.series_caps_dim(read_table(spark, base, "series_standards"))


def battery_caps(spark: SparkSession, base: str) -> DataFrame:
    return fleet.sap_battery_dim(read_table(spark, base, "battery_standards"))


def _log_end(changes: DataFrame):
    return changes.select(F.max("changed_at")).first()[0]


def register_asof(spark: SparkSession, base: str, t=None) -> DataFrame:
    """The register as it stood at `t` (default: the last change of the log)."""
    ch = read_table(spark, base, "truck_changes")
    return fleet.fleet_asof(ch, t if t is not None else _log_end(ch))


def register_versions(spark: SparkSession, base: str) -> DataFrame:
    return fleet.fleet_validity_intervals(read_table(spark, base, "truck_changes"))


def packets_with_snapshot(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Decoded packets with the fleet snapshot current at their arrival.

    Snapshots are taken every five minutes from the first change of the log;
    a packet meets the latest one at or before its arrival.
    """
    p = read_packets(spark, base)
    as_of = decode.resolve_as_of(p, as_of_ms)
    ch = read_table(spark, base, "truck_changes")
    t0 = fleet.first_snapshot_ms(ch)
    if t0 is None:  # no change, no snapshot: every packet is earlier than the first one
        t0 = 2**62
    dec = decode.packet_projection(p, as_of)
    arrival = epoch_ms(F.col("system_time"))
    snap = dec.withColumn("snapshot_ms", fleet.snapshot_of(arrival, t0, FIVE_MINUTES_MS)).where(
        F.col("snapshot_ms").isNotNull()
    )
    joined = fleet.lookup_fleet_at(snap, fleet.fleet_vin_intervals(ch), "snapshot_ms")
    return joined.select(
        "seq",
        "vin",
        "snapshot_ms",
        F.col("truck_id").isNotNull().alias("in_fleet"),
        "truck_id",
        F.col("company_id").cast("bigint").alias("company_id"),
        F.col("team_id").cast("bigint").alias("team_id"),
    )


SNAPSHOTS_PER_RUN = 4096


def snapshot_sizes(
    spark: SparkSession, base: str, from_ms: int | None = None, to_ms: int | None = None
) -> DataFrame:
    """Row counts of the three lookups at every five-minute snapshot in [from_ms, to_ms).

    Defaults: from the first change of the log to the last packet arrival.
    The fleet count is a sweep: each vin interval adds one at its first
    snapshot and removes one at its end, and a running sum over the snapshot
    index gives the count; the work is one row per interval and snapshot.
    """
    ch = read_table(spark, base, "truck_changes")
    if from_ms is None:
        from_ms = fleet.first_snapshot_ms(ch) or 0
    if to_ms is None:
        to_ms = decode.resolve_as_of(read_packets(spark, base), None) + 1
    n = max(0, -(-(int(to_ms) - int(from_ms)) // FIVE_MINUTES_MS))
    period = F.lit(FIVE_MINUTES_MS)
    iv = fleet.fleet_vin_intervals(ch)

    def first_index(ms):
        return F.greatest(F.ceil((ms - F.lit(int(from_ms))) / period), F.lit(0)).cast("bigint")

    plus = iv.select(first_index(F.col("from_ms")).alias("k"), F.lit(1).alias("d"))
    minus = iv.where(F.col("to_ms").isNotNull()).select(first_index(F.col("to_ms")).alias("k"), F.lit(-1).alias("d"))
    deltas = plus.union(minus).where(F.col("k") < n).groupBy("k").agg(F.sum("d").alias("d"))
    ks = spark.range(n).withColumnRenamed("id", "k")
    # Running sums within runs of snapshots, on top of what all earlier runs add
    # up to; only one row per run passes the window over everything.
    run = F.floor(F.col("k") / SNAPSHOTS_PER_RUN).alias("run")
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = deltas.groupBy(run).agg(F.sum("d").alias("total"))
    runs = ks.where(F.col("k") % SNAPSHOTS_PER_RUN == 0).select(run).join(totals, "run", "left")
    carried = runs.select("run", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    w = Window.partitionBy("run").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counts = ks.join(deltas, "k", "left").select("k", run, F.coalesce("d", F.lit(0)).alias("d")).join(carried, "run").select(
        "k", (F.sum("d").over(w) + F.col("carried")).cast("bigint").alias("fleet_rows")
    )
    series_rows = series_caps(spark, base).count()
    battery_rows = battery_caps(spark, base).count()
    return counts.select(
        (F.lit(int(from_ms)) + F.col("k") * period).cast("bigint").alias("snapshot_ms"),
        "fleet_rows",
        F.lit(series_rows).cast("bigint").alias("series_rows"),
        F.lit(battery_rows).cast("bigint").alias("battery_rows"),
    )


def fleet_packets(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Decoded packets whose vin is in the fleet (exact match)."""
    p = read_packets(spark, base)
    dec = decode.packet_projection(p, decode.resolve_as_of(p, as_of_ms))
    return dec.join(fleet_lookup(spark, base).select("vin"), "vin", "left_semi").select(*decode.DECODED_COLUMNS)


def fleet_rows(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """As `fleet_packets`, with the copies of redelivered packets, and so without a shuffle to remove them."""
    p = read_packets(spark, base)
    return decode.decoded_rows(p, decode.resolve_as_of(p, as_of_ms)).join(fleet_lookup(spark, base).select("vin"), "vin", "left_semi")


def packets_with_caps(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Decoded packets with the tank caps of their series and validity flags."""
    from tripline.functions.signals import valid_tank

    dec = decoded_packets(spark, base, as_of_ms)
    j = with_caps(dec, series_caps(spark, base))
    return j.select(
        "seq",
        "series",
        "oil",
        "urea",
        "max_oil",
        "max_urea",
        valid_tank(F.col("oil"), F.col("max_oil")).alias("oil_valid"),
        valid_tank(F.col("urea"), F.col("max_urea")).alias("urea_valid"),
    )


def poll(read: Callable[[], DataFrame], out_dir: str, rounds: int, every_seconds: float = 0.0) -> DataFrame:
    """Read a table anew `rounds` times, `every_seconds` apart, and keep what each `round` gave.

    A round's rows are written before the next one begins, so each sees the table as it is at its own time.
    A round that is run again replaces its own rows."""
    spark = None
    for number in range(1, int(rounds) + 1):
        began, rows = time.monotonic(), read()
        spark = rows.sparkSession
        write_table(rows, f"{out_dir}/round={number}")
        if number < rounds:
            time.sleep(max(0.0, every_seconds - (time.monotonic() - began)))
    return spark.read.parquet(out_dir)


def polled_fleet_scan(spark: SparkSession, base: str, rounds: int = 3, every_seconds: float = 1.0) -> DataFrame:
    """The fleet query run anew in every round, each mapped row emitted each time; rows without a team are dropped."""

    def read() -> DataFrame:
        kept = read_table(spark, base, "trucks").where((F.col("deleted") == F.lit(False)) & F.col("team_id").isNotNull())
        return kept.select("vin", F.col("id").alias("truck_id"), "company_id", "team_id")

    found = poll(read, new_work_dir(spark, "polled-fleet"), rounds, every_seconds)
    return found.select("round", "vin", "truck_id", "company_id", "team_id")


# ---- trips -----------------------------------------------------------------


def late_flags(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms))
    return run.marked.select("seq", "vin", "obd_time", "late")


def trip_packets(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_sessionize(run_from_folder(spark, base, _params(as_of_ms)).scan)


def trip_ends(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_endpoints(run_from_folder(spark, base, _params(as_of_ms)).scan)


def trip_measures(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_summary(run_from_folder(spark, base, _params(as_of_ms)).scan)


def trip_top_speed(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_summary(run_from_folder(spark, base, _params(as_of_ms)).scan).select(
        *TRIP_KEY, "max_speed"
    )


def trip_distance(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    scan = run_from_folder(spark, base, _params(as_of_ms)).scan
    g = scan.groupBy("vin", F.col("trip_start").alias("start_obd_timestamp")).agg(
        F.max_by("run_mileage", "seq").alias("mileage"),
        F.count(valid_mileage(F.col("mileage"))).alias("valid_readings"),
    )
    return g


def trip_standing_time(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_summary(run_from_folder(spark, base, _params(as_of_ms)).scan).select(
        *TRIP_KEY, "delay_time"
    )


def _consumption(spark, base, as_of_ms, col, name) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms, consumption=True))
    return run.scan.groupBy("vin", F.col("trip_start").alias("start_obd_timestamp")).agg(
        F.max_by(col, "seq").alias(name)
    )


def trip_fuel(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return _consumption(spark, base, as_of_ms, "run_oil", "oil_used")


def trip_urea_used(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return _consumption(spark, base, as_of_ms, "run_urea", "urea_used")


def trip_energy(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return _consumption(spark, base, as_of_ms, "run_power", "power_used")


def closed_trips(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return trips.trip_closed(run_from_folder(spark, base, _params(as_of_ms)).scan)


def trip_routes(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Each trip's driven route as an ordered list of positions, for drawing on a map."""
    return trips.trip_tracks(run_from_folder(spark, base, _params(as_of_ms)).scan)


def idle_ticks(
    spark: SparkSession, base: str, as_of_ms: int | None = None, idle_ms: int = FIFTEEN_MINUTES_MS
) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms, idle_ms=idle_ms))
    return trips.trip_idle_ticks(run.scan, run.params).select(
        "vin", "start_obd_timestamp", "seq", "tick_ms", "end_obd_timestamp", "stop_obd_timestamp",
        "mileage", "max_speed", "delay_time",
    )


def emission_log(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms))
    return trips.trip_emission_log(run.scan, run.fleet, run.params)


def _folded(spark, base, as_of_ms, mode) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms))
    f = trips.fold_emissions(run.scan, run.params, mode)
    f = f.join(run.fleet.select("vin", "truck_id"), "vin", "left")
    return f.select(
        *TRIP_KEY,
        "end_obd_timestamp",
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        F.col("run_delay").alias("delay_time"),
        "stop_obd_timestamp",
        "stop_time",
        "truck_id",
    )


def upsert_compact(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """The trip table the partial-update upsert leaves: measures of the first
    emission, stop columns of the last."""
    return _folded(spark, base, as_of_ms, "first_insert")


def upsert_latest(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """The trip table if every emission replaced the whole row."""
    return _folded(spark, base, as_of_ms, "latest")


def trip_table(
    spark: SparkSession,
    base: str,
    as_of_ms: int | None = None,
    write_time_ms: int | None = None,
    consumption: bool = False,
) -> DataFrame:
    """The 25-column trip table of a batch replay (not written)."""
    run = run_from_folder(spark, base, _params(as_of_ms, consumption=consumption))
    folded = trips.with_fleet_ids(trips.fold_emissions(run.scan, run.params), run.fleet)
    return trips.sink_rows(folded, write_time_literal(write_time_ms), consumption)


def trip_route_batch(
    spark: SparkSession,
    base: str,
    as_of_ms: int | None = None,
    write_time_ms: int | None = None,
    out_dir: str | None = None,
    consumption: bool = False,
) -> DataFrame:
    """The batch trip job: replay the packet table into the trip table.

    Reads the raw packets with the declared schema, writes the quarantine of
    rejected packets (`rejects/`) and the trip table (`trips/`) below
    `out_dir`, and returns the written trip table.
    """
    out_dir = out_dir or new_work_dir(spark, "trip-route")
    packets = read_packets(spark, base)
    params = _params(as_of_ms, consumption=consumption)
    std = read_table(spark, base, "series_standards") if consumption else None
    run = build_run(packets, read_table(spark, base, "trucks"), params, std)
    write_table(decode.packet_rejects(packets, run.params.as_of_ms), f"{out_dir}/rejects")
    folded = trips.with_fleet_ids(trips.fold_emissions(run.scan, run.params), run.fleet)
    rows = trips.sink_rows(folded, write_time_literal(write_time_ms), consumption)
    write_table(rows, f"{out_dir}/trips")
    return spark.read.parquet(f"{out_dir}/trips")


def trip_route_consumption(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    t = trip_route_batch(spark, base, as_of_ms, consumption=True)
    return t.select(
        *TRIP_KEY, "end_obd_timestamp", "mileage", "oil", "urea", "power", "power_kwh",
        "stop_obd_timestamp", "truck_id",
    )


def sink_shaped(spark: SparkSession, base: str, as_of_ms: int | None = None, write_time_ms: int | None = None) -> DataFrame:
    return trip_table(spark, base, as_of_ms, write_time_ms)


def trip_ids(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms))
    keys = run.scan.where(F.col("new_trip")).select("vin", F.col("trip_start").alias("start_obd_timestamp"))
    return trips.with_fleet_ids(keys, run.fleet).select(*TRIP_KEY, "truck_id", "company_id", "team_id")


def open_trip_state(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    run = run_from_folder(spark, base, _params(as_of_ms))
    return trips.open_trips(run.scan, run.params)


def odometer_jump_steps(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Valid odometer readings whose step from the previous valid one is
    backwards or 30 km or more (the steps the mileage rule throws away)."""
    scan = run_from_folder(spark, base, _params(as_of_ms)).scan
    cur = valid_mileage(F.col("mileage"))
    d = cur - F.col("prev_valid_mileage")
    return scan.where(cur.isNotNull() & F.col("prev_valid_mileage").isNotNull() & ((d < 0) | (d >= 30))).select(
        "seq",
        "vin",
        F.col("trip_start").alias("start_obd_timestamp"),
        F.col("prev_valid_mileage").alias("prev_mileage"),
        cur.alias("mileage"),
        d.alias("d"),
    )


def last_positions(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    scan = run_from_folder(spark, base, _params(as_of_ms)).scan
    return last_positions_of(scan)


def last_positions_of(scan: DataFrame) -> DataFrame:
    """Latest accepted packet of each vin, and the latest with both coordinates."""
    known = F.col("lng").isNotNull() & F.col("lat").isNotNull()
    g = scan.groupBy("vin").agg(
        F.max_by(F.struct("seq", "obd_time", "lng", "lat"), "seq").alias("l"),
        F.max_by(F.struct("obd_time", "lng", "lat"), F.when(known, F.col("seq"))).alias("k"),
    )
    return g.select(
        "vin",
        F.col("l.seq").alias("last_seq"),
        F.col("l.obd_time").alias("obd_time"),
        F.col("l.lng").alias("lng"),
        F.col("l.lat").alias("lat"),
        F.col("k.obd_time").alias("known_obd_time"),
        F.col("k.lng").alias("known_lng"),
        F.col("k.lat").alias("known_lat"),
    )


def merge_into_store(
    spark: SparkSession,
    base: str,
    as_of_ms: int | None = None,
    write_time_ms: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the batch trip table into the stored trip table.

    Keys (vin, start_obd_timestamp) already stored change only their stop
    columns and update time (every stored row with the key alike); new keys
    are inserted whole with new ids above the largest stored id; other stored
    rows stay. The merged table is written to `out_dir` and returned.
    """
    out_dir = out_dir or new_work_dir(spark, "trip-store-merge")
    source = trip_table(spark, base, as_of_ms, write_time_ms)
    return merge_trips(spark, read_table(spark, base, "trip_store"), source, write_time_ms, out_dir)


def merge_trips(
    spark: SparkSession,
    target: DataFrame,
    source: DataFrame,
    write_time_ms: int | None,
    out_dir: str,
) -> DataFrame:
    """Partial-update merge of trip rows `source` into the trip table `target`."""
    from tripline.sources.tables import TRIP_STORE_SCHEMA

    cols = [f.name for f in TRIP_STORE_SCHEMA.fields]
    src = source.select(
        *TRIP_KEY,
        F.col("stop_obd_timestamp").alias("_s_stop"),
        F.col("stop_time").alias("_s_stop_time"),
        F.lit(1).alias("_hit"),
    )
    now = write_time_literal(write_time_ms)
    updated = target.join(src, TRIP_KEY, "left").select(
        *[
            F.when(F.col("_hit").isNotNull(), F.col("_s_stop")).otherwise(F.col(c)).alias(c)
            if c == "stop_obd_timestamp"
            else F.when(F.col("_hit").isNotNull(), F.col("_s_stop_time")).otherwise(F.col(c)).alias(c)
            if c == "stop_time"
            else F.when(F.col("_hit").isNotNull(), now).otherwise(F.col(c)).alias(c)
            if c == "update_time"
            else F.col(c)
            for c in cols
        ]
    )
    max_id = target.select(F.max("id")).first()[0] or 0
    new = source.join(target.select(*TRIP_KEY), TRIP_KEY, "left_anti")
    # Ids for inserted rows: sorted by key, then numbered per partition; unique
    # and repeatable for the same input without a single-task global ranking.
    new = new.orderBy(*TRIP_KEY).withColumn(
        "id", F.lit(int(max_id) + 1) + F.monotonically_increasing_id()
    )
    merged = updated.unionByName(new.select(*cols))
    write_table(merged, f"{out_dir}/trip_store")
    return spark.read.parquet(f"{out_dir}/trip_store")
