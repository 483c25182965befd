"""Reports over packets, trips, the fleet register and the stored trip table.

All are aggregations with partial (map-side) combination or joins on keys;
approximate answers use Spark's sketches (`approx_count_distinct`,
`percentile_approx`), which merge per task and never gather a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.operators import decode, fleet
from tripline.params import TripParams
from tripline.plans import batch
from tripline.plans.pipeline import run_from_folder
from tripline.sources.tables import epoch_ms, read_packets, read_table

TRIP_KEY = batch.TRIP_KEY


def _utc_day(ms_col) -> "F.Column":
    return F.to_date(F.timestamp_millis(ms_col))


def vehicle_daily(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Trips, km, driving and idle ms and top speed per vin and UTC start day."""
    t = batch.trip_table(spark, base, as_of_ms)
    return t.groupBy("vin", _utc_day(F.col("start_obd_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("mileage").alias("km"),
        F.sum("run_time").alias("drive_ms"),
        F.sum("delay_time").alias("idle_ms"),
        F.max("max_speed").alias("max_speed"),
    )


def team_daily(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Vehicles, trips, km, driving and idle ms per company, team and UTC day."""
    t = batch.trip_table(spark, base, as_of_ms)
    return t.groupBy("company_id", "team_id", _utc_day(F.col("start_obd_timestamp")).alias("day")).agg(
        F.countDistinct("vin").alias("vehicles"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("mileage").alias("km"),
        F.sum("run_time").alias("drive_ms"),
        F.sum("delay_time").alias("idle_ms"),
    )


def packet_outcomes_daily(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Packets per UTC arrival day by what became of them.

    Outcome, first that applies: other_code, bad_time, the reject reason,
    not_in_fleet, late, accepted. Fleet packets take their late flag from the
    trip scan; all others are classified row by row.
    """
    packets = read_packets(spark, base)
    run = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms))
    as_of = run.params.as_of_ms
    p = packets.where(decode.arrived_by(as_of))
    parsed = decode.with_payload(p).withColumn("reason", decode.reject_reason())
    in_fleet = run.fleet.select("vin", F.lit(True).alias("_in_fleet"))
    parsed = parsed.join(in_fleet, "vin", "left")
    code_ok = F.coalesce(F.col("event_code") == decode.TRIP_EVENT_CODE, F.lit(False))
    time_ok = F.col("pkg_ts").isNotNull() & (F.col("pkg_ts") <= F.lit(as_of))
    outcome = (
        F.when(~code_ok, "other_code")
        .when(~time_ok, "bad_time")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_in_fleet").isNull(), "not_in_fleet")
    )
    others = decode.rows_where(
        parsed.select("seq", "system_time", outcome.alias("outcome")), F.col("outcome").isNotNull()
    )
    fleet_rows = run.marked.select(
        "seq", "system_time", F.when(F.col("late"), "late").otherwise("accepted").alias("outcome")
    )
    allrows = others.unionByName(fleet_rows)
    return allrows.groupBy(F.to_date("system_time").alias("day"), "outcome").agg(
        F.countDistinct("seq").alias("packets")
    )


def lateness_by_vehicle(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Accepted and late packet counts per vin and the largest lateness in ms."""
    run = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms))
    m = run.marked
    return m.groupBy("vin").agg(
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late"),
        F.max(F.when(F.col("late"), F.col("pmax") - F.col("obd_time"))).alias("max_lateness_ms"),
    )


def coverage(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Fleet vins that sent no decoded packet, and sending vins outside the fleet."""
    sent = batch.decoded_packets(spark, base, as_of_ms).groupBy("vin").agg(F.count(F.lit(1)).alias("packets"))
    fl = batch.fleet_lookup(spark, base).select("vin")
    silent = fl.join(sent, "vin", "left_anti").select(
        F.lit("silent_truck").alias("kind"), "vin", F.lit(0).cast("bigint").alias("packets")
    )
    unknown = sent.join(fl, "vin", "left_anti").select(F.lit("unknown_vin").alias("kind"), "vin", "packets")
    return silent.unionByName(unknown)


def series_without_caps(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Series texts of decoded packets with no row in the tank standards."""
    dec = batch.decoded_packets(spark, base, as_of_ms)
    std = read_table(spark, base, "series_standards").select(F.col("vehicle_series").alias("series"))
    return (
        dec.join(std, "series", "left_anti")
        .groupBy("series")
        .agg(F.count(F.lit(1)).alias("packets"), F.countDistinct("vin").alias("vins"))
    )


def _differs(a, b, exact: bool) -> "F.Column":
    both = a.isNotNull() & b.isNotNull()
    if exact:
        diff = a != b
    else:
        scale = F.greatest(F.abs(a), F.abs(b))
        diff = F.when(scale == 0, F.lit(False)).otherwise(F.abs(a - b) / scale > F.lit(1e-9))
    return F.when(both, diff).otherwise(a.isNull() != b.isNull())


def reconcile_trips(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Classify each trip key as new, missing, changed or same against the stored table."""
    computed = batch.trip_table(spark, base, as_of_ms).select(
        *TRIP_KEY,
        F.col("end_obd_timestamp").alias("c_end"),
        F.col("stop_obd_timestamp").alias("c_stop"),
        F.col("delay_time").alias("c_delay"),
        F.col("mileage").alias("c_mileage"),
        F.col("max_speed").alias("c_speed"),
    )
    stored = read_table(spark, base, "trip_store")
    j = stored.join(computed, TRIP_KEY, "left")
    diff = (
        _differs(F.col("end_obd_timestamp"), F.col("c_end"), True)
        | _differs(F.col("stop_obd_timestamp"), F.col("c_stop"), True)
        | _differs(F.col("delay_time"), F.col("c_delay"), True)
        | _differs(F.col("mileage"), F.col("c_mileage"), False)
        | _differs(F.col("max_speed"), F.col("c_speed"), False)
    )
    per_key = j.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.max(diff.cast("int")).alias("_any_diff"),
        F.max(F.col("c_end").isNotNull().cast("int")).alias("_computed"),
    )
    keys = computed.select(*TRIP_KEY, F.lit(1).alias("_c"))
    full = per_key.join(keys, TRIP_KEY, "full")
    status = (
        F.when(F.col("stored_rows").isNull(), "new")
        .when(F.col("_c").isNull(), "missing")
        .when(F.col("_any_diff") == 1, "changed")
        .otherwise("same")
    )
    return full.select(*TRIP_KEY, status.alias("status"), F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"))


def idle_share_by_series(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Trips, driving ms, idle ms and idle share per series of the trip's first packet."""
    run = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms))
    from tripline.operators import trips

    f = trips.fold_emissions(run.scan, run.params)
    g = f.groupBy(F.col("first_series").alias("series")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("end_obd_timestamp") - F.col("start_obd_timestamp")).alias("drive_ms"),
        F.sum("run_delay").alias("idle_ms"),
    )
    return g.withColumn(
        "idle_share", F.when(F.col("drive_ms") != 0, F.col("idle_ms") / F.col("drive_ms"))
    )


def active_vehicles_daily(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Approximate distinct vins per UTC day of accepted packets (HyperLogLog++, 1% rsd)."""
    scan = run_from_folder(spark, base, TripParams(as_of_ms=as_of_ms)).scan
    return scan.groupBy(_utc_day(F.col("obd_time")).alias("day")).agg(
        F.approx_count_distinct("vin", 0.01).alias("active_vins")
    )


def trip_duration_quantiles(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Approximate p50, p90, p99 of trip run time per company."""
    t = batch.trip_table(spark, base, as_of_ms)
    q = F.percentile_approx("run_time", [0.5, 0.9, 0.99], 10000)
    g = t.groupBy("company_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return g.select(
        "company_id", "trips",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def consumer_lag_of(packets: DataFrame, offsets: DataFrame) -> DataFrame:
    """Pending rows, pending seqs, oldest pending and newest arrival per offset row."""
    o = offsets.select("offset_id", "subscription_id", "shard_id", "committed_seq")
    # The offsets are the small side: packets stay where they are read and are
    # counted there before anything is shuffled.
    p = packets.select("shard_id", "seq", "system_time").join(o.select("offset_id", "shard_id", "committed_seq"), "shard_id")
    pending = (F.col("committed_seq") < 0) | (F.col("seq") > F.col("committed_seq"))
    by_seq = p.groupBy("offset_id", F.when(pending, F.col("seq")).alias("seq")).agg(
        F.sum(F.when(pending, 1).otherwise(0)).alias("rows"), F.min(F.when(pending, F.col("system_time"))).alias("oldest"), F.max("system_time").alias("newest")
    )
    g = by_seq.groupBy("offset_id").agg(
        F.sum("rows").alias("pending_rows"), F.count("seq").alias("pending_seqs"),
        F.min("oldest").alias("oldest_pending"), F.max("newest").alias("newest"),
    )
    none = F.lit(0).cast("bigint")
    return o.join(g, "offset_id", "left").select(
        *o.columns, F.coalesce("pending_rows", none).alias("pending_rows"), F.coalesce("pending_seqs", none).alias("pending_seqs"),
        "oldest_pending", "newest", (F.unix_millis("newest") - F.unix_millis("oldest_pending")).alias("lag_ms"),
    )


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return consumer_lag_of(read_packets(spark, base), read_table(spark, base, "queue_offsets"))


def packet_gap_quantiles(
    spark: SparkSession, base: str, as_of_ms: int | None = None, chunk_ms: int = 3_600_000
) -> DataFrame:
    """Per vin, approximate p50/p90/p99 and exact max of device-time gaps.

    Device times of a vin are cut into `chunk_ms` slices; neighbours inside a
    slice come from a window over (vin, slice) and the gap into each slice
    from the previous slice's largest time, so no task sorts a whole vehicle.
    """
    p = read_packets(spark, base)
    as_of = decode.resolve_as_of(p, as_of_ms)
    rows = decode.event_time_guard(decode.event_code_filter(p), as_of)
    rows = rows.where(F.col("vin").isNotNull() & (F.col("vin") != "")).dropDuplicates(["seq"])
    rows = rows.select("vin", "seq", "pkg_ts", F.floor(F.col("pkg_ts") / F.lit(chunk_ms)).alias("chunk"))
    w = Window.partitionBy("vin", "chunk").orderBy("pkg_ts", "seq")
    local = rows.withColumn("_prev", F.lag("pkg_ts").over(w))
    ends = rows.groupBy("vin", "chunk").agg(F.max("pkg_ts").alias("_cmax"))
    carry = ends.select(
        "vin", "chunk", F.lag("_cmax").over(Window.partitionBy("vin").orderBy("chunk")).alias("_carry")
    )
    g = local.join(carry, ["vin", "chunk"]).withColumn(
        "gap", F.col("pkg_ts") - F.coalesce(F.col("_prev"), F.col("_carry"))
    )
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], 10000)
    agg = g.groupBy("vin").agg(
        F.count(F.lit(1)).alias("packets"), q.alias("q"), F.max("gap").alias("max_gap")
    )
    return agg.where(F.col("packets") >= 2).select(
        "vin", "packets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max_gap",
    )


_REG = ["vin", "company_id", "team_id", "deleted"]


def register_diff(spark: SparkSession, base: str, t1=None, t2=None) -> DataFrame:
    """Register entries added, removed or changed between two moments of the log.

    Defaults: t2 = the last change, t1 = halfway between the first and last change.
    """
    ch = read_table(spark, base, "truck_changes")
    if t1 is None or t2 is None:
        lo, hi = ch.select(F.min("changed_at"), F.max("changed_at")).first()
        t2 = t2 if t2 is not None else hi
        t1 = t1 if t1 is not None else lo + (hi - lo) / 2
    a = fleet.fleet_asof(ch, t1).select("id", *[F.col(c).alias(c + "_before") for c in _REG], F.lit(1).alias("_a"))
    b = fleet.fleet_asof(ch, t2).select("id", *[F.col(c).alias(c + "_after") for c in _REG], F.lit(1).alias("_b"))
    j = a.join(b, "id", "full")
    same = F.lit(True)
    for c in _REG:
        same = same & F.col(c + "_before").eqNullSafe(F.col(c + "_after"))
    j = j.where(~(F.col("_a").isNotNull() & F.col("_b").isNotNull() & same))
    change = F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "removed").otherwise("changed")
    return j.select(
        "id", change.alias("change"), *[c + "_before" for c in _REG], *[c + "_after" for c in _REG]
    )


def register_log_check(spark: SparkSession, base: str) -> DataFrame:
    """Truck ids where replaying the change log to its end disagrees with the register."""
    ch = read_table(spark, base, "truck_changes")
    end = ch.select(F.max("changed_at")).first()[0]
    log = fleet.fleet_asof(ch, end).select("id", *[F.col(c).alias("l_" + c) for c in _REG], F.lit(1).alias("_l"))
    reg = read_table(spark, base, "trucks").select("id", *[F.col(c).alias("r_" + c) for c in _REG], F.lit(1).alias("_r"))
    j = log.join(reg, "id", "full")
    same = F.lit(True)
    for c in _REG:
        same = same & F.col("l_" + c).eqNullSafe(F.col("r_" + c))
    status = (
        F.when(F.col("_r").isNull(), "log_only")
        .when(F.col("_l").isNull(), "register_only")
        .when(~same, "different")
    )
    return j.select("id", status.alias("status")).where(F.col("status").isNotNull())


def resent_packets(spark: SparkSession, base: str) -> DataFrame:
    """Contents sent under two or more distinct seq numbers, with their arrival spread."""
    # A digest stands for the payload, so the shuffle does not carry the text.
    p = read_packets(spark, base).withColumn("data", F.sha2("data", 256))
    content = ["event_code", "pkg_ts", "veh_series", "vin", "data"]
    g = p.groupBy(*content).agg(
        F.countDistinct("seq").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("system_time").alias("first_arrival"),
        F.max("system_time").alias("last_arrival"),
    )
    return g.where(F.col("copies") >= 2).select(
        "first_seq", "last_seq", "copies", "vin", "pkg_ts", "event_code", "first_arrival", "last_arrival"
    )


def stored_trip_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Stored trips whose truck is missing, soft-deleted, or registered under another vin."""
    ts = read_table(spark, base, "trip_store").select("id", "vin", "truck_id")
    tr = read_table(spark, base, "trucks").select(
        F.col("id").alias("_tid"), F.col("vin").alias("_tvin"), F.col("deleted").alias("_tdel")
    )
    j = ts.join(tr, ts["truck_id"] == tr["_tid"], "left")
    reason = (
        F.when(F.col("_tid").isNull(), "no_truck")
        .when(F.col("_tdel"), "deleted_truck")
        .when(~F.col("_tvin").eqNullSafe(F.col("vin")), "vin_mismatch")
    )
    return j.select("id", "vin", "truck_id", reason.alias("reason")).where(F.col("reason").isNotNull())
