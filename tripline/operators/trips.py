"""Trip-level results built from the per-packet scan (`scan.scan_trips`).

Everything here is a projection of scanned packets or a group-by on the trip
key (vin, trip_start). The group-bys use partial aggregation (`min_by`,
`max_by`, `sum`), so a long trip is combined inside each task before the
shuffle on the trip key moves one row per task and trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.params import TripParams

TRIP_KEY = ["vin", "start_obd_timestamp"]


def _trip_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("trip_start", "start_obd_timestamp")


def trip_sessionize(scan: DataFrame) -> DataFrame:
    return scan.select(
        "seq", "vin", "obd_time", F.col("trip_start").alias("start_obd_timestamp"), "pos"
    )


def _measures(prefix: str = "run_", consumption: bool = False) -> list[str]:
    names = ["mileage", "max_speed", "delay"]
    if consumption:
        names += ["oil", "urea", "power"]
    return [prefix + n for n in names]


def _last_state(consumption: bool) -> Column:
    """Struct of the trip state at its newest packet (by seq)."""
    return F.max_by(
        F.struct(
            F.col("obd_time").alias("end_obd_timestamp"),
            F.col("lng").alias("end_lng"),
            F.col("lat").alias("end_lat"),
            *[F.col(c) for c in _measures(consumption=consumption)],
            F.col("seq").alias("last_seq"),
            F.col("arrival_ms").alias("last_arrival_ms"),
        ),
        F.col("seq"),
    )


def trip_state(scan: DataFrame, consumption: bool = False, more: tuple[Column, ...] = ()) -> DataFrame:
    """One row per trip: start point, end point, measures over all its packets, and the aggregates `more`."""
    first = F.min_by(
        F.struct(F.col("lng").alias("start_lng"), F.col("lat").alias("start_lat"), F.col("series")),
        F.col("seq"),
    )
    g = scan.groupBy("vin", "trip_start").agg(
        first.alias("f"), _last_state(consumption).alias("l"), F.count(F.lit(1)).alias("packets"), *more
    )
    return _trip_key(g.select("f.*", "l.*", *[c for c in g.columns if c not in ("f", "l")]))


def trip_summary(scan: DataFrame) -> DataFrame:
    t = trip_state(scan)
    return t.select(
        *TRIP_KEY,
        "end_obd_timestamp",
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        F.col("run_delay").alias("delay_time"),
        (F.col("end_obd_timestamp") - F.col("start_obd_timestamp")).alias("run_time"),
    )


def trip_endpoints(scan: DataFrame) -> DataFrame:
    t = trip_state(scan)
    return t.select(
        *TRIP_KEY, "start_lng", "start_lat", "end_obd_timestamp", "end_lng", "end_lat", "packets"
    )


def trip_tracks(scan: DataFrame) -> DataFrame:
    """The positions of each trip in order of arrival; packets without both coordinates have none."""
    known = F.col("lng").isNotNull() & F.col("lat").isNotNull()
    position = F.struct("seq", "obd_time", "lng", "lat", "speed")
    g = scan.groupBy("vin", "trip_start").agg(F.array_sort(F.collect_list(F.when(known, position))).alias("p"))
    track = F.transform("p", lambda x: F.struct(x["obd_time"].alias("obd_time"), x["lng"].alias("lng"), x["lat"].alias("lat"), x["speed"].alias("speed")))
    return _trip_key(g).select(*TRIP_KEY, F.size("p").cast("bigint").alias("points"), track.alias("track"))


def trip_closed(scan: DataFrame) -> DataFrame:
    """Trips closed by the vehicle's next trip.

    The last packet of a closed trip is the one whose next accepted packet
    opens a trip, so each closed trip is read off one scanned row.
    """
    last = scan.where(F.col("next_new_trip"))
    return last.select(
        "vin",
        F.col("trip_start").alias("start_obd_timestamp"),
        F.col("obd_time").alias("end_obd_timestamp"),
        F.col("next_obd_time").alias("stop_obd_timestamp"),
        (F.col("next_obd_time") - F.col("obd_time")).alias("stop_time"),
        F.col("next_arrival_ms").alias("emitted_ms"),
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        F.col("run_delay").alias("delay_time"),
    )


def trip_idle_ticks(scan: DataFrame, params: TripParams) -> DataFrame:
    """Idle-timer emissions: after each accepted packet, one every `idle_ms` of
    arrival time until the vehicle's next accepted packet (or the run time).

    Rows are generated from a per-packet count, so the work is proportional to
    the output.
    """
    ticks = scan.where(F.col("n_ticks") >= 1).withColumn(
        "i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_ticks")))
    )
    tick_ms = F.col("arrival_ms") + F.col("i") * F.lit(int(params.idle_ms))
    return ticks.select(
        "vin",
        F.col("trip_start").alias("start_obd_timestamp"),
        "seq",
        tick_ms.alias("tick_ms"),
        F.col("obd_time").alias("end_obd_timestamp"),
        tick_ms.alias("stop_obd_timestamp"),
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        F.col("run_delay").alias("delay_time"),
        "i",
        "emits_before",
        "lng",
        "lat",
    )


def emissions(scan: DataFrame, params: TripParams) -> DataFrame:
    """Every emission, gap closes and idle ticks, numbered per trip in emission
    order (time, idle before gap, seq). The number is the count of the trip's
    emissions before the packet plus the index within the packet, so no
    per-trip sort is needed.

    One pass over the scan: a packet row expands into its idle ticks
    (i = 1..n_ticks) and, when the vehicle's next packet starts a new trip,
    the gap close of its trip (i = n_ticks + 1).
    """
    n_ticks = F.coalesce(F.col("n_ticks"), F.lit(0).cast("bigint"))
    gap_after = F.coalesce(F.col("next_new_trip"), F.lit(False))
    last = n_ticks + F.when(gap_after, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    rows = scan.where(last >= 1).withColumn("i", F.explode(F.sequence(F.lit(1).cast("bigint"), last)))
    is_gap = F.col("i") > n_ticks
    tick_ms = F.col("arrival_ms") + F.col("i") * F.lit(int(params.idle_ms))
    return rows.select(
        "vin",
        F.col("trip_start").alias("start_obd_timestamp"),
        F.when(is_gap, F.lit("gap")).otherwise(F.lit("idle")).alias("kind"),
        F.when(is_gap, F.col("next_arrival_ms")).otherwise(tick_ms).alias("emitted_ms"),
        F.when(is_gap, F.col("next_seq")).otherwise(F.col("seq")).alias("seq"),
        (F.col("emits_before") + F.col("i")).cast("int").alias("emit_rank"),
        F.col("obd_time").alias("end_obd_timestamp"),
        F.when(is_gap, F.col("next_obd_time")).otherwise(tick_ms).alias("stop_obd_timestamp"),
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        F.col("run_delay").alias("delay_time"),
    )


def trip_emission_log(scan: DataFrame, fleet: DataFrame, params: TripParams) -> DataFrame:
    """The emissions with the fleet ids of their vehicle."""
    return emissions(scan, params).join(fleet, "vin", "left").select(
        *TRIP_KEY, "kind", "emitted_ms", "seq", "emit_rank", "end_obd_timestamp",
        "stop_obd_timestamp", "mileage", "max_speed", "delay_time",
        "truck_id", "company_id", "team_id",
    )


def _emission_struct(tick_index: Column, idle: Column, consumption: bool) -> Column:
    """State shown by one emission of the packet row: a tick (index >= 1) or its gap close."""
    is_gap = tick_index.isNull()
    stop = F.when(is_gap, F.col("next_obd_time")).otherwise(
        F.col("arrival_ms") + tick_index * idle
    )
    return F.struct(
        F.col("obd_time").alias("end_obd_timestamp"),
        F.col("lng").alias("end_lng"),
        F.col("lat").alias("end_lat"),
        F.col("series"),
        *[F.col(c) for c in _measures(consumption=consumption)],
        stop.alias("stop_obd_timestamp"),
    )


def emission_ends(params: TripParams) -> tuple[Column, ...]:
    """Aggregates over a trip's scanned packets: its first (`fe`) and last emission (`le`) and the packets they come from.

    The first emission of a trip comes from its first packet with any
    emission (`emits_before == 0`), the last from its last such packet; both
    are picked with partial aggregates, without listing the ticks."""
    idle = F.lit(int(params.idle_ms))
    first_tick = F.when(F.col("n_ticks") >= 1, F.lit(1).cast("bigint"))
    last_tick = F.when(~F.col("next_new_trip"), F.col("n_ticks"))
    has = F.when(F.col("n_ticks") + F.when(F.col("next_new_trip"), F.lit(1)).otherwise(F.lit(0)) >= 1, F.col("seq"))
    return (
        F.min_by(_emission_struct(first_tick, idle, params.consumption), has).alias("fe"),
        F.max_by(_emission_struct(last_tick, idle, params.consumption), has).alias("le"),
        F.min(has).alias("seq_first"),
        F.max(has).alias("seq_last"),
    )


def fold_emissions(scan: DataFrame, params: TripParams, mode: str = "first_insert") -> DataFrame:
    """Fold each trip's emissions into the row the upsert leaves behind.

    mode 'first_insert': the first emission inserts the row; later ones change
    only stop_obd_timestamp and stop_time (the trip table's partial update).
    mode 'latest': every emission replaces the whole row.

    Output: vin, start_obd_timestamp, start_lng, start_lat, series (of the
    first packet), end_obd_timestamp, end_lng, end_lat, measures (run_*),
    stop_obd_timestamp, stop_time, seq_first, seq_last.
    """
    start = F.min_by(
        F.struct(F.col("lng").alias("start_lng"), F.col("lat").alias("start_lat"), F.col("series").alias("first_series")),
        F.col("seq"),
    )
    g = scan.groupBy("vin", "trip_start").agg(start.alias("s"), *emission_ends(params)).where(F.col("seq_first").isNotNull())
    body = "fe" if mode == "first_insert" else "le"
    cols = [
        "vin",
        F.col("trip_start").alias("start_obd_timestamp"),
        "s.start_lng",
        "s.start_lat",
        "s.first_series",
        f"{body}.end_obd_timestamp",
        f"{body}.end_lng",
        f"{body}.end_lat",
        *[f"{body}.{c}" for c in _measures(consumption=params.consumption)],
        F.col("le.stop_obd_timestamp").alias("stop_obd_timestamp"),
        (F.col("le.stop_obd_timestamp") - F.col("le.end_obd_timestamp")).alias("stop_time"),
        "seq_first",
        "seq_last",
    ]
    return g.select(*cols)


def with_fleet_ids(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """Attach truck, company and team ids of the vin; team 0 becomes null."""
    f = fleet.select(
        "vin", "truck_id", "company_id", F.nullif(F.col("team_id"), F.lit(0)).alias("team_id")
    )
    return df.join(f, "vin", "left")


def sink_rows(folded: DataFrame, write_time: Column, consumption: bool = False) -> DataFrame:
    """Shape folded trips into the 25 columns of the trip table."""
    zero = F.lit(0.0)
    return folded.select(
        "vin",
        "start_obd_timestamp",
        "start_lng",
        "start_lat",
        "end_obd_timestamp",
        F.col("run_mileage").alias("mileage"),
        F.col("run_max_speed").alias("max_speed"),
        "end_lng",
        "end_lat",
        "stop_obd_timestamp",
        F.lit(False).alias("deleted"),
        write_time.alias("create_time"),
        write_time.alias("update_time"),
        F.lit("").alias("start_address"),
        F.lit("").alias("end_address"),
        (F.col("run_oil") if consumption else zero).alias("oil"),
        (F.col("run_urea") if consumption else zero).alias("urea"),
        (F.col("run_power") if consumption else zero).alias("power"),
        zero.alias("power_kwh"),
        F.col("run_delay").alias("delay_time"),
        F.col("company_id").cast("bigint").alias("company_id"),
        F.col("team_id").cast("bigint").alias("team_id"),
        F.col("truck_id").cast("bigint").alias("truck_id"),
        (F.col("end_obd_timestamp") - F.col("start_obd_timestamp")).alias("run_time"),
        "stop_time",
    )


def open_trips(scan: DataFrame, params: TripParams) -> DataFrame:
    """Each vehicle's newest trip and its pending idle timer at the run time."""
    last = scan.groupBy("vin").agg(
        F.max_by(
            F.struct(
                F.col("trip_start").alias("start_obd_timestamp"),
                F.col("obd_time").alias("end_obd_timestamp"),
                F.col("run_mileage").alias("mileage"),
                F.col("run_max_speed").alias("max_speed"),
                F.col("run_delay").alias("delay_time"),
                F.col("seq").alias("last_seq"),
                F.col("arrival_ms").alias("last_arrival_ms"),
            ),
            F.col("seq"),
        ).alias("l")
    ).select("vin", "l.*")
    idle = F.lit(int(params.idle_ms))
    k = F.floor((F.lit(int(params.as_of_ms)) - F.col("last_arrival_ms")) / idle) + 1
    k = F.greatest(k, F.lit(1))
    return last.withColumn("next_tick_ms", (F.col("last_arrival_ms") + k * idle).cast("bigint"))


def fold_emission_rows(log: DataFrame, mode: str = "first_insert", consumption: bool = False) -> DataFrame:
    """Fold an emission log (one row per emission, as the streaming job writes
    it) into one row per trip, in emission order: time, idle before gap, seq.

    Output columns match `fold_emissions` plus the truck ids of the emission
    that supplies the row body.
    """
    order = F.struct(
        F.col("emitted_ms"), F.when(F.col("kind") == "idle", 0).otherwise(1), F.col("seq")
    )
    body = F.struct(
        "end_obd_timestamp", "end_lng", "end_lat", *_measures(consumption=consumption),
        "truck_id", "company_id", "team_id",
    )
    stop = F.struct("stop_obd_timestamp", "end_obd_timestamp")
    g = log.groupBy("vin", "start_obd_timestamp").agg(
        F.first(F.struct("start_lng", "start_lat")).alias("s"),
        (F.min_by(body, order) if mode == "first_insert" else F.max_by(body, order)).alias("b"),
        F.max_by(stop, order).alias("l"),
    )
    return g.select(
        "vin",
        "start_obd_timestamp",
        "s.start_lng",
        "s.start_lat",
        "b.*",
        F.col("l.stop_obd_timestamp").alias("stop_obd_timestamp"),
        (F.col("l.stop_obd_timestamp") - F.col("l.end_obd_timestamp")).alias("stop_time"),
    )
