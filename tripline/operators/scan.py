"""The per-vehicle scan behind every trip query, as a parallel prefix scan.

The trip rules are sequential per vehicle in arrival (`seq`) order: a packet is
late if its device time is below the newest accepted one; a silence of more
than `gap_ms` starts a trip; mileage, idle time and consumption compare each
reading with the previous valid reading of the same trip.

Running that as one window per vehicle would hand a vehicle's whole history to
a single task, and one logger vehicle can send a large share of all packets.
Instead each vehicle's packets are cut into arrival-time slices (`chunk`,
`TripParams.chunk_ms` wide; arrival time never decreases with `seq`, so a
slice is a contiguous `seq` range). Every step is then:

1. a window over (vin, chunk) ordered by `seq` for the part of the answer that
   lies inside the slice;
2. a one-row-per-slice summary (what a slice hands on: newest device time,
   last valid readings, the running sums of its last trip, ...);
3. a small window over the slice summaries of a vehicle (ordered by chunk)
   that turns them into what each slice receives from the slices before it;
4. an equi-join of that carry back onto the slice's rows.

The packet rows are shuffled once, on (vin, chunk), and redelivered copies
dropped in their slice; later windows and the carry joins reuse that
partitioning. The slice tables have one row per
vehicle and slice, so their per-vehicle windows are bounded by the time span
of the data, not by the packet rate. Only two carry rounds are needed: one for
the late test, one for everything that depends on trip membership.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.signals import counted_step, valid_mileage, valid_power, valid_tank
from tripline.params import TripParams
from tripline.sources.tables import epoch_ms

_UNB = Window.unboundedPreceding
#: A task of the scan sorts its packets several times and holds about 1 KB for each.
PACKETS_PER_TASK = 250_000


@dataclass(frozen=True)
class Reading:
    """A signal whose measure depends on the previous valid reading of the trip."""

    name: str  # measure column produced: run_<name>
    kind: str  # 'step' (odometer), 'idle' (standing time), 'drop' (decrease)
    integral: bool = False

    def valid_value(self) -> Column:
        if self.name == "mileage":
            return valid_mileage(F.col("mileage"))
        if self.name == "delay":
            return F.col("speed")
        if self.name == "oil":
            return F.when(valid_tank(F.col("oil"), F.col("max_oil")), F.col("oil"))
        if self.name == "urea":
            return F.when(valid_tank(F.col("urea"), F.col("max_urea")), F.col("urea"))
        if self.name == "power":
            return F.when(valid_power(F.col("power")), F.col("power"))
        raise ValueError(self.name)

    def contribution(self, prev: Column, cur_v: Column, cur_t: Column) -> Column:
        """Amount added at the current reading given the previous valid one (a struct v, t)."""
        if self.kind == "step":
            d = cur_v - prev["v"]
            return F.when(prev.isNotNull() & cur_v.isNotNull() & counted_step(d), d).otherwise(F.lit(0.0))
        if self.kind == "idle":
            return F.when(
                prev.isNotNull() & (cur_v == 0) & (prev["v"] == 0), cur_t - prev["t"]
            ).otherwise(F.lit(0).cast("bigint"))
        if self.kind == "drop":
            return F.when(
                prev.isNotNull() & cur_v.isNotNull(), F.greatest(prev["v"] - cur_v, F.lit(0.0))
            ).otherwise(F.lit(0.0))
        raise ValueError(self.kind)


BASE_READINGS = (Reading("mileage", "step"), Reading("delay", "idle", integral=True))
CONSUMPTION_READINGS = (Reading("oil", "drop"), Reading("urea", "drop"), Reading("power", "drop"))


def readings(params: TripParams) -> tuple[Reading, ...]:
    return BASE_READINGS + (CONSUMPTION_READINGS if params.consumption else ())


def with_chunks(packets: DataFrame, params: TripParams) -> DataFrame:
    """Arrival ms and slice number; shuffles the rows once on (vin, chunk).

    The scan reads the shuffled rows several times, each time other columns of
    them. They travel as one array cell, which the optimizer does not prune, so
    that all readers ask for the same shuffle: Spark then runs it, and the
    payload parsing before it, once, and nothing has to be kept in memory."""
    rows = packets.withColumn("arrival_ms", epoch_ms(F.col("system_time")))
    # Never null, so that no reader filters before the shuffle what another one does not.
    chunk = F.coalesce(F.floor(F.col("arrival_ms") / F.lit(params.chunk_ms)), F.lit(0)).cast("bigint")
    rows = rows.withColumn("chunk", chunk)
    others = [c for c in rows.columns if c not in ("vin", "chunk")]
    packed = rows.select("vin", "chunk", F.array(F.struct(*others)).alias("packet"))
    tasks = -(-(params.packets or 0) // PACKETS_PER_TASK)
    # Left to itself, Spark merges partitions by their compressed size, which puts millions of packets into one task.
    number = [max(tasks, packets.sparkSession.sparkContext.defaultParallelism)] if tasks > 1 else []
    return packed.repartition(*number, "vin", "chunk").select("vin", "chunk", F.inline("packet"))


def _slice_window() -> Window:
    return Window.partitionBy("vin", "chunk").orderBy("seq")


def _vehicle_window() -> Window:
    return Window.partitionBy("vin").orderBy("chunk")


def mark_late(fleet_packets: DataFrame, params: TripParams) -> DataFrame:
    """First carry round: flag late packets.

    Input: decoded packets of fleet vehicles (redelivered copies may still be
    present). Output: one row per `seq` with `arrival_ms`, `chunk`, `pmax`
    (newest device time among the vehicle's earlier packets) and `late`.
    The newest device time over all earlier packets equals the newest over
    the earlier accepted ones, because a late packet is below it by definition.
    """
    # Redelivered copies share vin and arrival, so they meet in one slice.
    rows = with_chunks(fleet_packets, params)
    w = _slice_window()
    rows = rows.withColumn("_is_copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
    rows = rows.withColumn("_local_pmax", F.max("obd_time").over(w.rowsBetween(_UNB, -1)))
    rows = rows.where(~F.col("_is_copy")).drop("_is_copy")
    summary = rows.groupBy("vin", "chunk").agg(F.max("obd_time").alias("_cmax"))
    carry = summary.select(
        "vin",
        "chunk",
        F.max("_cmax").over(_vehicle_window().rowsBetween(_UNB, -1)).alias("_carry_max"),
    )
    out = rows.join(carry, ["vin", "chunk"])
    pmax = F.greatest(F.col("_local_pmax"), F.col("_carry_max"))
    return (
        out.withColumn("pmax", pmax)
        .withColumn("late", F.col("pmax").isNotNull() & (F.col("obd_time") < F.col("pmax")))
        .drop("_local_pmax", "_carry_max")
    )


def _struct_or_null(cond: Column, **fields: Column) -> Column:
    return F.when(cond, F.struct(*[c.alias(k) for k, c in fields.items()]))


def scan_trips(
    marked: DataFrame, params: TripParams, keep: tuple[str, ...] = (), continues: Column | None = None
) -> DataFrame:
    """Second carry round: trip membership and running measures of every accepted packet.

    Input: output of `mark_late` (plus `max_oil`, `max_urea` when consumption
    is on). Rows for which `continues` holds never open a trip, however long the
    silence before them. Output, one row per accepted packet:
      seq, vin, chunk, arrival_ms, system_time, obd_time, series, lng, lat,
      speed, trip_start, new_trip, pos (1-based position in the trip),
      run_mileage, run_max_speed, run_delay [, run_oil, run_urea, run_power]
        (the trip's measures over its packets up to and including this one),
      next_arrival_ms, next_obd_time, next_new_trip (the vehicle's next
        accepted packet; null for the last one).
    """
    rds = readings(params)
    acc = marked.where(~F.col("late"))
    after_gap = F.col("obd_time") > F.col("pmax") + F.lit(params.gap_ms)
    if continues is not None:
        after_gap = after_gap & ~continues
    acc = acc.withColumn("new_trip", F.col("pmax").isNull() | after_gap)
    w = _slice_window()
    wp = w.rowsBetween(_UNB, -1)
    wc = w.rowsBetween(_UNB, 0)
    acc = acc.withColumn("_lstart", F.max(F.when(F.col("new_trip"), F.col("obd_time"))).over(wc))
    for r in rds:
        acc = acc.withColumn(f"_rv_{r.name}", r.valid_value())
    local_cols = []
    for r in rds:
        rv = F.col(f"_rv_{r.name}")
        rec = _struct_or_null(rv.isNotNull(), v=rv, t=F.col("obd_time"), s=F.col("_lstart"))
        local_cols.append(F.last(rec, ignorenulls=True).over(wp).alias(f"_lp_{r.name}"))
    local_cols += [
        F.lead("arrival_ms").over(w).alias("_ln_arrival"),
        F.lead("seq").over(w).alias("_ln_seq"),
        F.lead("obd_time").over(w).alias("_ln_obd"),
        F.lead("new_trip").over(w).alias("_ln_new"),
        F.max("_lstart").over(Window.partitionBy("vin", "chunk")).alias("_tail_start"),
    ]
    acc = acc.select("*", *local_cols)

    # Contributions that can be settled inside the slice.
    in_tail = F.col("_lstart").eqNullSafe(F.col("_tail_start"))
    for r in rds:
        lp = F.col(f"_lp_{r.name}")
        same = lp.isNotNull() & lp["s"].eqNullSafe(F.col("_lstart"))
        prev = F.when(same, lp)
        acc = acc.withColumn(f"_lc_{r.name}", r.contribution(prev, F.col(f"_rv_{r.name}"), F.col("obd_time")))

    as_of = F.lit(int(params.as_of_ms))
    idle = F.lit(int(params.idle_ms))

    def emissions(arrival: Column, next_arrival: Column, next_new: Column) -> Column:
        """Emissions caused by a packet: idle ticks until the next packet (or the
        run time), plus a gap close when the next packet opens a new trip."""
        upto = F.coalesce(next_arrival, as_of)
        ticks = F.greatest(F.floor((upto - arrival) / idle), F.lit(0)).cast("bigint")
        return ticks + F.when(F.coalesce(next_new, F.lit(False)), F.lit(1)).otherwise(F.lit(0))

    local_emit = F.when(
        F.col("_ln_arrival").isNotNull(),
        emissions(F.col("arrival_ms"), F.col("_ln_arrival"), F.col("_ln_new")),
    )

    # ---- what each slice hands on -------------------------------------------
    aggs = [
        F.max(F.col("new_trip").cast("int")).alias("_has_start"),
        F.max(F.when(F.col("new_trip"), F.col("obd_time"))).alias("_last_start"),
        F.min("arrival_ms").alias("_first_arrival"),
        F.min("seq").alias("_first_seq"),
        F.min_by("obd_time", "seq").alias("_first_obd"),
        F.min_by("new_trip", "seq").alias("_first_new"),
        F.max(F.when(in_tail, F.col("speed"))).alias("_tail_max"),
        F.sum(F.when(in_tail, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("_tail_cnt"),
        F.coalesce(F.sum(F.when(in_tail, local_emit)), F.lit(0)).cast("bigint").alias("_tail_emit_local"),
        F.max("arrival_ms").alias("_last_arrival"),
    ]
    for r in rds:
        rv = F.col(f"_rv_{r.name}")
        aggs.append(
            F.max_by(
                F.struct(rv.alias("v"), F.col("obd_time").alias("t"), F.col("_lstart").alias("s")),
                F.when(rv.isNotNull(), F.col("seq")),
            ).alias(f"_last_{r.name}")
        )
        boundary = rv.isNotNull() & F.col("_lstart").isNull() & F.col(f"_lp_{r.name}").isNull()
        aggs.append(
            F.min_by(
                F.struct(rv.alias("v"), F.col("obd_time").alias("t")),
                F.when(boundary, F.col("seq")),
            ).alias(f"_bnd_{r.name}")
        )
        aggs.append(F.sum(F.when(in_tail, F.col(f"_lc_{r.name}"))).alias(f"_tail_local_{r.name}"))
    summary = acc.groupBy("vin", "chunk").agg(*aggs)

    # ---- what each slice receives ---------------------------------------------
    wv = _vehicle_window()
    wvp = wv.rowsBetween(_UNB, -1)
    s = summary.withColumn("_carry_start", F.max("_last_start").over(wvp))
    for r in rds:
        last = F.col(f"_last_{r.name}")
        resolved = F.when(
            last["v"].isNotNull(),
            F.struct(
                last["v"].alias("v"),
                last["t"].alias("t"),
                F.coalesce(last["s"], F.col("_carry_start")).alias("s"),
            ),
        )
        s = s.withColumn(f"_res_{r.name}", resolved)
    s = s.select(
        "*",
        *[F.last(f"_res_{r.name}", ignorenulls=True).over(wvp).alias(f"_carry_{r.name}") for r in rds],
        F.sum("_has_start").over(wv.rowsBetween(_UNB, 0)).alias("_grp"),
        F.lead("_first_arrival").over(wv).alias("_nx_arrival"),
        F.lead("_first_obd").over(wv).alias("_nx_obd"),
        F.lead("_first_seq").over(wv).alias("_nx_seq"),
        F.lead("_first_new").over(wv).alias("_nx_new"),
    )
    for r in rds:
        carry = F.col(f"_carry_{r.name}")
        usable = carry.isNotNull() & carry["s"].eqNullSafe(F.col("_carry_start"))
        bnd = F.col(f"_bnd_{r.name}")
        bcontrib = F.when(bnd.isNotNull(), r.contribution(F.when(usable, carry), bnd["v"], bnd["t"]))
        tail = F.coalesce(F.col(f"_tail_local_{r.name}"), F.lit(0)) + F.when(
            F.col("_has_start") == 0, F.coalesce(bcontrib, F.lit(0))
        ).otherwise(F.lit(0))
        s = s.withColumn(f"_tail_{r.name}", tail)
    s = s.withColumn(
        "_tail_emit",
        F.col("_tail_emit_local") + emissions(F.col("_last_arrival"), F.col("_nx_arrival"), F.col("_nx_new")),
    )
    wg = Window.partitionBy("vin", "_grp").orderBy("chunk").rowsBetween(_UNB, 0)
    s = s.select(
        "*",
        *[F.sum(f"_tail_{r.name}").over(wg).alias(f"_incl_{r.name}") for r in rds],
        F.max("_tail_max").over(wg).alias("_incl_max"),
        F.sum("_tail_cnt").over(wg).alias("_incl_cnt"),
        F.sum("_tail_emit").over(wg).alias("_incl_emit"),
    )
    carry_cols = [
        "vin",
        "chunk",
        "_carry_start",
        "_nx_arrival",
        "_nx_obd",
        "_nx_seq",
        "_nx_new",
        F.lag("_incl_max").over(wv).alias("_cs_max"),
        F.lag("_incl_cnt").over(wv).alias("_cs_cnt"),
        F.lag("_incl_emit").over(wv).alias("_cs_emit"),
    ]
    for r in rds:
        carry_cols += [f"_carry_{r.name}", F.lag(f"_incl_{r.name}").over(wv).alias(f"_cs_{r.name}")]
    carry = s.select(*carry_cols)

    # ---- finish each packet ----------------------------------------------------
    out = acc.join(carry, ["vin", "chunk"])
    cont = F.col("_lstart").isNull()
    out = out.withColumn("trip_start", F.coalesce(F.col("_lstart"), F.col("_carry_start")))
    for r in rds:
        lp = F.col(f"_lp_{r.name}")
        carry_r = F.col(f"_carry_{r.name}")
        from_slice = F.when(lp["s"].eqNullSafe(F.col("_lstart")), lp)
        from_before = F.when(cont & carry_r["s"].eqNullSafe(F.col("_carry_start")), carry_r)
        prev = F.when(lp.isNotNull(), from_slice).otherwise(from_before)
        out = out.withColumn(f"_c_{r.name}", r.contribution(prev, F.col(f"_rv_{r.name}"), F.col("obd_time")))
        if r.name == "mileage":
            out = out.withColumn("prev_valid_mileage", prev["v"])
    out = out.withColumn("_next_arrival", F.coalesce(F.col("_ln_arrival"), F.col("_nx_arrival")))
    out = out.withColumn(
        "_next_new",
        F.when(F.col("_ln_arrival").isNotNull(), F.col("_ln_new")).otherwise(F.col("_nx_new")),
    )
    out = out.withColumn("_n_emit", emissions(F.col("arrival_ms"), F.col("_next_arrival"), F.col("_next_new")))
    wseg = Window.partitionBy("vin", "chunk", "trip_start").orderBy("seq").rowsBetween(_UNB, 0)
    seg_cols = [
        F.sum("_n_emit").over(wseg).alias("_seg_emit"),
        F.max("speed").over(wseg).alias("_seg_max"),
        F.count(F.lit(1)).over(wseg).alias("_seg_cnt"),
    ] + [F.sum(f"_c_{r.name}").over(wseg).alias(f"_seg_{r.name}") for r in rds]
    out = out.select("*", *seg_cols)

    def carried(name: str, zero) -> Column:
        return F.when(cont, F.coalesce(F.col(name), F.lit(zero))).otherwise(F.lit(zero))

    result = [
        "seq",
        "vin",
        "chunk",
        "arrival_ms",
        "system_time",
        "obd_time",
        "series",
        "lng",
        "lat",
        "speed",
        "mileage",
        "prev_valid_mileage",
        *keep,
        "trip_start",
        "new_trip",
        (carried("_cs_cnt", 0) + F.col("_seg_cnt")).cast("int").alias("pos"),
    ]
    for r in rds:
        zero = 0 if r.integral else 0.0
        col = carried(f"_cs_{r.name}", zero) + F.col(f"_seg_{r.name}")
        result.append(col.cast("bigint" if r.integral else "double").alias(f"run_{r.name}"))
    seg_max = F.greatest(F.when(cont, F.col("_cs_max")), F.col("_seg_max"))
    result.append(F.greatest(F.coalesce(seg_max, F.lit(0.0)), F.lit(0.0)).alias("run_max_speed"))
    result += [
        F.col("_next_arrival").alias("next_arrival_ms"),
        F.when(F.col("_ln_arrival").isNotNull(), F.col("_ln_obd")).otherwise(F.col("_nx_obd")).alias("next_obd_time"),
        F.when(F.col("_ln_arrival").isNotNull(), F.col("_ln_seq")).otherwise(F.col("_nx_seq")).alias("next_seq"),
        F.coalesce(F.col("_next_new"), F.lit(False)).alias("next_new_trip"),
        (F.col("_n_emit") - F.when(F.col("_next_new"), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("n_ticks"),
        (carried("_cs_emit", 0) + F.col("_seg_emit") - F.col("_n_emit")).cast("bigint").alias("emits_before"),
    ]
    return out.select(*result)
