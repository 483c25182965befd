"""Configuration lookups: fleet register, tank caps, battery caps, and the
fleet as it stood at any time, rebuilt from the register's change log.

The register and the standards tables are small next to the packet table, but
they are not assumed to fit a broadcast: joins against them carry no hint, so
Spark broadcasts them only when its size estimate is under
`spark.sql.autoBroadcastJoinThreshold` and sort-merges them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.params import FIVE_MINUTES_MS
from tripline.sources.tables import epoch_ms

FLEET_COLUMNS = ["vin", "truck_id", "company_id", "team_id"]


def kept_trucks(trucks: DataFrame) -> DataFrame:
    """Active register rows that belong to a team (a null team counts as 0)."""
    return trucks.where(
        (F.col("deleted") == F.lit(False)) & (F.coalesce(F.col("team_id"), F.lit(0)) != 0)
    )


def fleet_dim(trucks: DataFrame) -> DataFrame:
    """One row per vin of the active fleet: truck id, company (null -> 0), team.

    When several register rows share a vin, the one with the largest id
    supplies all three ids (the source keeps whichever row it read last).
    """
    kept = kept_trucks(trucks)
    pick = F.max_by(
        F.struct(
            F.col("id").alias("truck_id"),
            F.coalesce(F.col("company_id"), F.lit(0)).cast("bigint").alias("company_id"),
            F.col("team_id").cast("bigint").alias("team_id"),
        ),
        F.col("id"),
    )
    return kept.groupBy("vin").agg(pick.alias("t")).select("vin", "t.*")


def series_caps_dim(standards: DataFrame) -> DataFrame:
    """Tank caps per vehicle series (exact text); null volumes become 0.0."""
    pick = F.max_by(
        F.struct(
            F.coalesce(F.col("fuel_tank_volume"), F.lit(0.0)).alias("max_oil"),
            F.coalesce(F.col("urea_tank_volume"), F.lit(0.0)).alias("max_urea"),
        ),
        F.col("id"),
    )
    return (
        standards.groupBy(F.col("vehicle_series").alias("series"))
        .agg(pick.alias("c"))
        .select("series", "c.*")
    )


def sap_battery_dim(standards: DataFrame) -> DataFrame:
    """Battery caps keyed by the first character of the SAP code (case sensitive)."""
    rows = standards.where(F.col("sap_code_flag").isNotNull() & (F.col("sap_code_flag") != ""))
    pick = F.max_by(
        F.struct(
            F.coalesce(F.col("battery_pkg_capacity"), F.lit(0.0)).alias("pkg_capacity"),
            F.coalesce(F.col("battery_cell_capacity"), F.lit(0.0)).alias("cell_capacity"),
        ),
        F.col("id"),
    )
    return (
        rows.groupBy(F.substring("sap_code_flag", 1, 1).alias("flag"))
        .agg(pick.alias("c"))
        .select("flag", "c.*")
    )


# ---- the register through time ---------------------------------------------

REGISTER_COLUMNS = ["id", "vin", "company_id", "team_id", "deleted"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log with replayed copies (same change_id) removed."""
    return changes.dropDuplicates(["change_id"])


def fleet_asof(changes: DataFrame, t) -> DataFrame:
    """The register as it stood at timestamp `t`: per truck id the latest change
    at or before `t` (ties: larger change_id); deleted ids are absent."""
    t_col = F.lit(t).cast("timestamp") if not hasattr(t, "_jc") else t
    latest = (
        distinct_changes(changes)
        .where(F.col("changed_at") <= t_col)
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct("op", "vin", "company_id", "team_id", "deleted"),
                F.struct("changed_at", "change_id"),
            ).alias("c")
        )
    )
    return latest.where(F.col("c.op") != "delete").select(
        "id", "c.vin", "c.company_id", "c.team_id", "c.deleted"
    )


def fleet_validity_intervals(changes: DataFrame) -> DataFrame:
    """Each non-delete change as a register version valid from its time until
    the next change of the same truck id (null while current)."""
    w = Window.partitionBy("id").orderBy("changed_at", "change_id")
    return (
        distinct_changes(changes)
        .withColumn("valid_to", F.lead("changed_at").over(w))
        .where(F.col("op") != "delete")
        .select(
            "change_id",
            "id",
            "vin",
            "company_id",
            "team_id",
            "deleted",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def history_of_polls(polls: DataFrame, times: DataFrame, key: str = "id") -> DataFrame:
    """The history of a table without a change log, from repeated full reads of it.

    `polls` has the rows that each read gave, with its time `polled_at`; `times` has the times of all reads,
    those that gave nothing included. One row per `key` and unbroken run of reads with the same values:
    `valid_from` is the run's first read, `valid_to` the first one after it, null if there is none yet.
    What changed and was undone between two reads leaves no trace."""
    values = [c for c in polls.columns if c not in (key, "polled_at")]
    order = Window.orderBy("polled_at")  # one row per read, however large the table
    numbered = times.select("polled_at").distinct().select(
        "polled_at", F.row_number().over(order).alias("_n"), F.lead("polled_at").over(order).alias("_next")
    )
    rows = polls.join(numbered, "polled_at").withColumn("_values", F.struct(*values))
    w = Window.partitionBy(key).orderBy("_n")
    goes_on = (F.lag("_n").over(w) == F.col("_n") - 1) & F.lag("_values").over(w).eqNullSafe(F.col("_values"))
    rows = rows.withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    rows = rows.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by(F.struct(F.col("_next").alias("valid_to"), *values), "_n").alias("_last")
    runs = rows.groupBy(key, "_run").agg(F.min("polled_at").alias("valid_from"), last)
    return runs.select(key, *[f"_last.{v}" for v in values], "valid_from", "_last.valid_to")


def fleet_vin_intervals(changes: DataFrame) -> DataFrame:
    """The fleet lookup (`fleet_dim`) through time, one row per vin and interval.

    Columns: vin, from_ms, to_ms (null = open), truck_id, company_id, team_id.
    Within an interval the set of active register rows of the vin does not
    change; the row with the largest truck id supplies the ids. Intervals in
    which the vin has no active row with a team are absent.

    Work grows with the change log only; the join below pairs each version
    with the boundaries of its own vin, which are few.
    """
    versions = fleet_validity_intervals(changes).select(
        "id",
        "vin",
        "company_id",
        "team_id",
        "deleted",
        epoch_ms(F.col("valid_from")).alias("vf"),
        epoch_ms(F.col("valid_to")).alias("vt"),
    )
    kept = kept_trucks(versions)
    bounds = (
        kept.select("vin", F.col("vf").alias("b"))
        .union(kept.where(F.col("vt").isNotNull()).select("vin", F.col("vt").alias("b")))
        .distinct()
    )
    wb = Window.partitionBy("vin").orderBy("b")
    bounds = bounds.withColumn("nb", F.lead("b").over(wb))
    active = bounds.alias("b").join(
        kept.alias("k"),
        (F.col("b.vin") == F.col("k.vin"))
        & (F.col("k.vf") <= F.col("b.b"))
        & (F.col("k.vt").isNull() | (F.col("k.vt") > F.col("b.b"))),
    )
    pick = F.max_by(
        F.struct(
            F.col("k.id").alias("truck_id"),
            F.coalesce(F.col("k.company_id"), F.lit(0)).alias("company_id"),
            F.col("k.team_id").alias("team_id"),
        ),
        F.col("k.id"),
    )
    return (
        active.groupBy(F.col("b.vin").alias("vin"), F.col("b.b").alias("from_ms"), F.col("b.nb").alias("to_ms"))
        .agg(pick.alias("t"))
        .select("vin", "from_ms", "to_ms", "t.*")
    )


def first_snapshot_ms(changes: DataFrame) -> int | None:
    """Time of the first configuration snapshot: the earliest change in the log."""
    v = changes.select(F.min(epoch_ms(F.col("changed_at")))).first()[0]
    return None if v is None else int(v)


def snapshot_of(arrival_ms, t0: int, period_ms: int = FIVE_MINUTES_MS):
    """Time of the latest snapshot taken at or before `arrival_ms` (null before the first)."""
    k = F.floor((arrival_ms - F.lit(t0)) / F.lit(period_ms))
    return F.when(arrival_ms >= F.lit(t0), F.lit(t0) + k * F.lit(period_ms)).cast("bigint")


def lookup_fleet_at(df: DataFrame, intervals: DataFrame, at_col: str, prefix: str = "") -> DataFrame:
    """Left-join the fleet ids valid at `df[at_col]` (ms) for `df.vin`.

    An equi-join on vin with the interval test as a join condition; a vin has
    few intervals, so the candidate pairs per row are few.
    """
    iv = intervals.select(
        F.col("vin").alias("_iv_vin"),
        F.col("from_ms").alias("_iv_from"),
        F.col("to_ms").alias("_iv_to"),
        F.col("truck_id").alias(prefix + "truck_id"),
        F.col("company_id").alias(prefix + "company_id"),
        F.col("team_id").alias(prefix + "team_id"),
    )
    cond = (
        (F.col("vin") == F.col("_iv_vin"))
        & (F.col("_iv_from") <= F.col(at_col))
        & (F.col("_iv_to").isNull() | (F.col("_iv_to") > F.col(at_col)))
    )
    return df.join(iv, cond, "left").drop("_iv_vin", "_iv_from", "_iv_to")
