"""From raw queue packets to decoded packets and a quarantine of rejects.

The filters and the JSON decoding are narrow (per-row) transformations; the
only shuffle is the removal of redelivered copies, which shares rows by `seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.signals import decoded_signals, numeric_text, parse_marked, payload_status
from tripline.params import NUMERIC_SIGNALS, SIGNAL_KEYS, TRIP_EVENT_CODE
from tripline.sources.tables import PACKET_SCHEMA, epoch_ms

RAW_COLUMNS = [f.name for f in PACKET_SCHEMA.fields]

DECODED_COLUMNS = [
    "seq",
    "system_time",
    "vin",
    "obd_time",
    "series",
    "mileage",
    "oil",
    "power",
    "urea",
    "speed",
    "lng",
    "lat",
]


def resolve_as_of(packets: DataFrame, as_of_ms: int | None) -> int:
    """The run time in ms: the given one, or the largest arrival time of the table."""
    if as_of_ms is not None:
        return int(as_of_ms)
    value = packets.select(F.max(epoch_ms(F.col("system_time")))).first()[0]
    return int(value) if value is not None else 0


def arrived_by(as_of_ms: int) -> Column:
    """Arrival (whole ms) at or before the run time, as a timestamp predicate
    the parquet scan can push down."""
    return F.col("system_time") < F.timestamp_millis(F.lit(int(as_of_ms) + 1))


def event_code_filter(packets: DataFrame, code: str = TRIP_EVENT_CODE) -> DataFrame:
    """Rows whose event code equals `code` exactly (null codes are dropped)."""
    return packets.where(F.col("event_code") == F.lit(code))


def event_time_guard(packets: DataFrame, as_of_ms: int) -> DataFrame:
    """Rows whose device time is present and not later than the run time."""
    return packets.where(F.col("pkg_ts").isNotNull() & (F.col("pkg_ts") <= F.lit(int(as_of_ms))))


def packet_dedup(packets: DataFrame) -> DataFrame:
    """One row per `seq` with the number of redelivered copies.

    Copies of a `seq` are identical, so any row may stand for them; `first`
    is a partial aggregate, so each task combines its copies before the
    shuffle on `seq`.
    """
    others = [c for c in RAW_COLUMNS if c != "seq"]
    return packets.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*RAW_COLUMNS, "copies")


def distinct_seq(packets: DataFrame) -> DataFrame:
    """Drop redelivered copies (rows sharing a `seq` are identical)."""
    return packets.dropDuplicates(["seq"])


def with_payload(packets: DataFrame) -> DataFrame:
    """Add `status` and the seven decoded signals to raw packets (no shuffle).

    Three projections: the JSON parse, the number text of each numeric
    signal, then status and values. Each is referenced several times by the
    next, so the optimizer keeps them apart and evaluates each once per row.
    """
    cols = packets.columns
    tmp = packets.withColumn("_payload", parse_marked(F.col("data")))
    parsed, marked = F.get("_payload", F.lit(0)), F.get("_payload", F.lit(1))
    tmp = tmp.select(
        "*", *[numeric_text(parsed[SIGNAL_KEYS[n]]).alias(f"_num_{n}") for n in NUMERIC_SIGNALS]
    )
    texts = {n: F.col(f"_num_{n}") for n in NUMERIC_SIGNALS}
    tmp = tmp.withColumn("status", payload_status(F.col("data"), parsed, texts))
    return tmp.select(*cols, "status", *decoded_signals(parsed, marked, F.col("status"), texts))


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of `df` where `cond` is true, tested above the payload decoding.

    A plain `where` on a column derived from the payload is moved by the
    optimizer below the projections that compute it, with the JSON parse and
    the regular expressions copied into the filter once per reference. Each
    row is instead emitted as an array of zero or one rows through `inline`,
    which the optimizer does not move, so the payload is decoded once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*df.columns)))))


def json_signal_extract(packets: DataFrame) -> DataFrame:
    """Per distinct `seq`: payload status and the seven signals."""
    return with_payload(distinct_seq(packets.select("seq", "data"))).select(
        "seq", "status", "mileage", "oil", "power", "urea", "speed", "lng", "lat"
    )


def reject_reason() -> Column:
    return (
        F.when(F.col("vin").isNull(), "null_vin")
        .when(F.col("veh_series").isNull(), "null_series")
        .when(~F.col("status").isin("ok", "empty"), F.col("status"))
    )


def classified(packets: DataFrame, as_of_ms: int, code: str = TRIP_EVENT_CODE) -> DataFrame:
    """Packets that arrived by `as_of_ms` and pass the code and time filters,
    with payload status, signals and a reject reason (null when decodable).

    Copies of a `seq` are not removed here; callers that shuffle anyway drop
    them as part of that shuffle.
    """
    kept = event_time_guard(event_code_filter(packets.where(arrived_by(as_of_ms)), code), as_of_ms)
    return with_payload(kept).withColumn("reason", reject_reason())


def to_decoded(df: DataFrame) -> DataFrame:
    """Project classified, accepted rows onto the decoded-packet columns."""
    return df.select(
        "seq",
        "system_time",
        "vin",
        F.col("pkg_ts").alias("obd_time"),
        F.col("veh_series").alias("series"),
        "mileage",
        "oil",
        "power",
        "urea",
        "speed",
        "lng",
        "lat",
    )


def decoded_rows(packets: DataFrame, as_of_ms: int, code: str = TRIP_EVENT_CODE) -> DataFrame:
    """Decoded packets, copies of a `seq` not yet removed (narrow transformations only)."""
    # Only the decoded columns pass the split; the raw payload stays behind.
    c = classified(packets, as_of_ms, code).drop("data", "event_code", "shard_id", "status")
    return to_decoded(rows_where(c, F.col("reason").isNull()))


def packet_projection(packets: DataFrame, as_of_ms: int, code: str = TRIP_EVENT_CODE) -> DataFrame:
    """Decoded packets, one per distinct `seq`."""
    return distinct_seq(decoded_rows(packets, as_of_ms, code))


def packet_rejects(packets: DataFrame, as_of_ms: int, code: str = TRIP_EVENT_CODE) -> DataFrame:
    """Packets of the trip event that cannot be decoded, one per `seq`, with one reason."""
    rej = rows_where(classified(packets, as_of_ms, code), F.col("reason").isNotNull())
    return distinct_seq(rej.select(*RAW_COLUMNS, "reason"))
