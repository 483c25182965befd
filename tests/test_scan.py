"""The chunked trip scan against the sequential model, whatever the slice width."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import model
from tripline.params import TripParams
from tripline.plans.pipeline import run_from_folder


@pytest.fixture(scope="module")
def replay(odd_base):
    return model.replay(odd_base)


@pytest.mark.parametrize("chunk_ms", [60_000, 3_600_000, 30 * 86_400_000])
def test_scan_equals_sequential_model(spark, odd_base, replay, chunk_ms):
    marked, states, emissions, as_of = replay
    run = run_from_folder(spark, odd_base, TripParams(chunk_ms=chunk_ms, consumption=True))
    got = run.scan.toPandas()
    assert len(got) == len(states)
    m = got.merge(states, on="seq", suffixes=("", "_m"))
    assert len(m) == len(states)
    pairs = [("trip_start", "trip_start_m"), ("pos", "pos_m"), ("run_mileage", "mileage_m"),
             ("run_max_speed", "max_speed"), ("run_delay", "delay"), ("run_oil", "oil"),
             ("run_urea", "urea"), ("run_power", "power")]
    for a, b in pairs:
        bad = (m[a] - m[b]).abs() > 1e-6
        assert not bad.any(), (a, m[bad][["seq", a, b]].head())
    assert int(got["n_ticks"].sum() + got["next_new_trip"].sum()) == len(emissions)


def test_late_flags_equal_model(spark, odd_base, replay):
    marked, _, _, _ = replay
    run = run_from_folder(spark, odd_base, TripParams(chunk_ms=60_000))
    got = run.marked.select("seq", "late").toPandas()
    m = got.merge(marked[["seq", "late"]], on="seq", suffixes=("", "_m"))
    assert len(m) == len(marked) == len(got)
    assert (m["late"] == m["late_m"]).all()


def test_one_shuffle_of_the_packet_rows(spark, small_base):
    """The packet rows are parsed and exchanged once, on (vin, chunk); no Python runs in the plan; nothing stays in memory."""
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    run = run_from_folder(spark, small_base, TripParams())
    assert run.scan.count() > 0
    df = run.scan.select("*")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\), (\w+), \[plan_id=(\d+)", plan)
    assert len({number for keys, _, number in shuffles if re.match(r"vin#\d+, chunk#", keys)}) == 1
    assert plan.count("from_json(") == 1
    assert not any("seq#" in keys for keys, _, _ in shuffles)  # copies are dropped in the slices, not by a shuffle of their own
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_heavily_redelivered_packet_counts_once(spark):
    """A packet redelivered hundreds of times gives the same scan as one delivery."""
    import datetime as dt
    import json

    from tripline.params import TRIP_EVENT_CODE
    from tripline.plans.pipeline import build_run
    from tripline.sources.tables import PACKET_SCHEMA, TRUCK_SCHEMA

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    ms0 = int(t0.timestamp() * 1000)

    def pkt(seq, vin, arrival_s, device_s, km, speed):
        data = json.dumps({"V015": km, "V019": speed, "GPS002": "121.5", "GPS003": "31.2"})
        return (seq, 0, t0 + dt.timedelta(seconds=arrival_s), TRIP_EVENT_CODE, ms0 + device_s * 1000, "S1", vin, data)

    # Made-up packets for the test: two vehicles, one late packet, a null vin,
    # an undecodable payload and a silence that starts a second trip.
    base = [
        pkt(1, "A", 0, 0, 100.0, 10.0),
        pkt(2, "A", 60, 60, 100.5, 20.0),
        pkt(3, "A", 120, 120, 101.0, 0.0),
        pkt(4, "A", 180, 30, 101.2, 0.0),
        pkt(5, "A", 240, 240, 101.5, 0.0),
        pkt(6, "A", 3000, 3000, 102.0, 30.0),
        pkt(7, None, 3000, 3000, 5.0, 5.0),
        (8, 0, t0 + dt.timedelta(seconds=3100), TRIP_EVENT_CODE, ms0 + 3100_000, "S1", "B", "{not json"),
        pkt(9, "B", 3200, 3200, 50.0, 40.0),
        pkt(10, "B", 3260, 3260, 50.4, 45.0),
    ]
    copies = base + [base[2]] * 400 + [base[8]] * 3
    trucks = spark.createDataFrame([(1, "A", 7, 1, False), (2, "B", 7, 2, False)], TRUCK_SCHEMA)
    params = TripParams(chunk_ms=120_000)
    cols = ["seq", "trip_start", "run_mileage", "run_max_speed", "run_delay"]

    def scan_of(rows):
        run = build_run(spark.createDataFrame(rows, PACKET_SCHEMA), trucks, params)
        scanned = sorted(tuple(r) for r in run.scan.select(*cols).collect())
        return scanned, sorted(tuple(r) for r in run.marked.select("seq", "late").collect())

    once, once_marked = scan_of(base)
    many, many_marked = scan_of(copies)
    assert many == once and len(once) == 7
    assert many_marked == once_marked
    assert [s for s, late in once_marked if late] == [4]


def test_emission_log_equals_model(spark, odd_base, replay):
    """Idle ticks and gap closes: the same emissions as the sequential replay."""
    from tripline.operators import trips

    _, _, emissions, _ = replay
    run = run_from_folder(spark, odd_base, TripParams(chunk_ms=60_000))
    log = trips.trip_emission_log(run.scan, run.fleet, run.params)
    got = sorted(
        (r.vin, int(r.start_obd_timestamp), r.kind, int(r.emitted_ms), int(r.seq), int(r.stop_obd_timestamp))
        for r in log.collect()
    )
    want = sorted(
        (e["vin"], int(e["trip_start"]), e["kind"], int(e["emitted_ms"]), int(e["eseq"]), int(e["stop"]))
        for e in emissions.to_dict("records")
    )
    assert got == want
    ranks = sorted((r.vin, int(r.start_obd_timestamp), int(r.emit_rank)) for r in log.collect())
    assert len(set(ranks)) == len(ranks)


def test_more_packets_are_dealt_to_more_tasks(spark, monkeypatch):
    """A task's share of the packets stays the same when there are more of them than the session's partitions are meant for."""
    from tripline.operators import scan
    from tripline.plans.pipeline import build_run
    from tripline.sources.tables import PACKET_SCHEMA, TRUCK_SCHEMA

    at = lambda n: dt.datetime.fromtimestamp(1_767_225_600 + n * 3600, tz=dt.timezone.utc)
    rows = [(n, 0, at(n), "DRIVETIMER", 1_767_225_600_000 + n * 3_600_000, "S1", "VIN-A", '{"V019":10}') for n in range(200)]
    packets, trucks = spark.createDataFrame(rows, PACKET_SCHEMA), spark.createDataFrame([(1, "VIN-A", 1, 1, False)], TRUCK_SCHEMA)
    monkeypatch.setattr(scan, "PACKETS_PER_TASK", 10)
    run = build_run(packets, trucks, TripParams())
    tasks = scan.with_chunks(run.decoded, run.params).select("seq", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 200 and len({r["task"] for r in tasks}) > 8 and max(r["task"] for r in tasks) < 20
    assert run.scan.count() == 200


def test_tasks_are_not_merged_beyond_their_share(spark, monkeypatch):
    """A session with many shuffle partitions, which Spark merges while they are small in bytes, keeps a task's share of the packets."""
    from tripline.operators import scan

    monkeypatch.setattr(scan, "PACKETS_PER_TASK", 100)
    packets = spark.range(4000).select(F.col("id").alias("seq"), F.lit("VIN-A").alias("vin"), F.timestamp_seconds(F.col("id") * 3600).alias("system_time"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        dealt = scan.with_chunks(packets, TripParams(packets=4000)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r["count"] for r in dealt) == 4000 and max(r["count"] for r in dealt) < 200
