"""Hand-written packets, one small case per trip rule and decoding rule.

All packets and vehicles here are made up for the test.
"""

import datetime as dt

import pytest

import model
from tripline.operators import decode, trips
from tripline.params import TripParams
from tripline.plans.pipeline import build_run
from tripline.sources.tables import PACKET_SCHEMA, TRUCK_SCHEMA

T0 = 1_772_323_200_000  # 2026-03-01 00:00 UTC in ms
GAP = 900_000


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def packet(seq, obd, arrival=None, data='{"V019":10}', vin="VIN-A", series="S1", code="DRIVETIMER"):
    arrival = obd if arrival is None else arrival
    return (seq, 0, _ts(arrival), code, obd, series, vin, data)


@pytest.fixture(scope="module")
def trucks(spark):
    rows = [(1, "VIN-A", 10, 1, False), (2, "VIN-B", None, 2, False), (3, "VIN-C", 1, 0, False),
            (4, "VIN-D", 1, 1, True)]
    return spark.createDataFrame(rows, TRUCK_SCHEMA)


def run(spark, trucks, rows, **kw):
    """Arrival times must not decrease along seq, as on the queue."""
    packets = spark.createDataFrame(rows, PACKET_SCHEMA)
    as_of = max(r[4] for r in rows) + 10 * GAP
    return build_run(packets, trucks, TripParams(as_of_ms=as_of, chunk_ms=kw.pop("chunk_ms", 60_000), **kw))


def test_trip_rules(spark, trucks):
    rows = [
        packet(1, T0, data='{"V019":0,"V015":100}'),
        packet(2, T0 + GAP, data='{"V019":0,"V015":110}'),  # exactly the gap: same trip
        packet(3, T0 + GAP - 5, arrival=T0 + GAP, data='{"V019":50}'),  # older than the newest: late
        packet(4, T0 + GAP, data='{"V015":150}'),  # equal time: not late; jump of 40 ignored
        packet(5, T0 + GAP + 1, data='{"V019":0,"V015":160}'),  # idle bridged over the null speed
        packet(6, T0 + 2 * GAP + 2, data='{"V019":-5}'),  # more than the gap: new trip
        packet(6, T0 + 2 * GAP + 2, data='{"V019":-5}'),  # redelivered copy
    ]
    r = run(spark, trucks, rows)
    late = {x.seq: x.late for x in r.marked.collect()}
    assert late == {1: False, 2: False, 3: True, 4: False, 5: False, 6: False}
    got = {x.start_obd_timestamp: x for x in trips.trip_summary(r.scan).collect()}
    assert sorted(got) == [T0, T0 + 2 * GAP + 2]
    a = got[T0]
    assert a.mileage == pytest.approx(20.0)
    assert a.delay_time == GAP + (GAP + 1 - GAP)  # 900000 + 1
    assert a.max_speed == 0.0
    assert a.end_obd_timestamp == T0 + GAP + 1
    assert got[T0 + 2 * GAP + 2].max_speed == 0.0
    closed = trips.trip_closed(r.scan).collect()
    assert [(c.start_obd_timestamp, c.stop_obd_timestamp) for c in closed] == [(T0, T0 + 2 * GAP + 2)]


def test_fleet_rules(spark, trucks):
    rows = [packet(1, T0, vin="VIN-A"), packet(2, T0, vin="VIN-B"), packet(3, T0, vin="VIN-C"),
            packet(4, T0, vin="VIN-D"), packet(5, T0, vin="vin-a"), packet(6, T0, vin="VIN-A ")]
    r = run(spark, trucks, rows)
    assert sorted(x.vin for x in r.marked.collect()) == ["VIN-A", "VIN-B"]
    fl = {x.vin: x for x in r.fleet.collect()}
    assert fl["VIN-B"].company_id == 0


def test_idle_ticks_and_fold(spark, trucks):
    rows = [
        packet(1, T0, arrival=T0),
        packet(2, T0 + 60_000, arrival=T0 + 60_000 + GAP),  # delivered a tick later: tick before it
        packet(3, T0 + 120_000, arrival=T0 + 120_000 + GAP + 60_000),
    ]
    r = run(spark, trucks, rows)
    ticks = trips.trip_idle_ticks(r.scan, r.params).orderBy("tick_ms").collect()
    assert ticks[0].seq == 1 and ticks[0].tick_ms == T0 + GAP
    folded = trips.fold_emissions(r.scan, r.params).collect()
    assert len(folded) == 1
    f = folded[0]
    assert f.end_obd_timestamp == T0  # measures frozen at the first emission
    latest = trips.fold_emissions(r.scan, r.params, "latest").collect()[0]
    assert latest.end_obd_timestamp == T0 + 120_000
    assert latest.stop_obd_timestamp == f.stop_obd_timestamp


# Payloads made up for the test, including deliberately broken ones.
PAYLOADS = [
    None, "", "{}", "{ }", '{"V015":1.5,"GPS002":116.30,"GPS003":"23.1"}', '{"V015":" 12.5"}',
    '{"V015":"NaN"}', '{"V015":NaN}', '{"V015":true}', '{"V015":"abc"}', '{"V015":{"a":1}}',
    '{"V019":1,"V019":2}', '{"V019":1,"V019":true}', "[1,2]", "5", '{"V015":1', '{"V015":1} x',
    '{"GPS002":113,"GPS003":"0.000000"}', '{"V015":null,"V019":"-3e2"}', '{"T055":"+4.","E010":".5"}',
]


def test_payload_decoding_matches_model(spark):
    rows = [(i, p) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "seq bigint, data string")
    got = {r.seq: r for r in decode.json_signal_extract(df).collect()}
    for i, p in enumerate(PAYLOADS):
        status, sig = model.decode_payload(p)
        g = got[i]
        assert g.status == status, (p, g.status, status)
        for k, v in sig.items():
            assert getattr(g, k) == v, (p, k, getattr(g, k), v)


def test_payload_is_one_json_object(spark):
    from pyspark.sql import functions as F

    from tripline.functions.signals import parse_payload

    one = ['{"V015":1}', ' {"V015":2, "V015":1}\n', '\t{"V015":1,"X":[{"V015":5}]}', "{}"]
    other = ['{"V015":1} {"V015":2}', '{"V015":1}}', "{'V015':1}", '{"V015":1},{}', '{"V015":1}],[{},{}', '[{"V015":1}]',
             '{"V015":1', '{"V015":NaN}', "1", "x", " "]
    table = spark.createDataFrame([(p,) for p in one + other], "data string")
    got = {r["data"]: r["p"] for r in table.select("data", parse_payload(F.col("data")).alias("p")).collect()}
    assert [got[p] and got[p]["V015"] for p in one] == ["1", "1", "1", None]
    assert [p for p in other if got[p] is not None] == []


def test_lag_and_coverage(spark):
    from tripline.plans.reports import consumer_lag_of
    from tripline.sources.tables import QUEUE_OFFSET_SCHEMA

    packets = spark.createDataFrame([packet(1, T0), packet(2, T0 + 500), packet(2, T0 + 500), packet(3, T0 + 900)], PACKET_SCHEMA)
    offsets = [(1, "a", 0, 1, None), (2, "b", 0, -1, None), (3, "a", 9, 5, None), (4, "c", 0, 3, None)]
    got = {r[0]: (r["pending_rows"], r["pending_seqs"], r["lag_ms"]) for r in
           consumer_lag_of(packets, spark.createDataFrame(offsets, QUEUE_OFFSET_SCHEMA)).collect()}
    assert got == {1: (3, 2, 400), 2: (4, 3, 900), 3: (0, 0, None), 4: (0, 0, None)}
