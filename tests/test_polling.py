"""Tables that are read again and again: rounds, the history they tell, and timers. Trucks and trips are made up."""

from collections import defaultdict

from pyspark.sql import functions as F

from test_rules import T0, _ts
from tripline.operators import decode, fleet
from tripline.plans import batch


def test_a_row_written_between_rounds_appears_from_the_next_one_on(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(1).write.parquet(table)
    reads = []

    def read():
        if reads:
            spark.range(10, 11).write.mode("append").parquet(table)
        reads.append(1)
        return spark.read.parquet(table)

    found = batch.poll(read, str(tmp_path / "out"), 3).collect()
    by_round = defaultdict(list)
    for r in found:
        by_round[r["round"]].append(r["id"])
    assert {n: sorted(ids) for n, ids in by_round.items()} == {1: [0], 2: [0, 10], 3: [0, 10, 10]}


def test_history_gives_every_poll_again(spark):
    reads = {  # what each read gave: id -> team
        0: {1: 5, 2: None, 3: 7}, 1: {1: 5, 2: None}, 2: {1: 6, 2: None, 3: 7}, 3: {}, 4: {1: 6, 2: 1}, 5: {1: 5, 2: 1},
    }
    at = lambda n: _ts(T0 + 300_000 * n)
    rows = [(at(n), i, team) for n, found in reads.items() for i, team in found.items()]
    times = spark.createDataFrame([(at(n),) for n in reads], "polled_at timestamp")
    found = fleet.history_of_polls(spark.createDataFrame(rows, "polled_at timestamp, id bigint, team_id bigint"), times)
    history = found.select("id", "team_id", F.unix_millis("valid_from"), F.unix_millis("valid_to")).collect()
    for n, want in reads.items():
        now = T0 + 300_000 * n
        held = [(i, team) for i, team, since, until in history if since <= now and (until is None or until > now)]
        assert sorted(held) == sorted(want.items())
    assert sorted(r[0] for r in history) == [1, 1, 1, 1, 2, 2, 3, 3]


def test_a_coordinate_is_text_or_a_number(spark):
    """Deliberately odd payloads: the last value of a key counts, and only its own type."""
    payloads = {
        '{"X":{"GPS002":"a"},"GPS002":true}': None, '{"GPS002":"a","GPS002":true}': None, '{"GPS002":"true"}': "true",
        '{"GPS002":{"a":[1]}}': None, '{"GPS002":"{x"}': "{x", '{"GPS002":[]}': None, '{"GPS002":"[1]"}': "[1]", '{"GPS002":116.30}': "116.3",
        '{"GPS002":true,"GPS002":"true"}': "true", r'{"\u0047PS002" : "false"}': "false", '{"GPS002":"[1]"}{"GPS002":"[1]"}': None,
    }
    rows = spark.createDataFrame(list(enumerate(payloads)), "seq bigint, data string")
    got = {r["seq"]: r["lng"] for r in decode.json_signal_extract(rows).collect()}
    assert [got[n] for n in range(len(payloads))] == list(payloads.values())
