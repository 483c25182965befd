"""What the stream reads: folders and single files, packets out of arrival order, restarts. All packets are made up."""

from test_rules import T0, packet
from tripline.plans.reports import consumer_lag_of
from tripline.sources.tables import PACKET_SCHEMA, QUEUE_OFFSET_SCHEMA
from tripline.streaming import jobs


def put(spark, rows, folder):
    spark.createDataFrame(rows, PACKET_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def decoded(spark, out):
    return sorted(r["seq"] for r in spark.read.parquet(f"{out}/decoded").collect())


def test_equal_and_disordered_arrivals_survive_a_restart(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    first = [packet(1, T0), packet(2, T0 + 5000)]
    # Same arrival as the newest before the stop, slightly earlier, a copy, and new ones.
    second = [packet(3, T0 + 5000), packet(4, T0 + 4000), packet(2, T0 + 5000), packet(5, T0 + 9000), packet(5, T0 + 9000)]
    for rows in (first, second):
        put(spark, rows, source)
        jobs.run_packet_decode(spark, source, f"{work}/out", f"{work}/ckpt", as_of_ms=T0 + 10**9)
    assert decoded(spark, f"{work}/out") == [1, 2, 3, 4, 5]


def test_folder_and_single_file_give_the_same_stream(spark, tmp_path):
    rows = [packet(n, T0 + n) for n in range(6)]
    put(spark, rows[:3], str(tmp_path / "table.parquet"))
    put(spark, rows[3:], str(tmp_path / "table.parquet"))
    jobs.run_packet_decode(spark, str(tmp_path / "table.parquet"), str(tmp_path / "a"), str(tmp_path / "ca"), T0 + 10**9)
    put(spark, rows, str(tmp_path / "one"))
    file = next((tmp_path / "one").glob("part-*.parquet"))
    jobs.run_packet_decode(spark, str(file), str(tmp_path / "b"), str(tmp_path / "cb"), T0 + 10**9)
    assert decoded(spark, tmp_path / "a") == decoded(spark, tmp_path / "b") == list(range(6))


def test_start_positions(spark):
    """Shard 0 was read up to seq 2, shard 1 never, shard 2 up to seq 1 and has nothing new since the start time."""
    rows = [(n, shard, *packet(n, T0 + 1000 * n)[2:]) for shard, last in ((0, 4), (1, 4), (2, 2)) for n in range(1, last + 1)]
    packets = spark.createDataFrame(rows, PACKET_SCHEMA)
    offsets = spark.createDataFrame(
        [(1, "s", 0, 1, None), (2, "s", 0, 2, None), (3, "s", 1, -1, None), (4, "s", 2, 1, None), (5, "other", 1, 3, None)],
        QUEUE_OFFSET_SCHEMA,
    )

    def read(start_ms):
        found = jobs.from_start(packets, jobs.start_positions(packets, offsets, "s", start_ms))
        return sorted((r["shard_id"], r["seq"]) for r in found.collect())

    whole = [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert read(None) == [(0, 3), (0, 4), *whole, (2, 2)]
    assert read(T0 + 4000) == [(0, 4), *whole, (2, 1), (2, 2)]


def test_lag_counts_copies_once_in_any_batches(spark, tmp_path):
    """A copy in a later micro-batch is another pending row, but not another pending seq."""
    offsets = spark.createDataFrame([(1, "s", 0, 1, None), (2, "s", 7, -1, None)], QUEUE_OFFSET_SCHEMA)
    source, rows = str(tmp_path / "source"), [packet(n, T0 + n) for n in (1, 2, 3, 3, 3, 4)]
    for part in (rows[:4], rows[4:]):
        put(spark, part, source)
        found = jobs.run_consumer_lag(spark, source, offsets, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    want = consumer_lag_of(spark.createDataFrame(rows, PACKET_SCHEMA), offsets)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert [(r["pending_rows"], r["pending_seqs"]) for r in found.orderBy("offset_id").collect()] == [(5, 3), (0, 0)]
