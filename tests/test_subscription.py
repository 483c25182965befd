"""A subscription whose position is set back while it runs. All packets are made up; the expected saves come from a literal model."""

import pytest

from test_rules import T0, packet
from tripline.sources.tables import PACKET_SCHEMA, QUEUE_OFFSET_SCHEMA
from tripline.streaming import jobs, subscription

EVERY = 4


def by_hand(rows, after, reset_after, reset_to):
    """One packet after the other, shard by shard."""
    saves = {}
    for shard in sorted({r[1] for r in rows}):
        known = {r[0]: r for r in rows if r[1] == shard}
        seqs = sorted(known)
        first = [s for s in seqs if s > after.get(shard, -1) and s <= reset_after]
        reads = first + ([s for s in seqs if s > reset_to] or seqs)
        done = set()
        for n, seq in enumerate(reads):
            new = seq not in done and known[seq][3] == "DRIVETIMER"
            done.add(seq)
            _, count = saves.get((shard, n // EVERY + 1), (None, 0))
            saves[shard, n // EVERY + 1] = (seq, count + new)
    return saves


@pytest.mark.parametrize("cuts, reset_after, reset_to", [([], 30, -1), ([11], 17, 9)])
def test_saves_equal_the_model(spark, tmp_path, cuts, reset_after, reset_to):
    """Two shards with copies and other packets between; read in one micro-batch a pass, and in several with a stop between."""
    one = lambda n: packet(n, T0 + 1000 * n, code="OTHER" if n % 5 == 0 else "DRIVETIMER")
    rows = [(n, n % 2, *one(n)[2:]) for n in [*range(12), 11, *range(12, 30)]]
    offsets = spark.createDataFrame([(1, "s", 0, 6, None), (2, "other", 1, 9, None)], QUEUE_OFFSET_SCHEMA)
    packets, source, out = spark.createDataFrame(rows, PACKET_SCHEMA), str(tmp_path / "source"), str(tmp_path / "out")
    starts = [jobs.start_positions(packets, offsets, "s"), subscription.reset_positions(packets, reset_to)]

    def read(number, upto=None):
        subscription.run_pass(spark, source, starts[number], number, out, str(tmp_path / "ckpt"), T0 + 10**9, upto, EVERY, 1)

    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[low:high], PACKET_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        read(0, reset_after)
    read(1)
    found = {(r["shard_id"], r["save_no"]): (r["committed_seq"], r["delivered"]) for r in subscription.saved_positions(spark, out).collect()}
    assert found == by_hand(rows, {0: 6}, reset_after, reset_to)
    newest = jobs.newest_version(spark, out, subscription.MARKER)
    seqs = [r["seq"] for v in range(1, newest + 1) for r in spark.read.parquet(f"{jobs.version_folder(out, v)}/packets").collect()]
    assert len(seqs) == len(set(seqs)) == sum(count for _, count in found.values())
