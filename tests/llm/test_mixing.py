"""The mix of sources: targets against a plain resharing loop, whole blocks, order, odd rows. All texts are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripline.llm import mixing
from tripline.llm.queries import mixed_sources

SCHEMA = "doc_id bigint, text string, source string, size string, target string, start string, slot string"
WEIGHT = "(number - 1) % 3 + 1"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x") for i, t, s in rows], SCHEMA)


def made(seed=1):
    r = random.Random(seed)
    sizes = {"a": 40, "b": 900, "c": 3, "d": 0, None: 60, "Z": 300, "é": 30}
    rows = [(n, " ".join(["w"] * r.randint(0, 40)) if k else None, s) for s, k in sizes.items() for n in r.sample(range(10**6), max(k, 2))]
    return rows + rows[:5] + [(7, "long " * 30_000, "b"), (None, "no id", "a")]


def wanted_targets(rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    full, rest = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        unit = rest / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if weight[s] * unit > 3 * sizes[s]]
        if not over:
            return sizes, full | {s: weight[s] * unit for s in free}
        for s in over:
            full[s] = 3 * sizes[s]
            rest -= full[s]


def test_targets_and_words_taken(spark):
    rows = made()
    sizes, targets = wanted_targets(rows)
    assert any(targets[s] == 3 * sizes[s] > 0 for s in targets)
    mix = mixing.mix_sources(frame(spark, rows), WEIGHT, block_words=16).cache()
    by_source = defaultdict(int)
    for r in mix.collect():
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
        by_source[r["source"]] += r["words"]
    assert all(abs(by_source[s] - targets[s]) <= 0.5 for s in targets)
    found = mixing.words_taken(mix).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((i or -1, len((t or "").split())) for i, t, _ in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)


def test_every_stretch_of_the_mix_is_in_proportion(spark):
    """Blocks are full, follow the shuffled source, and any 64 slots in a row hold each source about as often as it should."""
    rows = [(n, "w " * 8, "abc"[n % 3]) for n in range(3000)]
    mix = mixing.mix_sources(frame(spark, rows), WEIGHT, block_words=16).where("slot is not null")
    slots = mix.groupBy("slot").agg(F.sum("words").alias("words"), F.countDistinct("source").alias("n"), F.first("source").alias("source"))
    slots = slots.orderBy("slot").collect()
    assert all(r["n"] == 1 for r in slots) and sum(r["words"] != 16 for r in slots) <= 3
    for at in range(0, len(slots) - 64, 64):
        part = [r["source"] for r in slots[at : at + 64]]
        assert abs(part.count("a") - 64 / 6) < 4 and abs(part.count("c") - 64 / 2) < 4


def test_no_rows_and_no_words(spark):
    assert mixing.mix_sources(frame(spark, []), WEIGHT).count() == 0
    found = mixing.words_taken(mixing.mix_sources(frame(spark, [(1, None, None), (2, " ", "a")]), WEIGHT)).collect()
    assert [(r["size"], r["taken"], r["target"]) for r in found] == [(0, 0, 0.0)] * 2


def test_unweighted_source_gets_nothing(spark):
    rows = [(n, "w " * 10, "ab"[n % 2]) for n in range(40)]
    found = mixing.words_taken(mixing.mix_sources(frame(spark, rows), "if(source = 'a', 1, null)")).collect()
    assert sum(r["taken"] for r in found) == 400 and all(r["taken"] == (20 if r["doc_id"] % 2 == 0 else 0) for r in found)


def test_folder_of_tables_gives_the_same_mix_again(spark, small_base):
    first, second = [sorted(map(tuple, mixed_sources(spark, small_base).collect())) for _ in range(2)]
    assert first == second and sum(r[4] for r in first) == pytest.approx(sum(r[1] for r in first), abs=10)
