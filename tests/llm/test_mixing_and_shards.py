"""Source mixes and shards: exact budgets, gapless slots, little movement."""

import random
from collections import Counter, defaultdict

import pytest

from ventaflow.llm import mixing, ring_sharding

SCHEMA = "doc_id long, text string, source string, size string, key string"


def documents(spark, n=400):
    draw = random.Random(5)
    rows = [(i, " ".join(["word"] * draw.choice([0, 1, 5, 60])), draw.choice(["a", "a", "a", "b", "c", "d", None]), "s", "k") for i in range(n)]
    rows += [(None, None, "a", "s", "k"), (7, " x\u00a0y\n z ", "e", "s", "k"), (8, "twice told", "b", "s", "k"), (8, "twice told", "b", "s", "k")]
    return spark.createDataFrame(rows, SCHEMA)


def targets(sizes, share=1.5, epochs=2.0):
    """Shares by weight, resharing what exceeds a limit until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: epochs * sizes[s] for s in free if part[s] > epochs * sizes[s]}
        if not over:
            return full | part
        full |= over
        left -= sum(over.values())


@pytest.mark.parametrize("range_rows", [3, 4096])
def test_taken_words_meet_the_targets(spark, range_rows, monkeypatch):
    monkeypatch.setattr(mixing.plan_mix, "__defaults__", (*mixing.plan_mix.__defaults__[:-1], range_rows))
    docs = documents(spark)
    got = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 2 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_the_mix_holds_the_words_it_takes(spark):
    docs = documents(spark)
    want = Counter()
    for r in mixing.mix_sources(docs).collect():
        want[r.source] += r.taken
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = Counter()
    for r in mixed.withColumn("n", mixing.word_count(mixed["text"])).collect():
        got[r.source] += r.n
    assert +got == +want


def test_empty_mix_and_shards(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(none).count() == mixing.mixed_documents(none).count() == 0
    assert ring_sharding.shard_documents(none, 3).count() == 0


@pytest.mark.parametrize("range_rows", [1, 4096])
def test_shards_are_even_and_slots_gapless(spark, range_rows):
    docs = documents(spark)
    slots = defaultdict(list)
    for r in ring_sharding.shard_documents(docs, 7, cells=64, range_rows=range_rows).collect():
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert len(slots) == 7 and sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_overflow_continues_clockwise():
    pieces = ring_sharding.walk_ring({0: 5, 2: 1}, [(1, 0), (3, 1), (5, 2)], [2, 2, 2])
    assert pieces == [(0, 0, 2, 0, 0), (2, 0, 1, 1, 0), (0, 2, 3, 1, 1), (0, 3, 5, 2, 0)]


def test_a_further_shard_moves_few_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    before, after = ({r.doc_id: r.shard for r in ring_sharding.shard_documents(docs, n, slack=0.25).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 4000 * 0.3  # a new assignment by remainder moves 8 of 9
