"""Exact and near duplicates against plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ventaflow.llm import exact_dedup, jaccard_join
from ventaflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, name string, key int, row string"  # the last three clash with inner names


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "n", 1, "r") for i, t in texts], SCHEMA)


def plain(text):
    return "".join(c for c in text or "" if c not in " \n\t\r\x0b\x0c")


TEXTS = [
    (1, "abcdefghij"), (2, "abcde fghij"), (3, " abcdefghij"), (4, "abcdefghi"), (5, None), (6, ""), (7, " \n"),
    (8, "ab" * 50), (9, "ab" * 50 + "a"), (10, "ab" * 49 + "ba"), (None, "ab" * 50), (11, "é\u00a0x"), (12, "éx"),
    (13, "twice"), (13, "twice"), (13, "other"), (None, None),
]


@pytest.mark.parametrize("block_chars", [3, 4, 1000])
def test_groups_are_the_equal_texts(spark, block_chars):
    got = exact_dedup.exact_duplicates(frame(spark, TEXTS), block_chars=block_chars).collect()
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(plain(t), []).append((-len(t or ""), i is None, i or 0, i))
    want = sorted((str(i), str(min(v)[3]), len(v)) for v in groups.values() for *_, i in v)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_a_key_that_stands_for_two_blocks_is_replaced(spark):
    def weak_at_first(block, attempt):
        return exact_dedup.block_key(F.lit("same") if attempt == 0 else block, attempt)

    named = exact_dedup.name_texts(frame(spark, TEXTS), block_chars=4, key=weak_at_first)
    assert named.select("level", "name").distinct().count() == len({plain(t) for _, t in TEXTS})


def test_one_row_of_each_text_stays_whole(spark):
    kept = exact_dedup.drop_exact_duplicates(frame(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "lang", "name", "key", "row"]
    assert sorted(plain(r.text) for r in kept.collect()) == sorted({plain(t) for _, t in TEXTS})


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert jaccard_join.drop_similar_documents(none).count() == 0


def near_copies():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([3, 40, 150]))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, "one", "ONE", " one ", texts[5].upper(), texts[5]]
    return list(enumerate(texts))


def test_similar_documents_are_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 2)  # so that clusters span several blocks
    docs = near_copies()
    sets = {}
    for i, t in docs:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        classes[i] = min(seen)
    got = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.similar_documents(frame(spark, docs)).collect()}
    assert got == {i: (classes[i], len(links[i])) for i in sets}
    assert any(len(v) > 3 for v in links.values())

    kept = {r.doc_id for r in jaccard_join.drop_similar_documents(frame(spark, docs)).collect()}
    assert kept == set(classes.values())


def signatures_around_a_passage(pairs):
    """Signatures of pairs at a similarity of 0.8 when a passage that all sets share is 0.7 of each pair's tokens."""
    draw = np.random.default_rng(5)
    shape = (pairs, jaccard_join.SIGNATURE)
    kind, own = draw.random(shape), draw.integers(1, 2**31, (3, *shape))
    a = np.where(kind < 0.7, 0, own[0])
    b = np.where(kind < 0.8, a, own[1])
    other = np.where(draw.random(shape) < 0.7 / 0.9, 0, own[2])  # what the set without the smallest token has instead
    return np.where(kind > 0.9, other, a), np.where((kind > 0.8) & (kind <= 0.9), other, b)


def test_pairs_in_large_buckets_meet_as_often_as_promised(spark):
    a, b = signatures_around_a_passage(1000)
    rows = [(2 * i + k, s.tolist(), 2 * i + k) for i, pair in enumerate(zip(a, b, strict=True)) for k, s in enumerate(pair)]
    found = jaccard_join.buckets(spark.createDataFrame(rows, "node long, signature array<int>, cluster long"), 0.8, 0.999, limit=16)
    pair = F.expr("node div 2").alias("pair")
    met = found.groupBy("run", "path", "i", "j", pair).count().where("count = 2").select("pair").distinct().count()
    assert met >= 997


def test_sets_of_large_buckets_are_looked_up_once(spark):
    a, b = signatures_around_a_passage(200)
    rows = [(2 * i + k, s.tolist(), 2 * i + k) for i, pair in enumerate(zip(a, b, strict=True)) for k, s in enumerate(pair)]
    found = jaccard_join.buckets(spark.createDataFrame(rows, "node long, signature array<int>, cluster long"), 0.8, 0.999, limit=16)
    assert found.count() > 0
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_shared_tokens_do_not_depend_on_the_ranges():
    draw = np.random.default_rng(2)
    pool = draw.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.unique(draw.choice(pool, n)) for n in (1, 5, 40, 40, 90)] + [np.array([], np.uint64)]
    want = [[len(np.intersect1d(a, b)) if a is not b else None for b in sets] for a in sets]
    for at_once in (1, 7, 1000):
        got = jaccard_join.shared_tokens(sets, at_once)
        assert all(w is None or got[i, j] == w for i, row in enumerate(want) for j, w in enumerate(row))


def test_word_hashes_do_not_depend_on_the_place():
    long = "x" * 70_000
    text = f"one two {long} " + "filler " * 20_000 + f"one two {long}"
    hashes = jaccard_join.word_hashes(text)
    assert len(hashes) == 20_006 and (hashes[:3] == hashes[-3:]).all()
    assert len(np.unique(hashes)) == 4


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 102), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
