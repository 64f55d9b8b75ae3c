"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from ventaflow.llm import lexical_ranking, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 100 - 90 + (90 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in set(plain_terms(text)) if t in c
            )
            scores += [(-score, i)] if score and i is not None else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_texts(n, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "X1", "x1", "日本"]
    return [draw.choice(" -\n").join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randrange(1, 60))) for _ in range(n)]


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(400, 1))) + [(500 + i, "w40 w41 X1") for i in range(30)]  # many ties
    docs += [(600, None), (601, ""), (602, "., !"), (603, "w1 " * 20_000), (None, "w40 w41"), (500, "w40 w41 X1")]
    items = list(enumerate(made_up_texts(12, 2))) + [(20, "w41 x1"), (21, "none of these"), (22, None), (23, "w1")]
    doc_table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string").repartition(3)
    item_table = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking(docs, items)
    for block in (4096, 5):
        got = lexical_ranking.rank_documents(doc_table, item_table, item_block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert lexical_ranking.rank_documents(doc_table.limit(0), item_table).count() == 0
    assert lexical_ranking.rank_documents(doc_table, item_table.limit(0)).count() == 0


def test_query_columns(spark, scratch_folder):
    docs, items = list(enumerate(made_up_texts(60, 3))), list(enumerate(made_up_texts(4, 4)))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_folder}/benchmark.parquet")
    got = queries.benchmark_matches(spark, scratch_folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_pair_bounds_are_tight_and_skip_documents():
    """Two terms that peak in different documents: their joint bound is below the sum of their maxima."""
    places, found, scores = (np.array(x) for x in ([0, 1, 2, 0, 1, 3], [0, 0, 0, 1, 1, 1], [90, 5, 10, 5, 80, 7]))
    segment = lexical_ranking.Segment(places, found, scores, 4, [(0, 1)])
    assert segment.bounds[0, 1] == 95 < segment.best[0] + segment.best[1]
    assert [x.tolist() for x in segment.search([(0, 1)], 1, 0)] == [[0], [95]]
    assert not len(segment.search([(0, 1)], 1, 96)[0])
