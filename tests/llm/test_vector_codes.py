"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ventaflow.llm import queries, vector_codes


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks in plain Python; ``rows`` are (id, vector, label) without odd vectors."""
    length = len(rows[0][1]) // parts
    cut = {i: [[math.floor(scale * x) for x in v[p * length : (p + 1) * length]] for p in range(parts)] for i, v, _ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = {(i, p): nearest(cut[i][p], p)[1] for i in cut for p in range(parts)}
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [cut[i][p] for i in cut if found[i, p] == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    best = {i: [nearest(cut[i][p], p) for p in range(parts)] for i in cut}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += sum(e for e, _ in best[i])
    return [(i, "".join(f"{k:02x}" for _, k in best[i]), sum(e for e, _ in best[i]), by_label[label]) for i, _, label in rows], books


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=32) / 5], [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(40)]  # equal vectors
    odd = [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, None), (-4, [float("-inf")] * 32, 2)]
    columns = "vec_id long, embedding array<float>, label int"
    return rows, spark.createDataFrame(rows + odd, columns).repartition(5)


def test_codes_equal_a_plain_version(table):
    rows, vectors = table
    for parts, entries, rounds in ((16, 64, 2), (4, 3, 1)):
        want, books = plain_codes(rows, parts, entries, rounds, 256)
        got, codebooks = vector_codes.compress_vectors(vectors, parts=parts, entries=entries, rounds=rounds)
        assert sorted(map(tuple, got.collect())) == sorted(want)
        assert codebooks.tolist() == books


def test_query_columns(spark, table, scratch_folder):
    rows, vectors = table
    vectors.withColumn("code", F.lit("mine")).withColumn("vector", F.lit(0)).write.parquet(f"{scratch_folder}/embeddings.parquet")
    got = queries.vector_codes_of_embeddings(spark, scratch_folder)
    want, books = plain_codes(rows, 16, 64, 2, 256)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted((*row, digest) for row in want)


def test_few_and_no_vectors(table):
    rows, vectors = table
    few, codebooks = vector_codes.compress_vectors(vectors.where("vec_id between 0 and 2"))
    assert codebooks.shape == (16, 3, 2)
    assert sorted(map(tuple, few.collect())) == sorted(plain_codes(rows[:3], 16, 64, 2, 256)[0])
    none, codebooks = vector_codes.compress_vectors(vectors.where("vec_id < 0"))
    assert none.count() == 0 and codebooks.size == 0
