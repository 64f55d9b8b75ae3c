"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every vector, block by block. A histogram of the
scores of all tasks shows in which bin a query's k-th best score lies; that bin is
divided again until it is one score wide. Vectors above that score are results,
and vectors at it fill the places left, smallest id first.

Tasks return the top of their histograms and at most k ties a query, so what is
shuffled doesn't depend on how many vectors share a score.

Edge cases: vectors that are null, hold a null or a non-finite component, or have
no id take no part; shorter vectors count as padded with zeros; vectors with the
id of a query are not its results; with fewer than k others, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.session import new_run_dir

#: Queries per pass over the vectors, bins of a histogram, scores held at once.
QUERY_BLOCK, BINS, SCORES = 4096, 256, 2_000_000


def whole_vectors(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.floor(scale * out)


def _scored(batches: Iterator[pd.DataFrame], queries: np.ndarray, ids: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some vectors and their scores (query x vector), the query's own at the least value."""
    step = max(1, SCORES // max(1, len(queries)))
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.iloc[at : at + step]
            found = part["id"].to_numpy()
            scores = (queries @ whole_vectors(part["vector"], queries.shape[1], scale).T).astype(np.int64)
            scores[ids[:, None] == found[None, :]] = np.iinfo(np.int64).min
            yield found, scores


def _kth_scores(vectors: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int, scale: int, bound: int) -> np.ndarray:
    """Every query's k-th best score, or the least value if there are fewer others."""
    low, width = np.full(len(ids), -bound, np.int64), -(-(2 * bound + 1) // BINS)
    while True:
        def histogram(batches: Iterator[pd.DataFrame], low=low, width=width) -> Iterator[pd.DataFrame]:
            counts = np.zeros((len(ids), BINS + 1), np.int64)
            for _, scores in _scored(batches, queries, ids, scale):
                query, vector = np.nonzero(scores >= low[:, None])
                bins = np.minimum((scores[query, vector] - low[query]) // width, BINS)  # the last holds all above
                counts += np.bincount(query * (BINS + 1) + bins, minlength=counts.size).reshape(counts.shape)
            above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (above < k))
            yield pd.DataFrame({"query": query, "bin": bins, "n": counts[query, bins]})

        sums = vectors.mapInPandas(histogram, "query int, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        kth = sums.withColumn("upto", upto).where(F.col("upto") >= k).groupBy("query").agg(F.max("bin").alias("bin"))
        at = np.full(len(ids), -1, np.int64)
        for row in kth.collect():  # a row per query of the block
            at[row["query"]] = row["bin"]
        low = np.where(at < 0, np.iinfo(np.int64).min // 2, low + at * width)
        if width == 1:
            return low
        width = -(-width // BINS)


def _results(vectors: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int, scale: int, kth: np.ndarray) -> DataFrame:
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
        for vec_ids, scores in _scored(batches, queries, ids, scale):
            query, vector = np.nonzero(scores >= kth[:, None])
            new = pd.DataFrame({"query_id": ids[query], "vec_id": vec_ids[vector], "score": scores[query, vector]})
            found = pd.concat([found, new]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found = found.groupby("query_id").head(k)
        yield found

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = vectors.mapInPandas(pick, "query_id long, vec_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 1024, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The k vectors with the highest inner product with each query.

    Components are taken as ``floor(scale * x)``, so scores are exact integers.
    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    picked = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(sound)
    rows = picked.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2)))
    most = rows.agg(F.max(norm).alias("norm"), F.max(F.size("vector")).alias("width")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if most["width"] is None:
        return spark.createDataFrame([], schema)
    bound = int(most["norm"] ** 2) + 1  # no inner product is larger

    out, block = new_run_dir(spark, "top-k"), []
    spark.createDataFrame([], schema).write.parquet(out)

    def search() -> None:
        ids = np.array([r["id"] for r in block], np.int64)
        queries = whole_vectors(pd.Series([r["vector"] for r in block]), most["width"], scale)
        kth = _kth_scores(rows, queries, ids, k, scale, bound)
        _results(rows, queries, ids, k, scale, kth).write.mode("append").parquet(out)
        block.clear()

    asked = picked.where(is_query).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == query_block:
            search()
    if block:
        search()
    return spark.read.schema(schema).parquet(out)
