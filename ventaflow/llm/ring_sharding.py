"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of equal cells. Every shard owns virtual nodes, placed on
cells by hash, and a document belongs to the first virtual node clockwise of its
own cell. A shard takes documents up to its capacity; what overflows continues
clockwise to the next virtual node whose shard has room. Capacities that add up
to the number of documents make the shards equally large to within one row.

The walk around the ring needs only the number of documents per cell, a table
whose size is a parameter. Documents then find their place from their rank
within the cell, which ranges of keys and prefix sums give without any cell
meeting in one task.

Edge cases: null ids and texts are hashed like any value; fully equal rows get
different slots; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.llm.mixing import RANGE_ROWS, key_range, random_key
from ventaflow.session import materialize

CELLS = 4096
VIRTUAL_NODES = 64


def ring_nodes(spark, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. Nodes of one shard don't depend on the others."""
    nodes = spark.range(shards * virtual_nodes).select(
        key_range(random_key(F.expr(f"id div {virtual_nodes}"), F.col("id") % virtual_nodes, seed=1), F.lit(cells)).alias("cell"),
        F.expr(f"id div {virtual_nodes}").cast("int").alias("shard"),
    )
    return sorted((r["cell"], r["shard"]) for r in nodes.collect())


def walk_ring(counts: dict[int, int], nodes: list[tuple[int, int]], capacities: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deals the documents of each cell to shards, clockwise, within capacity.

    Returns pieces (cell, first rank, rank after the last, shard, first slot).
    First every shard takes what lies in its own arcs; then the overflow moves on.
    """
    free, slots, pieces = list(capacities), [0] * len(capacities), []

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, free[shard])
        if n:
            pieces.append((cell, start, start + n, shard, slots[shard]))
            free[shard] -= n
            slots[shard] += n
        return start + n

    overflow, at = [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        start = take(cell, 0, counts[cell], nodes[at % len(nodes)][1])
        if start < counts[cell]:
            overflow.append((cell, start, at))
    for cell, start, at in overflow:
        while start < counts[cell]:
            at += 1
            start = take(cell, start, counts[cell], nodes[at % len(nodes)][1])
    return pieces


def shard_documents(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS, range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """A shard and a gapless slot in it for every document.

    ``slack`` lets a shard hold that share more than an even part, for less
    movement when shards are added. Columns: ``doc_id``, ``size`` (UTF-8 bytes
    and one), ``text_crc32``, ``shard``, ``slot``.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        ).withColumn("key", random_key(F.col("doc_id"), F.col("text_crc32"), F.col("size"))),
        "ring-keys",
    )
    cell: Column = key_range(F.col("key"), F.lit(cells))
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    total = sum(counts.values())
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    pieces = walk_ring(counts, ring_nodes(spark, shards, virtual_nodes, cells), room)
    table = spark.createDataFrame(pieces, "cell long, first long, after long, shard int, slot long")
    table = table.groupBy("cell").agg(F.collect_list(F.struct("first", "after", "shard", "slot")).alias("pieces"))

    # Ranges subdivide cells, so that one holds about range_rows documents at most.
    split = max(1, -(-total // (cells * range_rows)))
    ranged = rows.withColumn("cell", cell).withColumn("range", key_range(F.col("key"), F.lit(cells * split)))
    sums = ranged.groupBy("cell", "range").count()
    before = F.sum("count").over(Window.partitionBy("cell").orderBy("range")) - F.col("count")
    starts = sums.select("range", before.alias("start"))
    rank = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32", "size")) - 1
    ranked = ranged.withColumn("rank", rank).join(starts, "range").withColumn("rank", F.col("rank") + F.col("start"))
    mine = F.filter("pieces", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["after"]))[0]
    placed = ranked.join(F.broadcast(table), "cell").withColumn("piece", mine)  # a row per cell at most
    return placed.select(
        "doc_id", "size", "text_crc32", F.col("piece.shard").alias("shard"),
        (F.col("piece.slot") + F.col("rank") - F.col("piece.first")).alias("slot"),
    )
