"""Keeping the loaded sales lines current while files land.

A file can be uploaded again, and the new upload replaces all lines of the
earlier one. Two streams read the landed lines:

- one appends the lines of every upload, read into cells, to a table by feed;
  lines that can't be read stay in it with their reason;
- one keeps the uploads seen so far as its state, a key per upload, and appends
  each new one to a small table, also if it holds nothing but headers.

The current lines are those of each path's latest upload. They don't depend on
the order in which uploads arrive, nor on how batches cut them: an older upload
that arrives late is never the latest. Both tables are written by Spark's file
sink, whose log makes every batch count once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators.lookup import sized_broadcast
from ventaflow.plans.audit import stacked_feeds
from ventaflow.session import input_key, shared_dir
from ventaflow.sources.extracts import load_extract
from ventaflow.sources.tables import read_table
from ventaflow.sources.uploads import sales_lines
from ventaflow.spec import FEEDS

TABLE = "upload_lines"


def follow_uploads(spark: SparkSession, folder: str, root: str, files_per_batch: int = 1000) -> None:
    """Take in every landed line not seen yet, then stop. State and tables live below ``root``."""
    schema = read_table(spark, folder, f"{TABLE}*").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    landed = reader.parquet(f"{folder.rstrip('/')}/{TABLE}*.parquet")
    streams = {
        "lines": sales_lines(landed).drop("line").writeStream.partitionBy("feed"),
        "uploads": landed.select("file_path", "received_at").dropDuplicates().writeStream,
    }
    running = [
        stream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start(f"{root}/{name}")
        for name, stream in streams.items()
    ]
    for query in running:
        query.awaitTermination()


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each path's latest upload, unreadable ones included."""
    latest = spark.read.parquet(f"{root}/uploads").groupBy("file_path").agg(F.max("received_at").alias("received_at"))
    return spark.read.parquet(f"{root}/lines").join(sized_broadcast(latest), ["file_path", "received_at"], "left_semi")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The loaded lines of all feeds as of each path's latest upload."""
    good = _latest(spark, root).where(F.col("reason").isNull())
    good = good.withColumnsRenamed({"file_path": "src_file", "line_no": "src_line"})
    return stacked_feeds({feed: load_extract(good.where(F.col("feed") == feed), spec) for feed, spec in FEEDS.items()})


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the latest uploads that can't be read: feed, path, line number and reason."""
    return _latest(spark, root).where(F.col("reason").isNotNull()).select("feed", "file_path", "line_no", "reason").distinct()


def current_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current lines after taking in all uploads of ``folder``.

    State belongs to the input files: a run that stopped goes on where it was, and
    a rewritten table starts afresh.
    """
    root = f"{shared_dir(spark)}/current-lines-{input_key([read_table(spark, folder, f'{TABLE}*')])}"
    follow_uploads(spark, folder, root)
    return current_lines(spark, root)
