"""Ingesting landed extract files as they arrive.

The landing manifest is read as a file stream. Each new upload is routed to
its feeds and recorded, and the lines of its file are appended to the feed's
table tagged with the upload time. All sinks are Spark's file sinks: their
commit log gives exactly-once output across stops and restarts, so a
restarted run never loads an upload twice and never needs to delete
anything. A re-uploaded file replaces its earlier lines at read time: the
current feed table keeps, per file, only the lines of its latest upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.session import input_key, shared_dir
from ventaflow.sources.landing import feeds_of
from ventaflow.sources.tables import read_table
from ventaflow.spec import FEEDS

UPLOADS = "uploads"


def _stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    # Every file or folder named <name>*.parquet is part of the stream, so new
    # parts can land in the first one or next to it. A batch takes many manifest
    # files, each a few rows, because every batch looks through the extract lines.
    reader = spark.readStream.schema(read_table(spark, folder, name).schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def routed_uploads(landing: DataFrame) -> DataFrame:
    """One row per upload and feed it is routed to."""
    return landing.select(
        "file_path", F.explode(feeds_of(F.col("file_path"))).alias("feed"), "received_at", "size_bytes"
    )


def ingest(spark: SparkSession, landing_folder: str, extract_folder: str, root: str) -> None:
    """Process every upload not yet processed, then stop (``availableNow``).

    Writes ``root/uploads`` (one row per routed upload) and
    ``root/<feed>`` (the raw lines of each upload's file with its
    ``received_at``). Checkpoints live under ``root/checkpoints``.
    """
    root = root.rstrip("/")
    uploads = routed_uploads(_stream_table(spark, landing_folder, "landing_files"))
    queries = [
        uploads.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoints/{UPLOADS}")
        .trigger(availableNow=True)
        .start(f"{root}/{UPLOADS}")
    ]
    for spec in FEEDS.values():
        lines = spark.read.parquet(f"{extract_folder.rstrip('/')}/{spec.table}.parquet")
        mine = uploads.where(F.col("feed") == spec.feed).select(
            F.col("file_path").alias("src_file"), "received_at"
        )
        # Stream-static join: each new upload picks up its file's lines. Spark
        # plans every micro-batch by the size of its manifest file: below
        # spark.sql.autoBroadcastJoinThreshold the uploads are broadcast and
        # the static lines stay where they are.
        loaded = lines.join(mine, "src_file")
        queries.append(
            loaded.writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/checkpoints/{spec.feed}")
            .trigger(availableNow=True)
            .start(f"{root}/{spec.feed}")
        )
    for q in queries:
        q.awaitTermination()


def current_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed's lines as of its latest upload per file: lines of earlier
    uploads of the same file are replaced."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{feed}")
    latest = df.groupBy("src_file").agg(F.max("received_at").alias("received_at"))
    return df.join(latest, ["src_file", "received_at"], "left_semi")


def upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per routed path and feed: first and last arrival and number of uploads."""
    u = spark.read.parquet(f"{root.rstrip('/')}/{UPLOADS}")
    return u.groupBy("file_path", "feed").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("uploads"),
    )


def ingest_new_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's landed uploads (resuming from the checkpoint of an
    earlier run over the same files) and summarise uploads per extract path."""
    tables = ("landing_files", *[spec.table for spec in FEEDS.values()])
    root = f"{shared_dir(spark)}/ingest-{input_key([read_table(spark, folder, t) for t in tables])}"
    ingest(spark, folder, folder, root)
    return upload_summary(spark, root).where(F.col("feed").isin(*FEEDS)).select(
        "file_path", "feed", "first_received_at", "last_received_at", "uploads"
    )


# ---- DuckDB statement of what the query above returns --------------------

INGEST_NEW_FILES_STREAM_SQL = (
    "SELECT file_path, feed, min(received_at) AS first_received_at, max(received_at) AS last_received_at, "
    "count(*) AS uploads FROM ("
    + " UNION ALL ".join(
        f"SELECT file_path, '{feed}' AS feed, received_at FROM landing_files WHERE (contains(file_path, 'csv') "
        f"OR contains(file_path, 'txt')) AND contains(file_path, '{feed}')"
        for feed in ("directa", "calle", "compra")
    )
    + ") GROUP BY ALL"
)
