"""Session helpers: a local session for tests and scripts, and the shared
folder used for checkpoints and stage snapshots."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow import __version__

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned like a small cluster: adaptive execution on,
    no web UI, UTC time, Arrow transfer for pandas functions."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ventaflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def suit_sales_lines(spark: SparkSession) -> None:
    """Settings for reading and summing sales lines, for the whole session.

    The JVM only interprets methods of more than 8000 bytes, which takes several
    times as long as compiled code, so Spark may split up the code that it
    generates for wide rows. Nearly every line is a group of its own until copies are
    dropped, so the small hash map that Spark puts before its large one is full
    at once, and looking there first costs time for every line.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    spark.conf.set("spark.sql.codegen.aggregate.map.twolevel.enabled", False)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. When the
    setting is absent in a local session a fresh temporary folder is made and
    recorded in the session, so every later call agrees on it. On a cluster
    executors wouldn't see such a folder, so the setting is required there.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="ventaflow-ckpt-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, path)
        spark.conf.set(CHECKPOINT_CONF, path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:  # sessions without a SparkContext handle (Spark Connect)
        log.info("cannot set the RDD checkpoint folder on this session")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def run_key(folder: str) -> str:
    """A stable short key for runs over one input folder, so that a rerun on
    the same folder finds the checkpoints and snapshots of the earlier one.
    The library version is part of the key: a new version never resumes from
    state written by the logic of an older one."""
    return hashlib.sha1(f"{__version__}:{folder.rstrip('/')}".encode()).hexdigest()[:12]


def input_key(tables: Sequence[DataFrame]) -> str:
    """A short key of the files behind ``tables``: their paths, sizes and times.

    It changes when a file is added, removed or rewritten. One row reaches the
    driver per table.
    """
    parts = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(tuple(files.agg(F.bit_xor(F.xxhash64(*files.columns)), F.count(F.lit(1))).first()))
    return run_key(repr(parts))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet into a new folder under the shared folder
    and return it read back.

    For a table that several branches of a plan read with different columns:
    the optimizer prunes each branch on its own, so it would build the table
    once per branch; a written table is built once, cuts the lineage, and
    survives the loss of the executors that built it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
