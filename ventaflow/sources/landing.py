"""Routing landed files to feeds by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.sources.extracts import read_delimited_lines
from ventaflow.spec import FeedSpec

# Case-sensitive substrings of a file path that mark each feed, in the order
# feeds are listed; a path may belong to several feeds.
FEED_MARKERS = (("directa", "directa"), ("calle", "calle"), ("compra", "compra"), ("driver", "drive"))
# A path is considered at all only if it contains one of these.
DATA_MARKERS = ("csv", "txt")


def feeds_of(path: Column) -> Column:
    """Array of the feeds a path belongs to (empty when none)."""
    is_data = F.lit(False)
    for m in DATA_MARKERS:
        is_data = is_data | path.contains(m)
    tags = [F.when(is_data & path.contains(marker), F.lit(feed)) for feed, marker in FEED_MARKERS]
    return F.array_compact(F.array(*tags))


def route(landing: DataFrame) -> DataFrame:
    """One row per (file_path, feed): latest arrival and number of uploads.

    Uploads are counted per path first (partial aggregation), then the small
    per-path table is fanned out to its feeds.
    """
    per_path = landing.groupBy("file_path").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("uploads"),
    )
    return per_path.select(
        "file_path", F.explode(feeds_of(F.col("file_path"))).alias("feed"),
        "first_received_at", "last_received_at", "uploads",
    )


class MissingFeedError(RuntimeError):
    """A run found no file for a feed it needs."""


def require_feeds(routed: DataFrame, feeds: tuple[str, ...]) -> None:
    """Fail when any of ``feeds`` has no routed file (a bounded check: at
    most one row per feed reaches the driver)."""
    present = {r.feed for r in routed.select("feed").distinct().where(F.col("feed").isin(*feeds)).collect()}
    missing = [f for f in feeds if f not in present]
    if missing:
        raise MissingFeedError(f"no landed file for feed(s): {', '.join(missing)}")


def below(path: Column, root: str) -> Column:
    """The part of a file's path below ``root``."""
    root = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    at = F.locate(root, path)
    return F.when(at > 0, F.substring(path, at + len(root), F.char_length(path))).otherwise(path)


def read_landed_feed(spark: SparkSession, landing_root: str, spec: FeedSpec) -> DataFrame:
    """Raw-line table of one feed straight from a landing folder.

    The routing rule sees each file's whole path below ``landing_root``; files of
    other feeds are pruned before they are read.
    """
    raw = read_delimited_lines(spark, landing_root, spec.columns, encoding=spec.encoding, recursive=True)
    return raw.where(F.array_contains(feeds_of(below(F.col("src_file"), landing_root)), spec.feed))
