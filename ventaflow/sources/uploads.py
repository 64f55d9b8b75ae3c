"""Turning the text lines of uploaded files into the tables of their feeds.

A line table has one row per line of each upload: ``file_path``,
``received_at``, ``line_no`` (from 1, blank lines counted) and ``line``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators.lookup import sized_broadcast
from ventaflow.sources.extracts import numbered_lines, split_cells
from ventaflow.sources.landing import below, feeds_of
from ventaflow.spec import DIRECT, FEEDS, LOOKUP_SHEET_COLUMNS, FeedSpec

SHEET_FEED, SHEET_HEADER_LINES = "driver", 1
#: Why a line can't be read: a quote that never ends, and more cells than the feed has columns.
UNCLOSED, TOO_MANY = "comilla sin cerrar", "celdas de mas"


def read_uploads(spark: SparkSession, landing_root: str) -> DataFrame:
    """The line table of all files below a landing folder, each in its feed's encoding."""
    lines = numbered_lines(spark, landing_root, recursive=True)
    latin = F.array_contains(feeds_of(below(F.col("src_file"), landing_root)), DIRECT.feed)
    return lines.select(
        below(F.col("src_file"), landing_root).alias("file_path"),
        F.col("modified_at").alias("received_at"),
        F.col("src_line").alias("line_no"),
        F.when(latin, F.decode(F.col("line").cast("binary"), DIRECT.encoding)).otherwise(F.col("line")).alias("line"),
    )


def _one_upload(lines: DataFrame, pick: Callable[[str], Column]) -> DataFrame:
    picked = lines.groupBy(F.col("file_path").alias("path")).agg(pick("received_at").alias("picked"))
    same = (F.col("file_path") == F.col("path")) & (F.col("received_at") == F.col("picked"))
    return lines.join(sized_broadcast(picked), same, "left_semi")


def latest_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each path's latest upload."""
    return _one_upload(lines, F.max)


def first_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each path's first upload."""
    return _one_upload(lines, F.min)


def _parsed(lines: DataFrame, feed: str, columns: tuple[str, ...], header_lines: int) -> DataFrame:
    """The feed's data lines with their ``cells`` and, for a line that can't be read, the ``reason``."""
    data = lines.where(F.array_contains(feeds_of(F.col("file_path")), feed)).where(
        (F.col("line_no") > header_lines) & F.col("line").rlike(r"\S")
    )
    cells, closed = split_cells(F.col("line"))
    data = data.select("file_path", "received_at", "line_no", "line", cells.alias("cells"), closed.alias("closed"))
    reason: Column = F.when(~F.col("closed"), UNCLOSED).when(F.size("cells") > len(columns), TOO_MANY)
    return data.withColumn("reason", reason)


def sales_feeds(path: str) -> Column:
    """The sales feeds that a path belongs to."""
    return F.array_intersect(feeds_of(F.col(path)), F.array(*map(F.lit, FEEDS)))


def sales_lines(lines: DataFrame) -> DataFrame:
    """The data lines of all sales feeds in one pass, for batches and streams.

    Columns: ``feed``, ``file_path``, ``received_at``, ``line_no``, ``line``;
    ``reason``, why a line can't be read, or null; and the cells under the column
    names of all feeds, null where a feed lacks the column.
    """
    def by_feed(value: Callable[[FeedSpec], int | None]) -> Column:
        picked = F.lit(None).cast("int")
        for feed, spec in FEEDS.items():
            picked = F.when(F.col("feed") == feed, F.lit(value(spec))).otherwise(picked)
        return picked

    data = lines.withColumn("feed", F.explode(sales_feeds("file_path")))
    data = data.where((F.col("line_no") > by_feed(lambda spec: spec.header_lines)) & F.col("line").rlike(r"\S"))
    cells, closed = split_cells(F.col("line"))
    kept = ("feed", "file_path", "received_at", "line_no", "line")
    data = data.select(*kept, cells.alias("cells"), closed.alias("closed"))
    reason = F.when(~F.col("closed"), UNCLOSED).when(F.size("cells") > by_feed(lambda spec: len(spec.columns)), TOO_MANY)
    names = dict.fromkeys(c for spec in FEEDS.values() for c in spec.columns)
    places = {c: by_feed(lambda spec, c=c: spec.columns.index(c) if c in spec.columns else None) for c in names}
    return data.select(*kept, reason.alias("reason"), *[F.get("cells", at).alias(c) for c, at in places.items()])


def feed_table(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """A feed's raw-line table; header lines are already gone, line numbers are the file's."""
    good = _parsed(lines, spec.feed, spec.columns, spec.header_lines).where(F.col("reason").isNull())
    cells = [F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(spec.columns)]
    return good.select(F.col("file_path").alias("src_file"), F.col("line_no").alias("src_line"), *cells)


def sheet_table(lines: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """The lookup sheet, with its line numbers as ``fila``; ``version`` names columns to keep where there are several."""
    good = _parsed(lines, SHEET_FEED, LOOKUP_SHEET_COLUMNS, SHEET_HEADER_LINES).where(F.col("reason").isNull())
    return good.select(*version, F.col("line_no").alias("fila"), *[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(LOOKUP_SHEET_COLUMNS)])


def rejected_lines(lines: DataFrame, specs: tuple[FeedSpec, ...]) -> DataFrame:
    """Lines left out of every table: feed, path, line number and reason."""
    feeds = [(s.feed, s.columns, s.header_lines) for s in specs] + [(SHEET_FEED, LOOKUP_SHEET_COLUMNS, SHEET_HEADER_LINES)]
    out = None
    for feed, columns, header in feeds:
        bad = _parsed(lines, feed, columns, header).where(F.col("reason").isNotNull())
        bad = bad.select(F.lit(feed).alias("feed"), "file_path", "line_no", "reason").distinct()
        out = bad if out is None else out.unionByName(bad)
    return out
