"""Current lines from a stream of uploads: any order, any batches, stops and late uploads."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ventaflow.plans.audit import stacked_feeds
from ventaflow.sources import uploads
from ventaflow.sources.extracts import load_extract
from ventaflow.spec import FEEDS
from ventaflow.streaming import current_lines


def expected(spark, folder):
    """The same lines without a stream, from the latest upload of each path."""
    lines = uploads.latest_uploads(spark.read.parquet(os.path.join(folder, "upload_lines*.parquet")))
    tables = {feed: load_extract(uploads.feed_table(lines, spec), spec) for feed, spec in FEEDS.items()}
    rejected = uploads.rejected_lines(lines, tuple(FEEDS.values())).where("feed <> 'driver'")
    return sorted(map(repr, stacked_feeds(tables).collect())), sorted(map(repr, rejected.collect()))


def found(spark, root):
    return sorted(map(repr, current_lines.current_lines(spark, root).collect())), sorted(map(repr, current_lines.rejected_lines(spark, root).collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query_gives_the_latest_uploads(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = current_lines.current_lines_stream(spark, folder)
    want = expected(spark, folder)[0]
    assert sorted(map(repr, got.collect())) == want and want
    assert sorted(map(repr, current_lines.current_lines_stream(spark, folder).collect())) == want  # a second run takes nothing in twice


def write_part(folder, number, lines):
    # Written aside first, so that the stream never sees half a file.
    aside = os.path.join(folder, f"part-{number}")
    pq.write_table(pa.Table.from_pandas(lines, preserve_index=False).cast(PART), aside)
    os.rename(aside, os.path.join(folder, f"upload_lines-{number}.parquet"))


PART = pa.schema([("file_path", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")), ("line_no", pa.int64()), ("line", pa.string())])


def test_order_batches_and_stops_change_nothing(spark, data_root):
    lines = pq.read_table(os.path.join(data_root, "sf0.001", "upload_lines.parquet")).to_pandas()
    lines["received_at"] = pd.to_datetime(lines["received_at"], utc=True)
    # A made-up line with a quote that never ends, in place of a data line of the newest upload of an extract.
    extract = lines[lines["file_path"].str.contains("extracto_calle") & (lines["line_no"] > 5) & lines["line"].str.contains(";")]
    newest = extract.loc[extract["received_at"].idxmax()]
    lines.loc[(lines[["file_path", "received_at", "line_no"]] == newest[["file_path", "received_at", "line_no"]]).all(axis=1), "line"] = 'T;"open;1'
    folder = tempfile.mkdtemp(prefix="ventaflow-test-uploads-")
    root = tempfile.mkdtemp(prefix="ventaflow-test-current-")
    # Lines of all uploads shuffled over parts, some arriving twice; the oldest uploads arrive last.
    order = list(lines.index)
    random.Random(2).shuffle(order)
    shuffled = lines.loc[order]
    oldest = shuffled["received_at"] <= shuffled["received_at"].quantile(0.2)
    early, late = shuffled[~oldest], shuffled[oldest]
    cuts = [0, len(early) // 3, 2 * len(early) // 3, len(early)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        write_part(folder, i, early.iloc[max(0, a - 50) : b])
        if i != 1:  # the second part is taken in together with the third
            current_lines.follow_uploads(spark, folder, root, files_per_batch=1)
    assert found(spark, root) == expected(spark, folder)
    write_part(folder, 9, late)
    current_lines.follow_uploads(spark, folder, root)
    got = found(spark, root)
    assert got == expected(spark, folder) and got[0] and got[1]
