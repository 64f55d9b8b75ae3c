"""Lines enriched with the lookup sheet of their time, and totals kept upload by
upload, against plain Python over the small tables and a made-up landing folder."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, clean_code, null_tokens
from ventaflow.plans import consolidated, history
from ventaflow.sources import uploads
from ventaflow.sources.landing import MissingFeedError
from ventaflow.sources.snapshots import StageStore
from ventaflow.sources.tables import read_table
from ventaflow.spec import LOOKUP_SHEET_COLUMNS, PRODUCT

START = datetime(2026, 3, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def lines(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "upload_lines")


def readable_sales(lines):
    """Cleaned sales lines of every upload, each once: (feed, path, received_at, line_no) -> row."""
    rows = uploads.sales_lines(lines).where("reason is null").select(
        "feed", "file_path", "received_at", "line_no", history.agent_code().alias("cod_agente"), clean_code("mes").alias("mes"),
        *[null_tokens(c).alias(c) for c in ("oficina_venta", *PRODUCT)], *[clean_amount(m).alias(m) for m in history.MEASURES],
    )
    return {(r["feed"], r["file_path"], r["received_at"], r["line_no"]): r for r in rows.collect()}


def plain_totals(sales, received):
    """Counts every current line again after every upload."""
    paths = defaultdict(list)
    for path, at in received:
        paths[path].append(at)
    held = defaultdict(lambda: defaultdict(lambda: [0, 0, 0, 0]))
    for (_, path, at, _), r in sales.items():
        sums = held[path, at][tuple(r[k] for k in history.GROUP)]
        for i, amount in enumerate([1, *[r[m] or 0 for m in history.SUMS.values()]]):
            sums[i] += amount
    out = {}
    for now in {at for _, at in received}:
        touched = set()
        for path, times in paths.items():
            if now in times:
                touched |= held[path, now].keys() | held[path, max((t for t in times if t < now), default=None)].keys()
        current = [held[path, max(t for t in times if t <= now)] for path, times in paths.items() if min(times) <= now]
        for group in touched:
            out[(now, *group)] = [sum(part) for part in zip([0] * 4, *[sums[group] for sums in current if group in sums])]
    return out


def kept_totals(df):
    return {(r["received_at"], *[r[k] for k in history.GROUP]): [int(r[m]) for m in ("lines", *history.SUMS)] for r in df.collect()}


def test_totals_after_every_upload(spark, lines, tmp_path):
    received = [tuple(r) for r in lines.where(F.size(uploads.sales_feeds("file_path")) > 0).select(*history.UPLOAD).distinct().collect()]
    expected = plain_totals(readable_sales(lines), received)
    assert kept_totals(history.refresh(lines, StageStore(spark, str(tmp_path / "once")))) == expected
    # Later refreshes get the new uploads only, some of them older than what is known.
    store, part = StageStore(spark, str(tmp_path / "parts")), F.pmod(F.xxhash64(*history.UPLOAD), F.lit(3))
    for n in range(3):
        totals = history.refresh(lines.where(part == n), store)
    assert kept_totals(totals) == expected
    stages = len(store.completed())
    assert kept_totals(history.refresh(lines, store)) == expected and len(store.completed()) == stages


def sheet_line(**cells) -> str:
    return ";".join(cells.get(c, "") for c in LOOKUP_SHEET_COLUMNS)


def upload(path, hours, *texts):
    return [(path, START + timedelta(hours=hours), n, text) for n, text in enumerate(texts, 1)]


def test_sheet_of_the_time(spark):
    """Made-up uploads: two sheets at once, a later one, and sales before, between and after them."""
    def sheet(path, hours, name, agent):
        mapped = sheet_line(clave="abcde", vacio7=name, actual_codigo_ac="7", cod_ac_reemplazar=agent)
        return upload(path, hours, "cabecera", mapped, sheet_line(clave="abcde", vacio7="repetida"))

    def sales(path, hours, product="a;b;c;d;e"):
        return upload(path, hours, "titulo", "cabecera", f";;;;;; 007 ;{product};3;1;2;3", ";;;;;;8;x;b;c;d;e;3;1;2;3", '"sin fin')

    rows = sheet("s/drivers_b.csv", 10, "B", "70") + sheet("s/drivers_a.csv", 10, "A", "71") + sheet("s/drivers_b.csv", 100, "C", "72")
    times = {"s/extracto_calle_0.csv": 1, "s/extracto_calle_1.csv": 10, "s/extracto_calle_2.csv": 80, "s/extracto_calle_3.csv": 100, "s/extracto_calle_4.csv": 900}
    for path, hours in times.items():
        rows += sales(path, hours) * 2  # loaded twice
    rows += sales("s/extracto_calle_4.csv", 2, "old;b;c;d;e")
    df = spark.createDataFrame(rows, "file_path string, received_at timestamp, line_no bigint, line string")
    found = sorted(tuple(r) for r in history.enrich_as_received(df).collect() if r["src_line"] == 3)
    assert [(r[1], r[3] - START, r[4] - START, r[5], r[6]) for r in found] == [
        (path, timedelta(hours=hours), timedelta(hours=10 if hours < 100 else 100), 71 if hours < 100 else 72, "A" if hours < 100 else "C")
        for path, hours in times.items()
    ]
    others = [r for r in history.enrich_as_received(df).collect() if r["src_line"] != 3]
    assert {(r["src_line"], r["cod_agente"], r["sector"]) for r in others} == {(4, 8, "x")} and len(others) == len(times)
    with pytest.raises(MissingFeedError):
        history.enrich_as_received(df.where(~F.col("file_path").contains("drivers")))


def test_every_line_has_its_sheet(spark, lines):
    sheets = sorted(r[0] for r in lines.where(F.array_contains(uploads.feeds_of(F.col("file_path")), "driver")).select("received_at").distinct().collect())
    sales = readable_sales(uploads.latest_uploads(lines))
    found = {(r["feed"], r["src_file"], r["received_at"], r["src_line"]): r for r in history.enrich_as_received(lines).collect()}
    assert found.keys() == sales.keys()
    for key, r in found.items():
        assert r[history.SHEET_TIME] == max((s for s in sheets if s <= key[2]), default=sheets[0])


def test_report_changes(lines):
    """Both reports side by side in Python; a folder without repeated uploads has no change."""
    key = (*consolidated.SPLIT_GROUP, "tipologia")

    def report(rows):
        return {tuple(r[k] for k in key): [r[m] for m in consolidated.REPORT_MEASURES] for r in history.report_of(rows).collect()}

    before, after = report(uploads.first_uploads(lines)), report(uploads.latest_uploads(lines))
    expected = {}
    for k in before.keys() | after.keys():
        old, new = before.get(k, [0, 0, 0]), after.get(k, [0, 0, 0])
        if any(abs(a - b) > 0.5 for a, b in zip(old, new)):
            change = "nueva" if k not in before else "eliminada" if k not in after else "cambiada"
            expected[k] = (change, *[pytest.approx(x) for pair in zip(old, new) for x in pair])
    assert expected and {tuple(r[: len(key)]): tuple(r[len(key) :]) for r in history.changes_by_corrections(lines).collect()} == expected
    assert history.changes_by_corrections(uploads.latest_uploads(lines)).isEmpty()
