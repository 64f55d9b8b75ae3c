"""Sources, sinks, snapshots, resumed runs and streams, checked by round
trips on small files the tests write themselves."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ventaflow.plans import common, consolidated, direct, purchases, run, street
from ventaflow.plans.audit import route_files
from ventaflow.sources.extracts import load_extract, read_delimited_lines
from ventaflow.sources.files import read_delimited, write_alerts, write_report
from ventaflow.sources.landing import route
from ventaflow.session import input_key
from ventaflow.sources.snapshots import StageStore
from ventaflow.spec import DIRECT, FEEDS
from ventaflow.streaming import ingest, totals


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ventaflow-test-")


def test_delimited_lines_are_numbered_per_file(spark, scratch):
    # Two made-up Latin-1 extract files, one long enough to span many splits.
    header = ";".join(DIRECT.columns)
    files = {}
    for name, n in (("extracto_directa_a.csv", 400), ("extracto_directa_b.csv", 7)):
        lines = [header] + [
            f"10{i % 3};Oficina Montaña {i};T;Tradicional;TD;Tiendas;TG;Tienda Mixta;Indep;Super;"
            f"Lacteos;Quesos;Quesos Light;Linea Oro;Marca{i};{i % 12 + 1};{i}.000;{i},5;-{i}"
            for i in range(n)
        ]
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="latin-1") as fh:
            fh.write("\n".join(lines) + "\n")
        files[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw = read_delimited_lines(spark, scratch, DIRECT.columns, encoding="ISO-8859-1")
        got = {(os.path.basename(r.src_file), r.src_line): r for r in raw.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            row = got[(name, i)]
            assert ";".join("" if v is None else v for v in list(row)[2:]) == line
    loaded = load_extract(raw, DIRECT)
    assert loaded.count() == 407
    r = loaded.where((F.col("src_line") == 5) & F.col("src_file").endswith("a.csv")).first()
    assert r.oficina_venta == "Oficina Montaña 3" and r.venta_nta_acum_anio_actual == 3000
    assert r.ppto_nta_acum_anio_actual == 35 and r.venta_nta_acum_anio_anterior == -3


def test_report_round_trip_latin1(spark, scratch):
    # Made-up rows with accents, quotes, separators and padding.
    df = spark.createDataFrame(
        [("Oficina Río", 'say "hi"; ok', 1.5e7, ["a", "b"]), ("  spaced  ", None, -0.25, [])],
        "office string, note string, amount double, cols array<string>",
    )
    write_report(df, f"{scratch}/report")
    back = read_delimited(spark, f"{scratch}/report").orderBy("amount").collect()
    assert back[1].office == "Oficina Río" and back[1].note == 'say "hi"; ok'
    assert back[1].amount == "15000000.000000" and back[1].cols == "a,b"
    assert back[0].office == "  spaced  " and back[0].note is None
    written = b"".join(
        open(os.path.join(f"{scratch}/report", f), "rb").read()
        for f in os.listdir(f"{scratch}/report")
        if f.endswith(".csv")
    )
    assert "Río".encode("latin-1") in written
    alerts = spark.createDataFrame([("compra", "f", 3, "monto invalido")], "feed string, src_file string, src_line long, description string")
    write_alerts(alerts, f"{scratch}/alerts")
    assert os.path.isdir(f"{scratch}/alerts/feed=compra")
    with pytest.raises(Exception):
        write_report(df, f"{scratch}/report")


def test_snapshots_resume_after_each_stage(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    store = StageStore(spark, f"{scratch}/run")
    for stop in run.PURCHASE_STAGES:
        with pytest.raises(run.StageStop):
            run.purchase_run(spark, folder, store, stop_after=stop)
        assert stop in store.completed()
    resumed = run.purchase_run(spark, folder, store)
    expected = purchases.group_sum(spark, folder)
    assert sorted(resumed.collect()) == sorted(expected.collect())
    # One snapshot per stage: resuming never recomputed a finished stage.
    for stage in run.PURCHASE_STAGES:
        assert len(os.listdir(f"{scratch}/run/{stage}")) == 1


def test_budget_run_writes_reports_and_alerts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    summary = {r.output: r.rows for r in run.budget_run(spark, folder, scratch).collect()}
    assert {"direct_report", "street_report", "consolidated_report"} <= summary.keys()
    assert all(v > 0 for v in summary.values())
    # Every extract file of these tables is in the manifest, so the written
    # reports hold exactly the rows of the report queries.
    assert summary["direct_report"] == direct.direct_report(spark, folder).count()
    assert summary["street_report"] == street.street_report(spark, folder).count()
    assert summary["consolidated_report"] == consolidated.consolidated_report(spark, folder).count()
    # A second run over the same landed files resumes from the same stage
    # snapshots and writes the same outputs into a new folder.
    again = {r.output: r.rows for r in run.budget_run(spark, folder, os.path.join(scratch, "second")).collect()}
    assert again == summary
    key = input_key([spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in run.RUN_TABLES])
    stages = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"budget-stages-{key}")
    assert len(os.listdir(os.path.join(stages, "summed_compra"))) == 1


def test_budget_run_fails_without_a_feed(spark, data_root, scratch):
    folder = os.path.join(scratch, "tables")
    src = os.path.join(data_root, "sf0.001")
    os.makedirs(folder)
    for t in ("purchases", "direct_sales", "street_sales", "lookup_sheet"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), folder)
    landing = pq.read_table(os.path.join(src, "landing_files.parquet"))
    keep = [("calle" not in p) for p in landing.column("file_path").to_pylist()]
    pq.write_table(landing.filter(pa.array(keep)), os.path.join(folder, "landing_files.parquet"))
    with pytest.raises(Exception, match="calle"):
        run.budget_run(spark, folder, scratch)


def test_ingest_stream_survives_restarts_and_order(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = pq.read_table(os.path.join(src, "landing_files.parquet"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for t in ("purchases", "direct_sales", "street_sales"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), folder)
    n = landing.num_rows
    # Uploads arrive in reverse order, in two parts, with a restart between.
    rev = landing.take(list(range(n - 1, -1, -1)))
    pq.write_table(rev.slice(0, n // 2), os.path.join(folder, "landing_files.parquet"))
    root = os.path.join(scratch, "ingest")
    ingest.ingest(spark, folder, folder, root)
    pq.write_table(rev.slice(n // 2), os.path.join(folder, "landing_files-part2.parquet"))
    ingest.ingest(spark, folder, folder, root)
    ingest.ingest(spark, folder, folder, root)
    got = sorted(tuple(r) for r in ingest.upload_summary(spark, root).select("file_path", "feed", "last_received_at", "uploads").collect())
    want = sorted(tuple(r) for r in route_files(spark, src).collect())
    assert got == want
    lines = ingest.current_lines(spark, root, "compra")
    assert lines.select("src_file", "src_line").distinct().count() == spark.read.parquet(
        os.path.join(src, "purchases.parquet")
    ).select("src_file", "src_line").distinct().count()


def test_running_totals_count_each_line_once(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "purchases.parquet"))
    folder = os.path.join(scratch, "purchases")
    os.makedirs(folder)
    n = table.num_rows
    pq.write_table(table.slice(0, 2 * n // 3), os.path.join(folder, "purchases.parquet"))
    root = os.path.join(scratch, "totals")
    before = spark.conf.get(totals.STATE_STORE, None)
    totals.run_totals(spark, folder, root)
    assert spark.conf.get(totals.STATE_STORE, None) == before
    # The second part repeats lines already counted.
    pq.write_table(table.slice(n // 3), os.path.join(folder, "purchases-part2.parquet"))
    totals.run_totals(spark, folder, root)
    got = sorted(tuple(r) for r in totals.current_totals(spark, root).collect())
    want = sorted(tuple(r) for r in totals.running_totals_stream(spark, src).collect())
    assert got == want


def _as_folders(src, folder, tables):
    """Copies of tables, each stored as a folder of two part files."""
    for t in tables:
        os.makedirs(os.path.join(folder, f"{t}.parquet"))
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, os.path.join(folder, f"{t}.parquet", f"part-{i}.parquet"))


def test_ingest_stream_reads_tables_stored_as_folders(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _as_folders(src, scratch, ("landing_files", "purchases", "direct_sales", "street_sales"))
    got = sorted(tuple(r) for r in ingest.ingest_new_files_stream(spark, scratch).collect())
    assert got == sorted(tuple(r) for r in ingest.ingest_new_files_stream(spark, src).collect()) and got


def test_running_totals_read_a_table_stored_as_a_folder(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    _as_folders(src, scratch, ("purchases",))
    got = sorted(tuple(r) for r in totals.running_totals_stream(spark, scratch).collect())
    assert got == sorted(tuple(r) for r in totals.running_totals_stream(spark, src).collect()) and got


def _write_feed_files(spark, folder, spec, root, encoding):
    """Write an extract table back out as one ';'-delimited file per source
    file under ``root``, each line once, as the source system produces them."""
    table = spark.read.parquet(os.path.join(folder, f"{spec.table}.parquet")).dropDuplicates(["src_file", "src_line"])
    rows = table.orderBy("src_file", "src_line").collect()
    files = {}
    for r in rows:
        files.setdefault(r.src_file, []).append(";".join("" if r[c] is None else r[c] for c in spec.columns))
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding=encoding, errors="replace") as fh:
            fh.write("\n".join(lines) + "\n")
    return table


def test_landing_folder_reads_like_the_tables(spark, data_root, scratch):
    from ventaflow.sources.landing import read_landed_feed
    from ventaflow.spec import DIRECT, PURCHASES, STREET

    folder = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "landing")
    for spec in (PURCHASES, STREET):
        _write_feed_files(spark, folder, spec, root, "utf-8")
    _write_feed_files(spark, folder, DIRECT, root, "latin-1")
    # Decoys the routing rule leaves out: wrong case, or not csv/txt.
    os.makedirs(os.path.join(root, "entrada", "2026-09"), exist_ok=True)
    with open(os.path.join(root, "entrada", "2026-09", "Compra_anterior.csv"), "w") as fh:
        fh.write("x;y\n1;2\n")
    with open(os.path.join(root, "entrada", "2026-09", "extracto_compra_notas.xlsx"), "wb") as fh:
        fh.write(b"PK\x03\x04 not a text file")
    for spec in (PURCHASES, STREET, DIRECT):
        got = load_extract(read_landed_feed(spark, root, spec), spec)
        prefix_len = len("file:" + root + "/")
        got = got.withColumn("src_file", F.expr(f"substring(src_file, {prefix_len + 1})"))
        want = load_extract(spark.read.parquet(os.path.join(folder, f"{spec.table}.parquet")), spec)
        # A text file cannot tell an empty cell from a missing one: both read as missing.
        want = want.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in want.dtypes])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_delimited_lines_with_windows_line_endings(spark, scratch):
    from ventaflow.spec import STREET

    # Made-up street extract: title line, header line, three data lines,
    # CRLF endings and no newline after the last line.
    header = ";".join(STREET.columns)
    rows = [
        f"T;Tradicional;TD;Tiendas;TG;Tienda Mixta;{100 + i};Lacteos;Quesos;Quesos Light;Linea Oro;Marca;3;1.000;0;-{i}"
        for i in range(3)
    ]
    path = os.path.join(scratch, "extracto_calle_crlf.csv")
    with open(path, "wb") as fh:
        fh.write("\r\n".join(["Informe - Calle", header, *rows]).encode("utf-8"))
    raw = read_delimited_lines(spark, scratch, STREET.columns)
    loaded = load_extract(raw, STREET).orderBy("src_line").collect()
    assert [r.src_line for r in loaded] == [3, 4, 5]
    assert [r.cod_agente_comercial for r in loaded] == [100, 101, 102]
    assert [r.venta_nta_acum_anio_anterior for r in loaded] == [0, -1, -2]
    assert all("\r" not in (r.marca or "") for r in loaded)


@pytest.mark.parametrize(("name", "feeds"), [("street", {"calle"}), ("direct", {"directa"}), ("current-year", {"compra", "calle"})])
def test_command_line_writes_a_report_with_its_alerts(spark, data_root, scratch, name, feeds):
    from ventaflow.__main__ import main

    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, name)
    main(["report", name, folder, out])
    assert read_delimited(spark, out).count() == run.REPORTS[name][0](spark, folder).count()
    alerts = read_delimited(spark, f"{out}-alerts", sep=";")
    assert {r.feed for r in alerts.select("feed").distinct().collect()} == feeds


def _fingerprint_tables(folder, target, lines=None):
    os.makedirs(target, exist_ok=True)
    for t in ("purchases", "lookup_sheet"):
        shutil.copyfile(os.path.join(folder, f"{t}.parquet"), os.path.join(target, f"{t}.parquet"))
    if lines:
        pq.write_table(pq.read_table(os.path.join(folder, "purchases.parquet")).slice(0, lines), os.path.join(target, "purchases.parquet"))


def test_resuming_sees_new_lines(spark, data_root, scratch):
    folder, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "growing")
    _fingerprint_tables(folder, target, lines=100)
    few = run.resume_after_stop(spark, target).count()
    _fingerprint_tables(folder, target)
    spark.catalog.refreshByPath(target)
    got = run.resume_after_stop(spark, target)
    assert got.count() == purchases.group_sum(spark, target).count() > few
    assert run.resume_after_stop(spark, target).inputFiles() == got.inputFiles()


def test_a_run_from_text_files_gives_the_reports_of_the_tables(spark, data_root, scratch):
    from ventaflow.spec import LOOKUP_SHEET_COLUMNS

    folder, root = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "csv-landing")
    lines = spark.read.parquet(os.path.join(folder, "upload_lines.parquet"))
    latest = {}
    for r in lines.collect():
        latest.setdefault(r.file_path, {}).setdefault(r.received_at, {})[r.line_no] = r.line or ""
    for path, uploads in latest.items():
        text = uploads[max(uploads)]
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        encoding = "latin-1" if "directa" in path else "utf-8"
        with open(os.path.join(root, path), "w", encoding=encoding, errors="replace") as fh:
            fh.write("".join(text[i] + "\n" for i in sorted(text)))
    assert len(LOOKUP_SHEET_COLUMNS) == 61
    from_text = {r.output: r.rows for r in run.run_landing_folder(spark, root, scratch).collect()}
    again = {r.output: r.path for r in run.run_landing_folder(spark, root, scratch).collect()}
    assert len({os.path.dirname(p) for p in again.values()}) == 1  # the second run completes the first
    want = run.run_from_landed_files(spark, folder)
    assert from_text["consolidated_report"] == want.count() > 0


def test_cells_of_a_line(spark):
    from ventaflow.sources.extracts import split_cells

    # Made-up lines with quotes, separators, blanks and an unclosed quote.
    lines = ['a;;"b;""c""";', ";", "", 'x"y;z', '"open;1', '"a"b;c', '"";1']
    want = [["a", None, 'b;"c"', None], [None, None], [None], ['x"y', "z"], None, None, [None, "1"]]
    cells, closed = split_cells(F.col("line"))
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string").orderBy("n").select(cells.alias("cells"), closed.alias("closed"))
    assert [r.cells if r.closed else None for r in rows.collect()] == want


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    from ventaflow import session

    class Conf:
        def __init__(self, master):
            self.known = {"spark.master": master}

        def get(self, key, default=None):
            return self.known.get(key, default)

    class Session:
        conf = Conf("yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())


@pytest.mark.parametrize("feed", ["compra", "directa", "calle"])
def test_a_run_alerts_once_for_copies_of_a_line(spark, data_root, feed):
    folder, spec = os.path.join(data_root, "sf0.001"), FEEDS[feed]
    once = run.enriched_lines(common.lines(spark, folder, spec).distinct(), spec, common.lookups(spark, folder))
    sums = {"compra": purchases.groups_of_lines, "directa": direct.groups_of_lines}
    found = {"compra": run.purchase_alerts, "directa": run.direct_alerts, "calle": run.street_alerts}[feed]
    want, got = [
        sorted(map(str, found(*([lines, sums[feed](lines)] if feed in sums else [lines])).collect()))
        for lines in (once, once.unionByName(once))
    ]
    assert got == want and len(want) == len(set(want)) > 0
