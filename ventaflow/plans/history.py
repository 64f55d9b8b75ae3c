"""Sales as they stood: lines enriched with the lookup sheet of their time, totals
kept current, upload by upload, from each file's own sums, and what corrected
files changed in the consolidated report."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, clean_code, null_tokens
from ventaflow.operators.enrich import normalize_products, recode_agents
from ventaflow.operators.lookup import sized_broadcast
from ventaflow.plans import consolidated, purchases, street
from ventaflow.plans.common import Lookups
from ventaflow.session import input_key, materialize, shared_dir, suit_sales_lines
from ventaflow.sources import lookup_sheet, uploads
from ventaflow.sources.extracts import load_lines
from ventaflow.sources.landing import feeds_of, require_feeds
from ventaflow.sources.snapshots import StageStore
from ventaflow.sources.tables import read_table
from ventaflow.spec import ACTUAL, BUDGET, FEEDS, MEASURES, PRIOR, PRODUCT, PURCHASES, STREET

UPLOAD = ("file_path", "received_at")
SHEET_TIME = "sheet_received_at"
REJECTED = ("feed", *UPLOAD, "line_no", "reason")
GROUP = ("feed", "oficina_venta", "cod_agente", *PRODUCT, "mes")
SUMS = {"sum_venta_actual": ACTUAL, "sum_venta_ppto": BUDGET, "sum_venta_anterior": PRIOR}


def agent_code() -> Column:
    """A sales line's agent, whatever its feed calls the column; direct sales have none."""
    return clean_code(F.coalesce("cod_agente", "cod_agente_comercial"))


def in_force(times: DataFrame, sheets: DataFrame) -> DataFrame:
    """For each ``received_at`` of ``times`` the last one of ``sheets`` up to then, or the earliest sheet.

    Times are put in order within their day, and one row per day carries the last
    sheet on to later days, so no range join is needed and no task gets all times.
    """
    day = F.date_trunc("day", "received_at")
    marks = times.select("received_at", F.lit(None).cast("timestamp").alias("sheet")).unionByName(
        sheets.select("received_at", F.col("received_at").alias("sheet"))
    )
    marks = marks.groupBy("received_at").agg(F.max("sheet").alias("sheet")).withColumn("day", day)
    every, before = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy("day").agg(F.max("sheet").alias("last"), F.min("sheet").alias("first"))
    days = days.select("day", F.coalesce(F.max("last").over(before), F.min("first").over(every)).alias("carried"))
    that_day = F.max("sheet").over(Window.partitionBy("day").orderBy("received_at"))
    return marks.withColumn("sheet", that_day).join(days, "day").select("received_at", F.coalesce("sheet", "carried").alias(SHEET_TIME))


def enrich_as_received(lines: DataFrame) -> DataFrame:
    """The latest upload's sales lines of each path, enriched with the lookup sheet valid at the time of that upload.

    Every upload of the lookup sheet is a sheet of its own; of several received at
    once, the smallest path counts. Without any, the run fails. Lines that can't
    be read are written beside the result, under the shared folder.
    """
    is_sheet = F.array_contains(feeds_of(F.col("file_path")), uploads.SHEET_FEED)
    sheet_lines = lines.where(is_sheet)
    sheets = sheet_lines.groupBy("received_at").agg(F.min("file_path").alias("file_path"))
    require_feeds(sheets.select(F.lit(uploads.SHEET_FEED).alias("feed")), (uploads.SHEET_FEED,))
    sheets = materialize(sheets, "sheets-received")
    sheet_lines = sheet_lines.join(sized_broadcast(sheets), list(UPLOAD), "left_semi")
    cells = materialize(uploads.sheet_table(sheet_lines, ["received_at"]).withColumnRenamed("received_at", SHEET_TIME), "sheet-versions")

    latest = uploads.latest_uploads(lines.where(F.size(uploads.sales_feeds("file_path")) > 0))
    sales = uploads.sales_lines(latest)
    bad = sales.where(F.col("reason").isNotNull()).select(*REJECTED).distinct()
    materialize(bad.unionByName(uploads.rejected_lines(sheet_lines, ()), allowMissingColumns=True), "rejected-lines")

    sales = sales.where(F.col("reason").isNull()).select(
        "feed", F.col("file_path").alias("src_file"), F.col("line_no").alias("src_line"), "received_at",
        agent_code().alias("cod_agente"), *[null_tokens(p).alias(p) for p in PRODUCT],
    ).distinct()
    sales = sales.join(sized_broadcast(in_force(latest.select("received_at").distinct(), sheets)), "received_at")
    sales = normalize_products(sales, lookup_sheet.products(cells, [SHEET_TIME]), also=[SHEET_TIME])
    sales = recode_agents(sales, lookup_sheet.agent_recodes(cells, [SHEET_TIME]), "cod_agente", also=[SHEET_TIME])
    return sales.select("feed", "src_file", "src_line", "received_at", SHEET_TIME, "cod_agente", *PRODUCT)


def file_sums(sales: DataFrame) -> DataFrame:
    """Lines and sums of every upload by group; null is a key value like any other."""
    codes = {"cod_agente": agent_code(), "mes": clean_code("mes")}
    keys = [codes.get(k, F.col(k) if k == "feed" else null_tokens(k)).alias(k) for k in GROUP]
    lines = sales.select(*UPLOAD, "line_no", *keys, *[F.coalesce(clean_amount(m), F.lit(0)).alias(m) for m in MEASURES]).distinct()
    sums = [F.sum(F.col(m).cast("decimal(20,0)")).cast("decimal(38,0)").alias(s) for s, m in SUMS.items()]
    return lines.groupBy(*UPLOAD, *GROUP).agg(F.count(F.lit(1)).alias("lines"), *sums)


def refresh(lines: DataFrame, store: StageStore) -> DataFrame:
    """Take uploads that ``store`` doesn't know yet into its sums, and return how all totals stood after each upload.

    The store keeps every upload's sums by group, so only new uploads are parsed; a
    line table partitioned by upload is read for these alone. The list of uploads
    is written last: a run that stopped before it is simply done again. Rejected
    lines lie beside the sums.
    """
    def kept(kind: str) -> DataFrame | None:
        done = store.completed()
        batches = [stage.split("-", 1)[1] for stage in done if stage.startswith("uploads-")]
        return reduce(DataFrame.unionByName, [store.spark.read.parquet(done[f"{kind}-{b}"]) for b in batches]) if batches else None

    new, known = lines.where(F.size(uploads.sales_feeds("file_path")) > 0).select(*UPLOAD).distinct(), kept("uploads")
    new = materialize(new if known is None else new.join(known, list(UPLOAD), "left_anti"), "new-uploads")
    if known is None or not new.isEmpty():
        batch = uuid.uuid4().hex[:12]
        sales = uploads.sales_lines(lines.join(sized_broadcast(new), list(UPLOAD), "left_semi"))
        store.write(f"rejected-{batch}", sales.where(F.col("reason").isNotNull()).select(*REJECTED).distinct())
        store.write(f"sums-{batch}", file_sums(sales.where(F.col("reason").isNull())))
        store.write(f"uploads-{batch}", new)
    return totals_over_time(kept("sums"), kept("uploads"))


def totals_over_time(sums: DataFrame, received: DataFrame) -> DataFrame:
    """Totals of each group after every upload that holds it or replaces a version that did.

    An upload's sums count from its time on and are taken back when the path's next
    upload arrives."""
    measures = ["lines", *SUMS]
    following = F.lead("received_at").over(Window.partitionBy("file_path").orderBy("received_at"))
    dated = sums.join(sized_broadcast(received.withColumn("replaced_at", following)), list(UPLOAD))

    def change(at: str, sign: int):
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))

    changes = dated.select(*GROUP, *measures, F.explode(F.array(change("received_at", 1), change("replaced_at", -1))).alias("c"))
    changes = changes.where(F.col("c.at").isNotNull()).groupBy(F.col("c.at").alias("received_at"), *GROUP).agg(
        *[F.sum(F.col(m) * F.col("c.sign")).alias(m) for m in measures]
    )
    so_far = Window.partitionBy(*GROUP).orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
    totals = {m: F.sum(m).over(so_far).cast("bigint" if m == "lines" else "decimal(38,0)") for m in measures}
    return changes.select("received_at", *GROUP, *[t.alias(m) for m, t in totals.items()])


def report_of(lines: DataFrame) -> DataFrame:
    """The consolidated report over one upload of each path."""
    lookups = Lookups(uploads.sheet_table(lines))
    bought, sold = [load_lines(uploads.feed_table(lines, spec), spec) for spec in (PURCHASES, STREET)]
    return consolidated.consolidated(purchases.groups_of_lines(purchases.enrich(bought, lookups)), street.enrich(sold, lookups))


def changes_by_corrections(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """What repeated uploads changed in the consolidated report: the first upload of each path against the latest.

    A row counts as changed where a measure differs by more than ``tolerance``.
    Without a file for each feed the run fails; lines that can't be read are
    written under the shared folder.
    """
    suit_sales_lines(lines.sparkSession)
    require_feeds(lines.select(F.explode(feeds_of(F.col("file_path"))).alias("feed")), (*FEEDS, uploads.SHEET_FEED))
    first, latest = [materialize(pick(lines), "landed-lines") for pick in (uploads.first_uploads, uploads.latest_uploads)]
    materialize(uploads.rejected_lines(first.unionByName(latest), tuple(FEEDS.values())), "rejected-lines")
    key = [*consolidated.SPLIT_GROUP, "tipologia"]

    def side(rows: DataFrame, when: str) -> DataFrame:
        amounts = [F.col(m).alias(f"{m}_{when}") for m in consolidated.REPORT_MEASURES]
        return report_of(rows).select(*key, *amounts, F.lit(True).alias(f"in_{when}"))

    both = side(first, "before").join(side(latest, "after"), key, "full")
    amounts = [f"{m}_{when}" for m in consolidated.REPORT_MEASURES for when in ("before", "after")]
    both = both.withColumns({a: F.coalesce(a, F.lit(0.0)) for a in amounts})
    moved = [F.abs(F.col(f"{m}_after") - F.col(f"{m}_before")) > tolerance for m in consolidated.REPORT_MEASURES]
    change = F.when(F.col("in_before").isNull(), "nueva").when(F.col("in_after").isNull(), "eliminada").otherwise("cambiada")
    return both.where(reduce(Column.__or__, moved)).select(*key, change.alias("change"), *amounts)


# ---- queries ---------------------------------------------------------------


def lines_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sales line, enriched with the lookup sheet of its time."""
    return enrich_as_received(read_table(spark, folder, "upload_lines"))


def refresh_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """How sales totals stood after each upload; a rerun on an unchanged table reads the kept sums."""
    lines = read_table(spark, folder, "upload_lines")
    return refresh(lines, StageStore(spark, f"{shared_dir(spark)}/file-sums-{input_key([lines])}"))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the consolidated report that corrected files made new, changed or removed."""
    return changes_by_corrections(read_table(spark, folder, "upload_lines"))
