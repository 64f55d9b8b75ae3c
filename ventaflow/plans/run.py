"""Whole runs: the budget preparation run and the resumable purchases run.

A run routes the landed files to feeds, reads only the lines of each feed's
routed files, snapshots each stage in the shared folder (so later stages and
reports start from a committed table, not from the full lineage, and a
stopped run can resume), then writes the three reports and the alert files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators import aggregate as agg
from ventaflow.operators import allocate as alloc
from ventaflow.operators import quality
from ventaflow.operators.lookup import sized_broadcast
from ventaflow.plans import consolidated, direct, purchases, street
from ventaflow.plans.alerts import EXTRA, with_loaded_bundle
from ventaflow.plans.audit import unmapped_bundle
from ventaflow.plans.common import Lookups, lines, load_purchases, lookup_sheet, lookups
from ventaflow.session import input_key, new_run_dir, run_key, shared_dir, suit_sales_lines
from ventaflow.sources import uploads
from ventaflow.sources.extracts import load_lines
from ventaflow.sources.files import read_delimited, write_alerts, write_report
from ventaflow.sources.landing import feeds_of, require_feeds, route
from ventaflow.sources.snapshots import StageStore
from ventaflow.sources.tables import read_table
from ventaflow.spec import DIRECT, FEEDS, LINE_KEY, MEASURES, PURCHASE_GROUP, PURCHASE_LEVELS, PURCHASES, STREET, FeedSpec

NEEDED_FEEDS = ("compra", "directa", "calle", "driver")
ALERT_COLUMNS = ("feed", "src_file", "src_line", "description", "detail")


class StageStop(RuntimeError):
    """Raised to stop a run after a given stage (used to exercise resuming)."""


def routed_lines(raw: DataFrame, routed: DataFrame, feed: str) -> DataFrame:
    """Lines of ``raw`` whose file was routed to ``feed`` (a semi join with
    the small per-file routing table)."""
    files = routed.where(F.col("feed") == feed).select(F.col("file_path").alias("src_file")).distinct()
    return raw.join(sized_broadcast(files), "src_file", "left_semi")


def _alerts(df: DataFrame, feed: str, description: str, detail=None) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"),
        F.col("src_file") if "src_file" in df.columns else F.lit(None).cast("string").alias("src_file"),
        F.col("src_line") if "src_line" in df.columns else F.lit(None).cast("bigint").alias("src_line"),
        F.lit(description).alias("description"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _group_text(cols) -> F.Column:
    return F.concat_ws(" | ", *[F.col(c).cast("string") for c in cols])


def enriched_lines(lines: DataFrame, spec: FeedSpec, lk: Lookups) -> DataFrame:
    """Enriched lines of a feed with the loaded values that its alerts need; copies of a line stay.

    Sums drop the copies where they shuffle anyway, and alerts are few, so whole
    lines are never shuffled for it."""
    lines = with_loaded_bundle(lines)
    if spec is PURCHASES:
        return purchases.enrich(lines.withColumn("loaded_agente", F.col("agente")), lk)
    return (direct if spec is DIRECT else street).enrich(lines, lk, EXTRA)


def purchase_alerts(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    """Purchases alerts: missing values, unparseable amounts, unmapped
    bundles, lines left out of the grouping, and pools with no recipient."""
    loaded = ["loaded_agente" if c == "agente" else c for c in PURCHASES.columns]
    rules = {
        "valor faltante": quality.any_null([*LINE_KEY, *loaded]),
        "monto invalido": quality.any_null(MEASURES),
        "amarre sin homologar": unmapped_bundle(),
    }
    line_alerts = quality.collect_alerts(enriched, rules, LINE_KEY)
    out = line_alerts.select(
        F.lit("compra").alias("feed"), *LINE_KEY, "description", F.lit(None).cast("string").alias("detail")
    )
    left_out = agg.null_key_rows(agg.drop_all_zero(enriched, MEASURES), PURCHASE_GROUP, LINE_KEY)
    out = out.unionByName(_alerts(left_out, "compra", "clave de agrupacion nula", F.concat_ws(",", "null_columns"))).distinct()
    pools = alloc.pool_levels(purchases.classified(groups), PURCHASE_LEVELS).where(F.col("level").isNull())
    out = out.unionByName(_alerts(pools, "compra", "sin receptor", _group_text([*PURCHASE_GROUP, "v"])))
    return out


def direct_alerts(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    """Direct sales alerts: missing values, unmapped bundles, pools with no
    recipient and unparseable amounts."""
    nulls = quality.null_column_alerts(enriched, direct.ENRICHED_COLUMNS, LINE_KEY)
    out = _alerts(nulls, "directa", "valor faltante", F.concat_ws(",", "null_columns"))
    out = out.unionByName(_alerts(enriched.where(unmapped_bundle()), "directa", "amarre sin homologar"))
    out = out.unionByName(_alerts(enriched.where(quality.any_null(MEASURES)), "directa", "monto invalido")).distinct()
    pools = _group_text([*direct.DIRECT_GROUP, "measure", "v"])
    return out.unionByName(_alerts(direct.unallocated(groups), "directa", "sin receptor", pools))


def street_alerts(enriched: DataFrame) -> DataFrame:
    """Street sales alerts: missing values and unparseable amounts."""
    nulls = quality.null_column_alerts(enriched, street.ENRICHED_COLUMNS, LINE_KEY)
    out = _alerts(nulls, "calle", "valor faltante", F.concat_ws(",", "null_columns"))
    return out.unionByName(_alerts(enriched.where(quality.any_null(MEASURES)), "calle", "monto invalido")).distinct()


#: Each single report: its query and the feeds it is made from.
REPORTS = {
    "direct": (direct.direct_report, ("directa",)),
    "street": (street.street_report, ("calle",)),
    "consolidated": (consolidated.consolidated_report, ("compra", "calle")),
    "current-year": (consolidated.consolidated_current_year, ("compra", "calle")),
}


def write_single_report(spark: SparkSession, name: str, folder: str, out: str) -> str:
    """Write one report to ``out`` and the alerts of its feeds to a folder beside it, whose path is returned."""
    query, feeds = REPORTS[name]
    lk, alerts = lookups(spark, folder), None
    for feed in feeds:
        enriched = enriched_lines(lines(spark, folder, FEEDS[feed]), FEEDS[feed], lk)
        if feed == "compra":
            part = purchase_alerts(enriched, purchases.groups_of_lines(enriched))
        elif feed == "directa":
            part = direct_alerts(enriched, direct.groups_of_lines(enriched))
        else:
            part = street_alerts(enriched)
        alerts = part if alerts is None else alerts.unionByName(part)
    write_report(query(spark, folder), out)
    alert_path = f"{out.rstrip('/')}-alerts"
    write_alerts(alerts.select(*ALERT_COLUMNS), alert_path)
    return alert_path


RUN_TABLES = ("landing_files", "lookup_sheet", PURCHASES.table, DIRECT.table, STREET.table)


def budget_run(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Route the landed files, load the three extracts and the lookup sheet,
    and write the direct, street and consolidated reports plus alert files.
    Returns one row per written output with its row count, read back from the
    files.

    Stage snapshots live under the shared folder, keyed by the input files: a
    run that stopped part-way is completed by running it again, and changed
    inputs start afresh. Each call writes into a new folder under ``out_root``
    what no earlier call over the same inputs has completed there."""
    routed = route(read_table(spark, folder, "landing_files"))
    require_feeds(routed, NEEDED_FEEDS)
    raw = {s.feed: routed_lines(read_table(spark, folder, s.table), routed, s.feed) for s in (PURCHASES, DIRECT, STREET)}
    key = input_key([read_table(spark, folder, t) for t in RUN_TABLES])
    return write_run(spark, raw, lookup_sheet(spark, folder), key, out_root)


def landed_run(spark: SparkSession, lines: DataFrame, key: str, out_root: str | None = None) -> DataFrame:
    """The same run from the text lines of uploaded files (see ``sources.uploads``).

    Only each path's latest upload counts. Lines that can't be read are written
    beside the reports. ``key`` names the inputs for resuming."""
    store = StageStore(spark, f"{shared_dir(spark)}/landed-lines-{key}")
    lines = store.run_stage("latest", lambda: uploads.latest_uploads(lines))
    require_feeds(lines.select(F.explode(feeds_of(F.col("file_path"))).alias("feed")), NEEDED_FEEDS)
    specs = (PURCHASES, DIRECT, STREET)
    raw = {spec.feed: uploads.feed_table(lines, spec) for spec in specs}
    return write_run(spark, raw, uploads.sheet_table(lines), key, out_root, uploads.rejected_lines(lines, specs))


def run_landing_folder(spark: SparkSession, landing_root: str, out_root: str | None = None) -> DataFrame:
    """The whole run straight from a folder of landed text files."""
    key = input_key([spark.read.option("recursiveFileLookup", "true").text(landing_root)])
    return landed_run(spark, uploads.read_uploads(spark, landing_root), key, out_root)


def run_from_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated report of a whole run over the lines of uploaded files."""
    lines = read_table(spark, folder, "upload_lines")
    key = input_key([lines])
    landed_run(spark, lines, key)
    stages = StageStore(spark, f"{shared_dir(spark)}/budget-stages-{key}")
    return consolidated.consolidated(stages.read("summed_compra"), stages.read("enriched_calle"))


def write_run(
    spark: SparkSession, raw: dict[str, DataFrame], sheet: DataFrame, key: str, out_root: str | None, rejected: DataFrame | None = None
) -> DataFrame:
    """Load, enrich, allocate and consolidate raw lines by feed, and write every output."""
    out = f"{out_root.rstrip('/')}/budget-run-{uuid.uuid4().hex[:12]}" if out_root else new_run_dir(spark, "budget-run")
    place = run_key(out_root or out)
    store = StageStore(spark, f"{shared_dir(spark)}/budget-stages-{key}")
    lk = Lookups(sheet)

    def enriched(spec):
        return store.run_stage(f"enriched_{spec.feed}", lambda: enriched_lines(load_lines(raw[spec.feed], spec), spec, lk))

    def written(name, df, write):
        return store.run_output(f"{name}-{place}", f"{out}/{name}", lambda path: write(df, path))

    suit_sales_lines(spark)
    enriched_p, enriched_d, enriched_s = map(enriched, (PURCHASES, DIRECT, STREET))
    groups = store.run_stage("summed_compra", lambda: purchases.groups_of_lines(enriched_p))
    direct_groups = store.run_stage("summed_directa", lambda: direct.groups_of_lines(enriched_d))

    outputs = {
        "direct_report": direct.report_of_groups(direct_groups),
        "street_report": street.report(enriched_s),
        "consolidated_report": consolidated.consolidated(groups, enriched_s),
    }
    paths = {name: written(name, df, write_report) for name, df in outputs.items()}
    if rejected is not None:
        written("rejected_lines", rejected, write_alerts)

    alerts = purchase_alerts(enriched_p, groups)
    alerts = alerts.unionByName(direct_alerts(enriched_d, direct_groups))
    alerts = alerts.unionByName(street_alerts(enriched_s))
    alert_path = written("alerts", alerts.select(*ALERT_COLUMNS), write_alerts)

    summary = None
    for name, path in paths.items():
        part = read_delimited(spark, path).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    a = read_delimited(spark, alert_path, sep=";").groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
    a = a.select(F.concat(F.lit("alerts_"), F.col("feed")).alias("output"), F.lit(alert_path).alias("path"), "rows")
    return summary.unionByName(a)


PURCHASE_STAGES = ("loaded", "enriched", "summed")


def purchase_run(
    spark: SparkSession, folder: str, store: StageStore, stop_after: str | None = None
) -> DataFrame:
    """Purchases stages with a snapshot after each; resumes after the last
    committed stage. ``stop_after`` stops the run right after that stage's
    snapshot, as an interrupted run would."""
    done = store.completed()
    if "summed" in done:
        return spark.read.parquet(done["summed"])
    if "enriched" in done:
        enriched = spark.read.parquet(done["enriched"])
    else:
        if "loaded" in done:
            loaded = spark.read.parquet(done["loaded"])
        else:
            loaded = store.write("loaded", load_purchases(spark, folder))
            if stop_after == "loaded":
                raise StageStop("stopped after loaded")
        enriched = store.write("enriched", purchases.enrich(loaded, lookups(spark, folder)))
        if stop_after == "enriched":
            raise StageStop("stopped after enriched")
    summed = store.write("summed", purchases.groups(enriched))
    if stop_after == "summed":
        raise StageStop("stopped after summed")
    return summed


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase groups, computed through snapshotted stages; a rerun on
    unchanged tables resumes from the last committed stage."""
    key = input_key([read_table(spark, folder, t) for t in (PURCHASES.table, "lookup_sheet")])
    store = StageStore(spark, f"{shared_dir(spark)}/purchases-run-{key}")
    return purchase_run(spark, folder, store)


# ---- DuckDB statement of what resume_after_stop returns ------------------

RESUME_AFTER_STOP_SQL = purchases.GROUP_SUM_SQL
