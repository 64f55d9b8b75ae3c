"""Alerts of the three reports, line by line, and a run that writes every report
with its alerts and can be stopped by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.predicates import contains_any
from ventaflow.operators import aggregate as agg
from ventaflow.operators import allocate as alloc
from ventaflow.operators.quality import null_columns
from ventaflow.plans import consolidated, direct, purchases, street
from ventaflow.plans.audit import unmapped_bundle
from ventaflow.plans.common import lines, lookups
from ventaflow.session import materialize, new_run_dir
from ventaflow.sources.files import write_delimited, written_rows
from ventaflow.spec import (
    ACTUAL,
    DIRECT,
    DIRECT_GROUP,
    DIRECT_LEVELS,
    LINE_KEY,
    MEASURES,
    PRIOR,
    PURCHASE_GROUP,
    PURCHASE_LEVELS,
    PURCHASES,
    STREET,
    UNASSIGNED,
)

#: What the alerts need of a line besides its enriched columns.
EXTRA = ("loaded_sub_categoria", "mapped")
ALLOCATED = {"sum_venta_actual": ACTUAL, "sum_venta_anterior": PRIOR}


class AlertsFound(RuntimeError):
    """Stops a run that must not report on data with alerts."""


def with_loaded_bundle(loaded: DataFrame) -> DataFrame:
    """Keeps the loaded sub-category beside the one that enrichment may replace."""
    return loaded.withColumn("loaded_sub_categoria", F.col("sub_categoria"))


def line_alerts(lines: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """Alerts that a line shows by itself: missing values, and a bundle without a product mapping.

    ``lines`` may hold copies. A copy has the same alerts, so only these are shuffled to keep each once."""
    def alert(failed, description: str, detail):
        return F.when(failed, F.struct(F.lit(description).alias("description"), detail.alias("detail")))

    missing = null_columns(columns)
    found = F.array(
        alert(F.size(missing) > 0, "valor faltante", F.array_join(missing, ",")),
        alert(unmapped_bundle(), "amarre sin homologar", F.col("loaded_sub_categoria")),
    )
    lines = agg.drop_all_zero(lines, MEASURES)
    return lines.select(F.lit(feed).alias("feed"), *LINE_KEY, F.explode(F.array_compact(found)).alias("a")).select("feed", *LINE_KEY, "a.*").distinct()


def stuck_lines(lines: DataFrame, groups: DataFrame, feed: str, keys: Sequence[str], levels: Sequence[Sequence[str]]) -> DataFrame:
    """Lines of groups whose unassigned amount finds no recipient at any level, once per measure concerned.

    ``groups`` are the sums of ``lines``, which may hold copies."""
    lines = agg.drop_all_zero(lines, MEASURES)
    groups = groups.withColumns({f"role_{s}": alloc.role(s) for s in ALLOCATED})
    factors = alloc.level_factors(groups, levels, [(s, f"role_{s}") for s in ALLOCATED])
    factors = factors.select(*levels[0], *[F.col(f"level_{i}").alias(f"level_{s}") for i, s in enumerate(ALLOCATED)])
    stuck = [F.when((F.col(f"role_{s}") == alloc.POOL) & F.col(f"level_{s}").isNull(), F.lit(s)) for s in ALLOCATED]
    groups = groups.join(factors, list(levels[0])).select(*keys, F.array_compact(F.array(*stuck)).alias("measures"))
    unassigned = lines.where(contains_any("categoria", [UNASSIGNED])).select(*LINE_KEY, *keys)
    found = unassigned.join(groups.where(F.size("measures") > 0), list(keys))
    return found.select(
        F.lit(feed).alias("feed"), *LINE_KEY, F.lit("sin receptor").alias("description"), F.explode("measures").alias("detail")
    ).distinct()


def _direct_sales(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Enriched direct sales lines, which may hold copies, and their groups."""
    loaded = with_loaded_bundle(lines(spark, folder, DIRECT))
    enriched = materialize(direct.enrich(loaded, lookups(spark, folder), EXTRA), "enriched-direct")
    return enriched, materialize(direct.groups_of_lines(enriched), "direct-groups")


def alerts_of_direct_sales(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    own = line_alerts(enriched, DIRECT.feed, direct.ENRICHED_COLUMNS)
    groups = groups.withColumnsRenamed(dict(zip(("v_cur", "v_prev"), ALLOCATED)))
    return own.unionByName(stuck_lines(enriched, groups, DIRECT.feed, DIRECT_GROUP, DIRECT_LEVELS))


def alerts_of_purchases(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    own = line_alerts(enriched, PURCHASES.feed, [*LINE_KEY, *PURCHASES.columns])
    return own.unionByName(stuck_lines(enriched, groups, PURCHASES.feed, PURCHASE_GROUP, PURCHASE_LEVELS))


def write_all(spark: SparkSession, folder: str, out: str, stop_on_alerts: bool = False) -> DataFrame:
    """Write the three reports and their alert files into the new folder ``out``; the rows of each, read back.

    Alerts are written first. With ``stop_on_alerts`` any alert ends the run there
    (``AlertsFound``), before a report is written."""
    lk = lookups(spark, folder)
    directa, direct_groups = _direct_sales(spark, folder)
    calle = materialize(street.enrich(with_loaded_bundle(lines(spark, folder, STREET)), lk, EXTRA), "enriched-street")
    compra = materialize(purchases.enrich(with_loaded_bundle(lines(spark, folder, PURCHASES)), lk), "enriched-purchases")
    purchase_groups = materialize(purchases.groups_of_lines(compra), "purchase-groups")
    alerts = {
        "directa_alerts": alerts_of_direct_sales(directa, direct_groups),
        "calle_alerts": line_alerts(calle, STREET.feed, street.ENRICHED_COLUMNS),
        "compra_alerts": alerts_of_purchases(compra, purchase_groups),
    }
    reports = {
        "directa": direct.report_of_groups(direct_groups),
        "calle": street.report(calle),
        "compra": consolidated.consolidated(purchase_groups, calle),
    }

    def write(name: str, df: DataFrame, sep: str) -> tuple[str, int]:
        write_delimited(df, f"{out}/{name}", sep)
        return name, written_rows(spark, f"{out}/{name}", df.columns, sep).first()["rows"]

    counts = [write(name, df, ";") for name, df in alerts.items()]
    if stop_on_alerts and any(rows for _, rows in counts):
        found = ", ".join(f"{name}: {rows}" for name, rows in counts)
        raise AlertsFound(f"no report written because of alerts ({found}), see {out}")
    counts += [write(name, df, ",") for name, df in reports.items()]
    return spark.createDataFrame(counts, "output string, rows bigint")


# ---- queries ---------------------------------------------------------------


def direct_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts of the direct sales report, by line."""
    return alerts_of_direct_sales(*_direct_sales(spark, folder))


def budget_run_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each report and alert file that one run over the tables wrote."""
    return write_all(spark, folder, new_run_dir(spark, "all-outputs"))
