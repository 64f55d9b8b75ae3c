"""Consolidation: purchases split across shop types by each distributor's
street sell-out mix, with channel attributes attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators import aggregate as agg
from ventaflow.operators import consolidate as cons
from ventaflow.operators.quality import reconcile
from ventaflow.plans import purchases as purch
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans import street
from ventaflow.spec import (
    ACTUAL,
    BUDGET,
    DEFAULT_SHOP_TYPE,
    MEASURES,
    PERMISSIBLE_DIFF_SHARE,
    PRIOR,
    PRODUCT,
)

K_PURCHASES = ("oficina_venta", "cod_agente", *PRODUCT)
K_STREET = ("oficina_venta", "cod_agente_comercial", *PRODUCT)
ON = dict(zip(K_PURCHASES, K_STREET))
ATTRIBUTES = ("canal", "sub_canal", "trans_canal", "trans_sub_canal", "trans_segmento")
SPLIT_GROUP = (*K_PURCHASES, "mes")
REPORT_MEASURES = ("ventas", "ventas_anterior", "ppto")
REPORT_COLUMNS = (*SPLIT_GROUP, "tipologia", *REPORT_MEASURES, *ATTRIBUTES)


def street_weights(enriched_street: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Clamped sell-out weights per office, agent, product and shop type; the lines may hold copies."""
    total = agg.exact_total(enriched_street, list(measures.values()))
    sums = agg.sum_lines(enriched_street, [*K_STREET, "tipologia"], measures, K_STREET, total)
    return cons.clamped_sums(sums, K_STREET, list(measures))


def attributes(enriched_street: DataFrame) -> DataFrame:
    """Channel attributes of each shop type from its first street line in
    file order, over lines not all zero."""
    rows = agg.drop_all_zero(enriched_street, MEASURES)
    return cons.first_attributes(rows, "tipologia", ATTRIBUTES, ["src_file", "src_line"])


def with_attributes(split: DataFrame, attrs: DataFrame) -> DataFrame:
    return split.join(attrs, "tipologia", "left")


def split_current(facts: DataFrame, weights: DataFrame, value: str) -> DataFrame:
    parts = [cons.Part(value, "weight", "ventas")]
    out = cons.split_by_weights(facts, weights, ON, "tipologia", parts, DEFAULT_SHOP_TYPE, SPLIT_GROUP)
    return out.where(F.col("ventas") != 0)


# ---- queries ---------------------------------------------------------------


def clamped_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Street sell-out weight per office, agent, product and shop type."""
    weights = street_weights(street.street_lines(spark, folder), {"weight": ACTUAL})
    return weights.withColumns({c: F.col(c).try_cast("bigint") for c in ("weight", "total_weight")})


def attach_first_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Channel attributes of each shop type from its first street line."""
    return attributes(street.street_lines(spark, folder))


def split_by_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Current-year purchase groups split across shop types by street mix."""
    facts = purch.purchase_groups(spark, folder).select(*SPLIT_GROUP, F.col("sum_venta_actual").alias("v"))
    weights = street_weights(street.street_lines(spark, folder), {"weight": ACTUAL})
    return split_current(facts, weights, "v")


def fallback_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per office, the current-year value sent to the default shop type."""
    facts = purch.purchase_groups(spark, folder).select(*SPLIT_GROUP, F.col("sum_venta_actual").alias("v"))
    weights = street_weights(street.street_lines(spark, folder), {"weight": ACTUAL})
    f = cons.fallback_flags(facts, weights, ON, "weight")
    g = f.groupBy("oficina_venta").agg(
        agg.whole_sum("v").alias("total"),
        agg.whole_sum(F.when(F.col("fallback"), F.col("v"))).alias("fallback"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count(F.when(F.col("fallback"), 1)).alias("rows_fallback"),
    )
    return g.select(
        "oficina_venta", "total", "fallback", "rows_total", "rows_fallback",
        F.when(F.col("total") != 0, F.col("fallback") / F.col("total")).alias("share"),
    )


def reconcile_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Per office: current-year total before and after the shop-type split."""
    groups = purch.purchase_groups(spark, folder)
    facts = groups.select(*SPLIT_GROUP, F.col("sum_venta_actual").alias("v"))
    weights = street_weights(street.street_lines(spark, folder), {"weight": ACTUAL})
    split = split_current(facts, weights, "v")
    return reconcile(
        groups, split, ["oficina_venta"], "sum_venta_actual", "ventas", rel_tolerance=PERMISSIBLE_DIFF_SHARE
    )


def consolidated_current_year(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated current-year purchases split by street mix, with attributes."""
    sold = street.street_lines(spark, folder)
    merged = purch.allocated_measures(purch.purchase_groups(spark, folder))
    facts = merged.select(*SPLIT_GROUP, "ventas")
    split = split_current(facts, street_weights(sold, {"weight": ACTUAL}), "ventas")
    out = with_attributes(split, attributes(sold))
    return out.select(*SPLIT_GROUP, "tipologia", "ventas", *ATTRIBUTES)


def by_shop_type(merged: DataFrame, enriched_street: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The three measures, each split by its own street mix, and the channel attributes of the shop types."""
    weights = street_weights(enriched_street, {"w_cur": ACTUAL, "w_prev": PRIOR, "w_bud": BUDGET})
    parts = [cons.Part(m, w, m) for m, w in zip(REPORT_MEASURES, ("w_cur", "w_prev", "w_bud"))]
    split = cons.split_by_weights(merged, weights, ON, "tipologia", parts, DEFAULT_SHOP_TYPE, SPLIT_GROUP)
    return split, attributes(enriched_street)


def consolidated(purchase_groups: DataFrame, enriched_street: DataFrame) -> DataFrame:
    """The consolidated report from purchase groups and enriched street lines.

    Current and prior year are allocated, budget rides along unallocated;
    each measure is split by the matching street measure's mix and falls back
    to the default shop type on its own. A row is kept where the current-year
    result is not 0; missing prior-year or budget results are 0.
    """
    split, attrs = by_shop_type(purch.allocated_measures(purchase_groups), enriched_street)
    return with_attributes(split.where(F.col("ventas") != 0), attrs).select(*REPORT_COLUMNS)


def consolidated_report(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated purchases with budget, split by street mix, with attributes."""
    return consolidated(purch.purchase_groups(spark, folder), street.street_lines(spark, folder))


# ---- DuckDB statements of what the queries above return ------------------

_ATTR = "canal, sub_canal, trans_canal, trans_sub_canal, trans_segmento"
CLAMPED_WEIGHTS_SQL = frag.statement(frag.WEIGHTS, "SELECT * FROM clamped")
ATTACH_FIRST_ATTRIBUTES_SQL = frag.statement(frag.WEIGHTS, "SELECT * FROM first_attrs")
_FACTS = [f"facts AS (SELECT {frag.K_SQL}, mes, sum_venta_actual AS v FROM groups)"]
SPLIT_BY_WEIGHTS_SQL = frag.statement(
    frag.PURCHASE_GROUPS + frag.WEIGHTS + _FACTS + frag.split_ctes("facts"), "SELECT * FROM split"
)
FALLBACK_SHARE_SQL = frag.statement(
    frag.PURCHASE_GROUPS + frag.WEIGHTS + _FACTS,
    "SELECT oficina_venta, total, fallback, rows_total, rows_fallback, CASE WHEN total <> 0 THEN fallback / total END "
    "AS share FROM (SELECT oficina_venta, CAST(sum(v) AS BIGINT) AS total, CAST(coalesce(sum(v) FILTER (WHERE fb), 0) "
    "AS BIGINT) AS fallback, count(*) AS rows_total, count(*) FILTER (WHERE fb) AS rows_fallback FROM (SELECT f.*, "
    f"NOT EXISTS (SELECT 1 FROM clamped w WHERE w.total_weight > 0 AND {frag.K_JOIN}) AS fb FROM facts f) GROUP BY ALL)",
)
RECONCILE_CONSOLIDATION_SQL = frag.statement(
    frag.PURCHASE_GROUPS + frag.WEIGHTS + _FACTS + frag.split_ctes("facts"),
    "SELECT oficina_venta, before, after, CASE WHEN before <> 0 THEN abs(before - after) / abs(before) END AS rel_diff, "
    "CASE WHEN before = 0 THEN after = 0 ELSE abs(before - after) / abs(before) <= 0.01 END AS ok FROM ("
    "SELECT oficina_venta, CAST(coalesce(b.before, 0) AS BIGINT) AS before, coalesce(a.after, 0.0) AS after FROM "
    "(SELECT oficina_venta, sum(sum_venta_actual) AS before FROM groups GROUP BY ALL) b FULL JOIN "
    "(SELECT oficina_venta, sum(ventas) AS after FROM split GROUP BY ALL) a USING (oficina_venta))",
)
CONSOLIDATED_CURRENT_YEAR_SQL = frag.statement(
    frag.ALLOCATED
    + frag.WEIGHTS
    + [f"facts AS (SELECT {frag.K_SQL}, mes, value AS v FROM alloc WHERE value IS NOT NULL)"]
    + frag.split_ctes("facts"),
    f"SELECT s.*, {', '.join('a.' + c.strip() for c in _ATTR.split(','))} FROM split s "
    "LEFT JOIN first_attrs a USING (tipologia)",
)
_MERGED = frag.ALLOCATED + [
    f"classified_prev AS (SELECT {frag.GROUP_KEYS}, sum_venta_anterior AS v, {frag.role_sql('sum_venta_anterior')} "
    "AS role FROM groups)",
    frag.hierarchical_cte("alloc_prev", "classified_prev", frag.PURCHASE_LEVEL_SQL, frag.GROUP_KEYS),
    f"merged AS (SELECT c.*, coalesce(p.value, 0.0) AS ventas_anterior, g.sum_venta_ppto AS ppto FROM "
    f"(SELECT {frag.GROUP_KEYS}, value AS ventas FROM alloc WHERE value IS NOT NULL) c LEFT JOIN "
    f"(SELECT {frag.GROUP_KEYS}, value FROM alloc_prev WHERE value IS NOT NULL) p USING ({frag.GROUP_KEYS}) "
    f"JOIN groups g USING ({frag.GROUP_KEYS}))",
    "cw3 AS (SELECT " + frag.K_STREET_SQL + ", tipologia, "
    + ", ".join(
        f"CAST(greatest(sum(coalesce({m}, 0)), 0) AS BIGINT) AS {w}"
        for m, w in (
            ("venta_nta_acum_anio_actual", "w_cur"),
            ("venta_nta_acum_anio_anterior", "w_prev"),
            ("ppto_nta_acum_anio_actual", "w_bud"),
        )
    )
    + " FROM enr_street WHERE " + frag.NOT_ALL_ZERO + " AND "
    + " AND ".join(f"{k.strip()} IS NOT NULL" for k in (frag.K_STREET_SQL + ", tipologia").split(","))
    + " GROUP BY ALL)",
    "w3 AS (SELECT *, " + ", ".join(
        f"sum({w}) OVER (PARTITION BY {frag.K_STREET_SQL}) AS t_{w}" for w in ("w_cur", "w_prev", "w_bud")
    ) + " FROM cw3)",
    "long_rows AS ("
    + " UNION ALL ".join(
        f"SELECT {', '.join('f.' + k.strip() for k in frag.K_SQL.split(','))}, f.mes, w.tipologia, '{m}' AS measure, "
        f"CAST(f.{m} AS DOUBLE) * w.{w} / w.t_{w} AS amount FROM merged f JOIN w3 w ON {frag.K_JOIN} "
        f"WHERE w.t_{w} > 0 UNION ALL SELECT {', '.join('f.' + k.strip() for k in frag.K_SQL.split(','))}, f.mes, "
        f"'Tienda Mixta', '{m}', CAST(f.{m} AS DOUBLE) FROM merged f WHERE NOT EXISTS (SELECT 1 FROM w3 w "
        f"WHERE w.t_{w} > 0 AND {frag.K_JOIN})"
        for m, w in (("ventas", "w_cur"), ("ventas_anterior", "w_prev"), ("ppto", "w_bud"))
    )
    + ")",
    "report AS (SELECT " + frag.K_SQL + ", mes, tipologia, "
    "coalesce(sum(amount) FILTER (WHERE measure = 'ventas'), 0.0) AS ventas, "
    "coalesce(sum(amount) FILTER (WHERE measure = 'ventas_anterior'), 0.0) AS ventas_anterior, "
    "coalesce(sum(amount) FILTER (WHERE measure = 'ppto'), 0.0) AS ppto FROM long_rows GROUP BY ALL)",
]
CONSOLIDATED_REPORT_SQL = frag.statement(
    frag.WEIGHTS + _MERGED,
    f"SELECT r.*, {', '.join('a.' + c.strip() for c in _ATTR.split(','))} FROM report r "
    "LEFT JOIN first_attrs a USING (tipologia) WHERE r.ventas <> 0",
)
