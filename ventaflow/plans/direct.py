"""Direct sales pipeline: transformed channel attributes by shop type or
store format, sums by 16 keys, and hierarchical allocation of current and
prior year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.predicates import contains_any
from ventaflow.operators import aggregate as agg
from ventaflow.operators import allocate as alloc
from ventaflow.operators.enrich import normalize_products
from ventaflow.operators.lookup import lookup_switch
from ventaflow.operators.quality import null_column_alerts
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans.common import Lookups, lines, load_direct_sales, lookups
from ventaflow.spec import (
    ACTUAL,
    DIRECT,
    DIRECT_GROUP,
    DIRECT_LEVELS,
    LINE_KEY,
    MEASURES,
    PLACEHOLDER,
    PRIOR,
    PRODUCT,
    UNASSIGNED,
)

ENRICHED_COLUMNS = (
    *LINE_KEY, "cod_oficina", "oficina_venta", "canal", "sub_canal", "tipologia", "formato",
    "trans_canal", "trans_sub_canal", "trans_segmento", "trans_agrupacion", "trans_formato",
    *PRODUCT, "mes", *MEASURES,
)


def enrich(loaded: DataFrame, lk: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """Five transformed attributes: by shop type (plus two placeholders) when
    the store format is unassigned, otherwise by store format with no
    fallback. ``keep`` names further columns to keep."""
    df = normalize_products(loaded, lk.products)
    by_shop_type = (
        lk.shop_types,
        {"tipologia": "tipologia"},
        {
            "trans_canal": "canal_transformado",
            "trans_sub_canal": "subcanal_transformado",
            "trans_segmento": "segmento_transformado",
            "trans_agrupacion": F.lit(PLACEHOLDER),
            "trans_formato": F.lit(PLACEHOLDER),
        },
    )
    by_format = (
        lk.formats,
        {"formato": "formato_orig"},
        {
            "trans_canal": "canal_transformado2",
            "trans_sub_canal": "subcanal_transformado2",
            "trans_segmento": "segmento2",
            "trans_agrupacion": "agrupacion",
            "trans_formato": "formato",
        },
    )
    df = lookup_switch(df, contains_any("formato", [UNASSIGNED]), by_shop_type, by_format)
    return df.select(*ENRICHED_COLUMNS, *keep)


def enriched_direct(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(load_direct_sales(spark, folder), lookups(spark, folder))


def direct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched direct sales lines that may hold copies, for sums."""
    return enrich(lines(spark, folder, DIRECT), lookups(spark, folder))


def groups_of_lines(enriched: DataFrame) -> DataFrame:
    """Current and prior year summed by 16 keys; ``enriched`` may hold copies of lines."""
    return agg.sum_lines(enriched, DIRECT_GROUP, {"v_cur": ACTUAL, "v_prev": PRIOR}, DIRECT_GROUP)


def report(enriched: DataFrame) -> DataFrame:
    """The direct sales report of enriched lines, which may hold copies."""
    return report_of_groups(groups_of_lines(enriched))


def report_of_groups(groups: DataFrame) -> DataFrame:
    """Current and prior year each allocated by its own roles over the direct
    levels; one row per group with a current-year result."""
    g = groups.withColumn("role_cur", alloc.role("v_cur")).withColumn("role_prev", alloc.role("v_prev"))
    fine = list(DIRECT_LEVELS[0])
    f = alloc.level_factors(g, DIRECT_LEVELS, [("v_cur", "role_cur"), ("v_prev", "role_prev")])
    j = g.join(f.select(*fine, "factor_0", "factor_1"), fine, "left")
    return j.select(
        *DIRECT_GROUP,
        alloc.allocated_value("v_cur", "role_cur", "factor_0").alias("sum_venta_actual"),
        F.coalesce(alloc.allocated_value("v_prev", "role_prev", "factor_1"), F.lit(0.0)).alias("sum_venta_anterior"),
    ).where(F.col("sum_venta_actual").isNotNull())


def unallocated(groups: DataFrame) -> DataFrame:
    """Direct groups whose unassigned amount finds no recipient at any level,
    per measure."""
    out = None
    for measure, v in (("actual", "v_cur"), ("anterior", "v_prev")):
        c = groups.select(*DIRECT_GROUP, F.col(v).alias("v")).withColumn("role", alloc.role("v"))
        p = alloc.pool_levels(c, DIRECT_LEVELS).where(F.col("level").isNull())
        p = p.select(*DIRECT_GROUP, "v", F.lit(measure).alias("measure"), F.lit("sin receptor").alias("description"))
        out = p if out is None else out.unionByName(p)
    return out


# ---- queries ---------------------------------------------------------------


def enrich_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Direct sales lines with five transformed channel attributes."""
    return enriched_direct(spark, folder)


def alert_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched direct sales lines holding a null, naming the null columns."""
    alerts = null_column_alerts(enriched_direct(spark, folder), ENRICHED_COLUMNS, LINE_KEY)
    return alerts.select(*LINE_KEY, "null_columns")


def direct_report(spark: SparkSession, folder: str) -> DataFrame:
    """Direct sales report with current and prior year allocated."""
    return report(direct_lines(spark, folder))


def direct_unallocated(spark: SparkSession, folder: str) -> DataFrame:
    """Direct sales groups whose unassigned amount finds no recipient at any
    level, per measure (reported as alerts beside the direct report)."""
    return unallocated(groups_of_lines(direct_lines(spark, folder)))


# ---- DuckDB statements of what the queries above return ------------------

ENRICH_DIRECT_SQL = frag.statement(frag.DIRECT_ENRICH, f"SELECT {frag.DIRECT_COLUMNS} FROM enr_direct")
ALERT_MISSING_VALUES_SQL = frag.statement(
    frag.DIRECT_ENRICH,
    "SELECT src_file, src_line, nc AS null_columns FROM (SELECT src_file, src_line, list_filter(["
    + ", ".join(f"CASE WHEN {c.strip()} IS NULL THEN '{c.strip()}' END" for c in frag.DIRECT_COLUMNS.split(","))
    + "], lambda x: x IS NOT NULL) AS nc FROM enr_direct) WHERE len(nc) > 0",
)
_DG = (
    "cod_oficina, oficina_venta, canal, sub_canal, tipologia, trans_canal, trans_sub_canal, trans_segmento, "
    "trans_agrupacion, trans_formato, sector, categoria, sub_categoria, linea, marca, mes"
)
_DL = [
    "oficina_venta, trans_segmento, trans_agrupacion, trans_formato, sector, mes",
    "oficina_venta, trans_segmento, trans_agrupacion, trans_formato, sector",
    "oficina_venta, sector",
]
DIRECT_REPORT_SQL = frag.statement(
    frag.DIRECT_ENRICH
    + [
        f"dgroups AS (SELECT {_DG}, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS v_cur, "
        "CAST(sum(coalesce(venta_nta_acum_anio_anterior, 0)) AS BIGINT) AS v_prev FROM enr_direct "
        f"WHERE {frag.NOT_ALL_ZERO} AND " + " AND ".join(f"{k.strip()} IS NOT NULL" for k in _DG.split(","))
        + f" GROUP BY {_DG})",
        f"dcur AS (SELECT {_DG}, v_cur AS v, {frag.role_sql('v_cur')} AS role FROM dgroups)",
        f"dprev AS (SELECT {_DG}, v_prev AS v, {frag.role_sql('v_prev')} AS role FROM dgroups)",
        frag.hierarchical_cte("acur", "dcur", _DL, _DG),
        frag.hierarchical_cte("aprev", "dprev", _DL, _DG),
    ],
    f"SELECT {', '.join('c.' + k.strip() for k in _DG.split(','))}, c.value AS sum_venta_actual, "
    f"coalesce(p.value, 0.0) AS sum_venta_anterior FROM acur c LEFT JOIN (SELECT * FROM aprev WHERE value IS NOT NULL) p "
    f"USING ({_DG}) WHERE c.value IS NOT NULL",
)
DIRECT_UNALLOCATED_SQL = frag.statement(
    frag.DIRECT_ENRICH
    + [
        f"dgroups AS (SELECT {_DG}, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS v_cur, "
        "CAST(sum(coalesce(venta_nta_acum_anio_anterior, 0)) AS BIGINT) AS v_prev FROM enr_direct "
        f"WHERE {frag.NOT_ALL_ZERO} AND " + " AND ".join(f"{k.strip()} IS NOT NULL" for k in _DG.split(","))
        + f" GROUP BY {_DG})",
        f"dcur AS (SELECT {_DG}, v_cur AS v, {frag.role_sql('v_cur')} AS role FROM dgroups)",
        f"dprev AS (SELECT {_DG}, v_prev AS v, {frag.role_sql('v_prev')} AS role FROM dgroups)",
        frag.hierarchical_cte("acur", "dcur", _DL, _DG),
        frag.hierarchical_cte("aprev", "dprev", _DL, _DG),
    ],
    f"SELECT {_DG}, v, 'actual' AS measure, 'sin receptor' AS description FROM acur WHERE role = 'pool' "
    f"AND pool_level IS NULL UNION ALL SELECT {_DG}, v, 'anterior', 'sin receptor' FROM aprev WHERE role = 'pool' "
    "AND pool_level IS NULL",
)
