"""Purchases (sell-in) pipeline: normalise products, recode agents, sum per
office, agent, product and month, then allocate unassigned amounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_text as clean_text_col
from ventaflow.functions.cleaning import composite_key as composite_key_col
from ventaflow.operators import aggregate as agg
from ventaflow.operators import allocate as alloc
from ventaflow.operators.enrich import normalize_products as normalize
from ventaflow.operators.enrich import recode_agents
from ventaflow.operators.lookup import lookup_replace
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans.common import Lookups, lines, load_purchases, loaded, lookups
from ventaflow.session import materialize
from ventaflow.spec import (
    ACTUAL,
    BUDGET,
    LINE_KEY,
    MEASURES,
    PRIOR,
    PRODUCT,
    PURCHASE_GROUP,
    PURCHASE_LEVELS,
    PURCHASES,
)

GROUP_SUMS = {"sum_venta_actual": ACTUAL, "sum_venta_ppto": BUDGET, "sum_venta_anterior": PRIOR}


# ---- pipeline steps (DataFrame -> DataFrame) ---------------------------------


def enrich(loaded: DataFrame, lk: Lookups) -> DataFrame:
    """Normalised products, agent recoded one hop, agent name from the
    customer lookup by the new code. Office is left as loaded."""
    df = normalize(loaded, lk.products)
    df = recode_agents(df, lk.recodes, "cod_agente")
    return lookup_replace(df, lk.customers, {"cod_agente": "codigo_cliente"}, {"agente": "nombre_cliente"}, tag="cu")


def groups(enriched: DataFrame, total: Callable[[str], Column] = agg.whole_sum) -> DataFrame:
    """Purchase groups: the three measures summed per office, agent, product
    and month over lines that are not all zero. ``total`` as in ``group_sum``."""
    return agg.group_sum(agg.drop_all_zero(enriched, MEASURES), PURCHASE_GROUP, GROUP_SUMS, total)


def groups_of_lines(enriched: DataFrame, total: Callable[[str], Column] = agg.whole_long_sum) -> DataFrame:
    """The same groups from enriched lines that may hold copies, dealt out by the finest allocation level."""
    return agg.sum_lines(enriched, PURCHASE_GROUP, GROUP_SUMS, PURCHASE_LEVELS[0], total)


def classified(groups_df: DataFrame, measure: str = "sum_venta_actual") -> DataFrame:
    """Purchase groups with v = the measure and its allocation role."""
    return groups_df.select(*PURCHASE_GROUP, F.col(measure).alias("v")).withColumn("role", alloc.role("v"))


def purchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    return groups_of_lines(enrich(lines(spark, folder, PURCHASES), lookups(spark, folder)))


def classified_rows(spark: SparkSession, folder: str) -> DataFrame:
    return classified(purchase_groups(spark, folder))


# ---- queries ---------------------------------------------------------------


def normalize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchases line's product replaced by the lookup's canonical values."""
    df = normalize(load_purchases(spark, folder), lookups(spark, folder).products)
    return df.select(*LINE_KEY, *PRODUCT, "mapped")


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases lines with recoded agent, agent name and normalised product."""
    df = enrich(load_purchases(spark, folder), lookups(spark, folder))
    return df.select(*LINE_KEY, "cod_agente", "agente", *PRODUCT)


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched purchases summed by office, agent, product and month."""
    return purchase_groups(spark, folder)


def group_sum_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the purchase grouping leaves out for a null key."""
    df = agg.drop_all_zero(enrich(load_purchases(spark, folder), lookups(spark, folder)), MEASURES)
    return agg.null_key_rows(df, PURCHASE_GROUP, LINE_KEY)


def group_sum_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Current-year purchase groups that do not net to zero."""
    return agg.group_sum_nonzero(purchase_groups(spark, folder), PURCHASE_GROUP, "sum_venta_actual")


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each current-year purchase group with its allocation role."""
    return classified_rows(spark, folder)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient groups' share of their office/agent/sector/month total."""
    df = alloc.share_of_total(classified_rows(spark, folder), PURCHASE_LEVELS[0])
    return df.select(*PURCHASE_GROUP, "share")


def allocate_prorata(spark: SparkSession, folder: str) -> DataFrame:
    """One-level pro-rata spreading of unassigned current-year purchases."""
    df = alloc.allocate_one_level(classified_rows(spark, folder), list(PURCHASE_LEVELS[0]))
    return df.select(*PURCHASE_GROUP, "role", "value")


def allocate_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """Unassigned current-year purchases spread with fallback to coarser levels."""
    df = alloc.allocate(classified_rows(spark, folder), PURCHASE_LEVELS)
    return df.select(*PURCHASE_GROUP, "role", "value")


def orphan_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Finest-level groups holding unassigned amounts but no recipient."""
    return alloc.orphan_groups(classified_rows(spark, folder), list(PURCHASE_LEVELS[0]))


def escalated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every pool with the level at which it finds recipients."""
    df = alloc.pool_levels(classified_rows(spark, folder), PURCHASE_LEVELS)
    return df.select(*PURCHASE_GROUP, "v", "level")


def unallocated_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Pools that find no recipient even at the coarsest level."""
    df = alloc.pool_levels(classified_rows(spark, folder), PURCHASE_LEVELS)
    return df.where(F.col("level").isNull()).select(
        *PURCHASE_GROUP, "v", F.lit("sin receptor").alias("description")
    )


def allocation_trace(spark: SparkSession, folder: str) -> DataFrame:
    """How much of which unassigned purchases each product received, for current and prior year."""
    groups = materialize(purchase_groups(spark, folder), "purchase-groups")

    def traced(measure: str) -> DataFrame:
        pairs = alloc.trace(classified(groups, measure), PURCHASE_LEVELS, PURCHASE_GROUP)
        return pairs.select(F.lit(measure).alias("measure"), *pairs.columns)

    return traced("sum_venta_actual").unionByName(traced("sum_venta_anterior"))


def allocated_measures(groups_df: DataFrame) -> DataFrame:
    """Current and prior year each allocated by its own roles, with budget.

    Both allocations come from one factor table (one aggregation, one window
    partitioning) joined back once, instead of two allocations and a join of
    their results. The factor table and the join back read the same shuffled
    lines (``groups_of_lines``), which already lie as the join needs them.
    """
    df = groups_df.select(
        *PURCHASE_GROUP,
        F.col("sum_venta_actual").alias("v_cur"),
        F.col("sum_venta_anterior").alias("v_prev"),
        F.col("sum_venta_ppto").alias("ppto"),
    )
    df = df.withColumn("role_cur", alloc.role("v_cur")).withColumn("role_prev", alloc.role("v_prev"))
    fine = list(PURCHASE_LEVELS[0])
    g = alloc.level_factors(df, PURCHASE_LEVELS, [("v_cur", "role_cur"), ("v_prev", "role_prev")])
    j = df.join(
        g.select(*fine, "factor_0", "factor_1"), fine, "left"
    )
    return j.select(
        *PURCHASE_GROUP,
        alloc.allocated_value("v_cur", "role_cur", "factor_0").alias("ventas"),
        F.coalesce(alloc.allocated_value("v_prev", "role_prev", "factor_1"), F.lit(0.0)).alias("ventas_anterior"),
        "ppto",
    ).where(F.col("ventas").isNotNull())


def merge_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated current and prior year lined up with unallocated budget."""
    return allocated_measures(purchase_groups(spark, folder))


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Per office, sector and month: actual against budget and prior year."""
    g = purchase_groups(spark, folder).groupBy("oficina_venta", "sector", "mes").agg(
        agg.whole_sum("sum_venta_actual").alias("actual"),
        agg.whole_sum("sum_venta_ppto").alias("budget"),
        agg.whole_sum("sum_venta_anterior").alias("prior"),
    )
    return g.select(
        "oficina_venta", "sector", "mes", "actual", "budget", "prior",
        F.when(F.col("budget") != 0, F.col("actual") / F.col("budget")).alias("achievement"),
        F.when(F.col("prior") != 0, F.col("actual") / F.col("prior") - 1).alias("growth"),
    )


def unassigned_share_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Per office, the unassigned part of current-year purchases."""
    c = classified_rows(spark, folder).where(F.col("role") != alloc.EXCLUDED)
    g = c.groupBy("oficina_venta").agg(
        agg.whole_sum(F.when(F.col("role") == alloc.POOL, F.col("v"))).alias("pool"),
        agg.whole_sum("v").alias("total"),
        F.count(F.when(F.col("role") == alloc.POOL, 1)).alias("pool_groups"),
    )
    return g.select(
        "oficina_venta", "pool", "total",
        F.when(F.col("total") != 0, F.col("pool") / F.col("total")).alias("share"),
        "pool_groups",
    )


def reconcile_totals(spark: SparkSession, folder: str, tolerance: float = 1000) -> DataFrame:
    """Per office: non-excluded input against allocated output plus residual.

    An office with excluded rows only has totals of 0."""
    c = classified_rows(spark, folder)
    fine = list(PURCHASE_LEVELS[0])
    g = alloc.level_factors(c, PURCHASE_LEVELS, [("v", "role")])
    j = c.join(g.select(*fine, "factor_0", "level_0"), fine, "left")
    out = j.groupBy("oficina_venta").agg(
        agg.exact_sum(F.when(F.col("role") != alloc.EXCLUDED, F.col("v"))).alias("total_in"),
        F.coalesce(F.sum(alloc.allocated_value("v", "role", "factor_0")), F.lit(0.0)).alias("total_out"),
        agg.exact_sum(F.when((F.col("role") == alloc.POOL) & F.col("level_0").isNull(), F.col("v"))).alias("residual"),
    )
    diff = F.col("total_in") - F.col("total_out") - F.col("residual")
    return out.select(
        "oficina_venta", F.col("total_in").try_cast("bigint").alias("total_in"), "total_out",
        F.col("residual").try_cast("bigint").alias("residual"), diff.alias("diff"),
        (F.abs(diff) <= tolerance).alias("ok"),
    )


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The product key of each purchases line (no separator, null if any part is)."""
    return load_purchases(spark, folder).select(*LINE_KEY, composite_key_col(PRODUCT).alias("clave"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Missing neighbourhood and trade names as empty text."""
    return load_purchases(spark, folder).select(
        *LINE_KEY, clean_text_col("barrio").alias("barrio"), clean_text_col("nombre_comercial").alias("nombre_comercial")
    )


def drop_all_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases lines whose three cleaned amounts are not all zero."""
    return agg.drop_all_zero(loaded(spark, folder, PURCHASES, MEASURES), MEASURES).select(*LINE_KEY, *MEASURES)


# ---- DuckDB statements of what the queries above return ------------------

_K = frag.GROUP_KEYS
NORMALIZE_PRODUCTS_SQL = frag.statement(
    [frag.normalized_cte("norm_purchases", "load_purchases")],
    f"SELECT src_file, src_line, {frag.PRODUCT_SQL}, mapped FROM norm_purchases",
)
ENRICH_PURCHASES_SQL = frag.statement(
    frag.PURCHASE_ENRICH, f"SELECT src_file, src_line, cod_agente, agente, {frag.PRODUCT_SQL} FROM enr_purchases"
)
GROUP_SUM_SQL = frag.statement(frag.PURCHASE_GROUPS, "SELECT * FROM groups")
GROUP_SUM_NONZERO_SQL = frag.statement(
    frag.PURCHASE_GROUPS, f"SELECT {_K}, sum_venta_actual FROM groups WHERE sum_venta_actual <> 0"
)
CLASSIFY_ROWS_SQL = frag.statement(frag.CLASSIFIED, "SELECT * FROM classified")
SHARE_OF_TOTAL_SQL = frag.statement(
    frag.CLASSIFIED,
    f"SELECT {_K}, CAST(v AS DOUBLE) / sum(v) OVER (PARTITION BY oficina_venta, cod_agente, sector, mes) AS share "
    "FROM classified WHERE role = 'recipient'",
)
ALLOCATE_PRORATA_SQL = frag.statement(
    frag.CLASSIFIED,
    f"SELECT {_K}, role, value FROM (SELECT *, CASE WHEN role = 'recipient' THEN CAST(v AS DOUBLE) * (1 + p / t) "
    "WHEN role = 'negative' THEN CAST(v AS DOUBLE) WHEN role = 'pool' AND t = 0 THEN CAST(v AS DOUBLE) END AS value "
    "FROM (SELECT *, sum(CASE WHEN role = 'recipient' THEN v ELSE 0 END) OVER w AS t, "
    "sum(CASE WHEN role = 'pool' THEN v ELSE 0 END) OVER w AS p FROM classified WHERE role <> 'excluded' "
    "WINDOW w AS (PARTITION BY oficina_venta, cod_agente, sector, mes))) WHERE value IS NOT NULL",
)
ALLOCATE_HIERARCHICAL_SQL = frag.statement(
    frag.ALLOCATED, f"SELECT {_K}, role, value FROM alloc WHERE value IS NOT NULL"
)
ORPHAN_POOLS_SQL = frag.statement(
    frag.CLASSIFIED,
    "SELECT oficina_venta, cod_agente, sector, mes, sum(v) FILTER (WHERE role = 'pool') AS pool_total "
    "FROM classified GROUP BY ALL HAVING count(*) FILTER (WHERE role = 'pool') > 0 "
    "AND sum(v) FILTER (WHERE role = 'pool') <> 0 AND count(*) FILTER (WHERE role = 'recipient') = 0",
)
ESCALATED_ROWS_SQL = frag.statement(
    frag.ALLOCATED, f"SELECT {_K}, v, CAST(pool_level AS INTEGER) AS level FROM alloc WHERE role = 'pool'"
)
UNALLOCATED_RESIDUAL_SQL = frag.statement(
    frag.ALLOCATED,
    f"SELECT {_K}, v, 'sin receptor' AS description FROM alloc WHERE role = 'pool' AND pool_level IS NULL",
)
MERGE_MEASURES_SQL = frag.statement(
    frag.ALLOCATED
    + [
        f"classified_prev AS (SELECT {_K}, sum_venta_anterior AS v, {frag.role_sql('sum_venta_anterior')} AS role "
        "FROM groups)",
        frag.hierarchical_cte("alloc_prev", "classified_prev", frag.PURCHASE_LEVEL_SQL, _K),
    ],
    f"SELECT {', '.join('c.' + k.strip() for k in _K.split(','))}, c.value AS ventas, "
    "coalesce(p.value, 0.0) AS ventas_anterior, g.sum_venta_ppto AS ppto FROM alloc c "
    "LEFT JOIN (SELECT * FROM alloc_prev WHERE value IS NOT NULL) p USING ("
    + _K + ") JOIN groups g USING (" + _K + ") WHERE c.value IS NOT NULL",
)
BUDGET_VS_ACTUAL_SQL = frag.statement(
    frag.PURCHASE_GROUPS,
    "SELECT oficina_venta, sector, mes, actual, budget, prior, CASE WHEN budget <> 0 THEN actual / budget END "
    "AS achievement, CASE WHEN prior <> 0 THEN actual / prior - 1 END AS growth FROM (SELECT oficina_venta, "
    "sector, mes, CAST(sum(sum_venta_actual) AS BIGINT) AS actual, CAST(sum(sum_venta_ppto) AS BIGINT) AS budget, "
    "CAST(sum(sum_venta_anterior) AS BIGINT) AS prior FROM groups GROUP BY ALL)",
)
UNASSIGNED_SHARE_BY_OFFICE_SQL = frag.statement(
    frag.CLASSIFIED,
    "SELECT oficina_venta, pool, total, CASE WHEN total <> 0 THEN pool / total END AS share, pool_groups FROM ("
    "SELECT oficina_venta, CAST(coalesce(sum(v) FILTER (WHERE role = 'pool'), 0) AS BIGINT) AS pool, "
    "CAST(sum(v) AS BIGINT) AS total, count(*) FILTER (WHERE role = 'pool') AS pool_groups "
    "FROM classified WHERE role <> 'excluded' GROUP BY ALL)",
)
RECONCILE_TOTALS_SQL = frag.statement(
    frag.ALLOCATED,
    "SELECT oficina_venta, total_in, total_out, residual, total_in - total_out - residual AS diff, "
    "abs(total_in - total_out - residual) <= 1000 AS ok FROM (SELECT oficina_venta, "
    "CAST(coalesce(any_value(total_in), 0) AS BIGINT) AS total_in, coalesce(any_value(total_out), 0.0) AS total_out, "
    "CAST(coalesce(any_value(residual), 0) AS BIGINT) AS residual FROM classified LEFT JOIN "
    "(SELECT oficina_venta, sum(v) AS total_in, sum(value) AS total_out, "
    "sum(v) FILTER (WHERE role = 'pool' AND pool_level IS NULL) AS residual FROM alloc GROUP BY ALL) "
    "USING (oficina_venta) GROUP BY oficina_venta)",
)
COMPOSITE_KEY_SQL = frag.statement(
    [], "SELECT src_file, src_line, sector || categoria || sub_categoria || linea || marca AS clave FROM load_purchases"
)
CLEAN_TEXT_SQL = frag.statement(
    [], "SELECT src_file, src_line, coalesce(barrio, '') AS barrio, coalesce(nombre_comercial, '') AS nombre_comercial "
    "FROM load_purchases"
)
DROP_ALL_ZERO_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, venta_nta_acum_anio_anterior "
    f"FROM load_purchases WHERE {frag.NOT_ALL_ZERO}",
)
GROUP_SUM_NULL_KEYS_SQL = frag.statement(
    frag.PURCHASE_ENRICH,
    "SELECT src_file, src_line, 'clave de agrupacion nula' AS description, list_filter(["
    + ", ".join(f"CASE WHEN {k.strip()} IS NULL THEN '{k.strip()}' END" for k in _K.split(","))
    + "], lambda x: x IS NOT NULL) AS null_columns FROM enr_purchases WHERE "
    + frag.NOT_ALL_ZERO
    + " AND ("
    + " OR ".join(f"{k.strip()} IS NULL" for k in _K.split(","))
    + ")",
)
