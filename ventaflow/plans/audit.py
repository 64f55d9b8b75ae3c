"""Load audits and data checks: repeated lines, late lines, unparseable
amounts, unknown agents, unmapped products, office spellings, recode chains,
approximate profiles, and the cleaning maps themselves."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, clean_code, composite_key
from ventaflow.functions.predicates import contains_any
from ventaflow.operators import quality
from ventaflow.operators.aggregate import whole_sum
from ventaflow.operators.enrich import normalize_products
from ventaflow.operators.lookup import join_coalesce as coalesce_join
from ventaflow.operators.lookup import sized_broadcast
from ventaflow.operators.recode import chain_issues, resolve_chains
from ventaflow.plans import purchases as purch
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans import street
from ventaflow.plans.common import load_purchases, load_street_sales, loaded, lookups, raw
from ventaflow.sources.landing import route
from ventaflow.sources.tables import read_table
from ventaflow.spec import ACTUAL, BUNDLE, FEEDS, LINE_KEY, MEASURES, PRODUCT, PURCHASES


def _each_feed(spark: SparkSession, folder: str, fn) -> DataFrame:
    out = None
    for spec in FEEDS.values():
        part = fn(raw(spark, folder, spec), spec).withColumn("feed", F.lit(spec.feed))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines present more than once in an extract table."""

    def dup(df, spec):
        return df.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)

    return _each_feed(spark, folder, dup).select("feed", *LINE_KEY, "copies")


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: lines, header lines, repeats, bad amounts, totals.

    Lines are first reduced to one row per (file, line) with their copy count
    (copies are identical, so one stands for all), then summed per file.
    """

    def audit(df, spec):
        per_line = df.groupBy(*LINE_KEY).agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.min(m).alias(m) for m in MEASURES],
        )
        cleaned = per_line.select(
            *LINE_KEY, "copies", *[clean_amount(m).alias(m) for m in MEASURES]
        )
        data = F.col("src_line") > spec.header_lines
        bad = quality.any_null(MEASURES)
        return cleaned.groupBy("src_file").agg(
            F.sum("copies").alias("rows"),
            F.coalesce(F.sum(F.when(~data, F.col("copies"))), F.lit(0)).alias("header_rows"),
            F.count(F.when(data, 1)).alias("data_lines"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
            F.count(F.when(data & bad, 1)).alias("bad_amounts"),
            whole_sum(F.when(data, F.col(ACTUAL))).alias("actual_total"),
        )

    return _each_feed(spark, folder, audit).select(
        "feed", "src_file", "rows", "header_rows", "data_lines", "repeated_rows", "bad_amounts", "actual_total"
    )


def bad_amount_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines of every extract whose amount cleans to null."""
    out = None
    for spec in FEEDS.values():
        df = loaded(spark, folder, spec)
        part = df.where(quality.any_null(MEASURES)).select(
            F.lit(spec.feed).alias("feed"), *LINE_KEY, *MEASURES, F.lit("monto invalido").alias("description")
        )
        out = part if out is None else out.unionByName(part)
    return out


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchases file, data lines whose month precedes the file's month."""
    df = load_purchases(spark, folder)
    file_month = F.regexp_extract("src_file", r"entrada/[0-9]{4}-([0-9]{2})/", 1).try_cast("bigint")
    df = df.withColumn("file_month", file_month)
    late = df.where(F.col("mes").isNotNull() & (F.col("mes") < F.col("file_month")))
    return late.groupBy("src_file", "file_month").agg(
        F.count(F.lit(1)).alias("late_lines"),
        whole_sum(ACTUAL).alias("late_amount"),
        F.min("mes").alias("min_mes"),
    )


def unknown_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded agent codes of purchases and street lines missing from the
    customer lookup, with line counts and current-year amounts."""
    lk = lookups(spark, folder)
    codes = purch.enrich(load_purchases(spark, folder), lk).select(
        F.lit("compra").alias("feed"), F.col("cod_agente").alias("code"), ACTUAL
    ).unionByName(
        street.enrich(load_street_sales(spark, folder), lk).select(
            F.lit("calle").alias("feed"), F.col("cod_agente_comercial").alias("code"), ACTUAL
        )
    )
    per_code = codes.where(F.col("code").isNotNull()).groupBy("feed", "code").agg(
        F.count(F.lit(1)).alias("lines"),
        whole_sum(ACTUAL).alias("amount"),
    )
    known = lk.customers.select(F.col("codigo_cliente").alias("code"))
    return per_code.join(sized_broadcast(known), "code", "left_anti").select("feed", "code", "lines", "amount")


def unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys of purchases with no product mapping, with lines and
    current-year amount; null keys form one extra row."""
    df = load_purchases(spark, folder).withColumn("clave", composite_key(PRODUCT))
    df = normalize_products(df, lookups(spark, folder).products)
    return df.where(~F.col("mapped")).groupBy("clave").agg(
        F.count(F.lit(1)).alias("lines"),
        whole_sum(ACTUAL).alias("amount"),
    )


def _strip_lower(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def office_spelling_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Agents whose purchases office differs from their customer-lookup office."""
    lk = lookups(spark, folder)
    df = purch.enrich(load_purchases(spark, folder), lk)
    per = df.where(F.col("cod_agente").isNotNull() & F.col("oficina_venta").isNotNull()).groupBy(
        "cod_agente", "oficina_venta"
    ).agg(F.count(F.lit(1)).alias("lines"))
    cust = lk.customers.select(F.col("codigo_cliente").alias("cod_agente"), F.col("oficina_ventas_ecom").alias("lookup_office"))
    j = per.join(sized_broadcast(cust), "cod_agente", "left")
    same = F.coalesce(_strip_lower(F.col("oficina_venta")) == _strip_lower(F.col("lookup_office")), F.lit(False))
    return j.where(~F.col("oficina_venta").eqNullSafe(F.col("lookup_office"))).select(
        "cod_agente", "oficina_venta", "lookup_office", same.alias("same_ignoring_case_space"), "lines"
    )


def recode_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Recodes whose target is missing, zero or itself recoded."""
    return chain_issues(lookups(spark, folder).recodes)


def recode_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every recode followed to its final code, with hops and cycle flag."""
    return resolve_chains(lookups(spark, folder).recodes)


def misrouted_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases lines whose one-hop agent recode differs from the code the
    full recode chain ends at (or whose chain is a cycle), with the amount
    at stake."""
    lk = lookups(spark, folder)
    closure = resolve_chains(lk.recodes).select(
        F.col("actual_codigo_ac").alias("__code"), F.col("final_code"), F.col("cycle")
    )
    df = load_purchases(spark, folder).select(*LINE_KEY, F.col("cod_agente").alias("loaded_cod_agente"), ACTUAL)
    one_hop = lk.recodes.select(F.col("actual_codigo_ac").alias("__one"), F.col("cod_ac_reemplazar").alias("__to"))
    j = df.join(sized_broadcast(one_hop), F.col("loaded_cod_agente") == F.col("__one"), "left")
    j = j.join(sized_broadcast(closure), F.col("loaded_cod_agente") == F.col("__code"), "inner")
    one = F.coalesce(F.col("__to"), F.col("loaded_cod_agente"))
    return j.where(F.col("cycle") | ~one.eqNullSafe(F.col("final_code"))).select(
        *LINE_KEY, "loaded_cod_agente", one.alias("one_hop_cod_agente"), "final_code", "cycle", ACTUAL
    )


def approx_distinct_products(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per agent (HyperLogLog++ sketches merged
    across tasks, so a hot agent costs one sketch per task)."""
    df = purch.enrich(load_purchases(spark, folder), lookups(spark, folder))
    ok = F.col("cod_agente").isNotNull()
    for p in PRODUCT:
        ok = ok & F.col(p).isNotNull()
    return df.where(ok).groupBy("cod_agente").agg(
        F.approx_count_distinct(F.struct(*PRODUCT), rsd).cast("double").alias("products")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per office."""
    df = load_purchases(spark, folder).where(F.col("oficina_venta").isNotNull() & F.col(ACTUAL).isNotNull())
    q = F.percentile_approx(ACTUAL, [0.5, 0.9], accuracy)
    g = df.groupBy("oficina_venta").agg(q.alias("q"), F.count(F.lit(1)).alias("lines"))
    return g.select("oficina_venta", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "lines")


def _raw_cells(spark: SparkSession, folder: str, pick) -> DataFrame:
    """The raw text of the picked columns of every extract's data lines, one
    row per cell; each table is read once (its cells exploded), not once per
    column."""
    out = None
    for spec in FEEDS.values():
        df = raw(spark, folder, spec).where(F.col("src_line") > spec.header_lines)
        part = df.select(F.explode(F.array(*[F.col(c) for c in pick(spec)])).alias("raw"))
        out = part if out is None else out.unionByName(part)
    return out


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw amount text of the extracts and its cleaned amount."""
    cells = _raw_cells(spark, folder, lambda s: MEASURES)
    return cells.distinct().select("raw", clean_amount("raw").alias("amount"))


def clean_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw code or month text of the extracts and its code."""
    cells = _raw_cells(spark, folder, lambda s: s.codes)
    return cells.distinct().select("raw", clean_code("raw").alias("code"))


UNION_COLUMNS = (
    "feed", *LINE_KEY, "oficina_venta", "tipologia", *PRODUCT, "mes", *MEASURES,
)


def stacked_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Loaded feeds stacked by column name; columns that a feed lacks are null."""
    parts = [table.withColumn("feed", F.lit(feed)) for feed, table in tables.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).select(*UNION_COLUMNS)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The three loaded feeds stacked by column name."""
    return stacked_feeds({feed: loaded(spark, folder, spec) for feed, spec in FEEDS.items()})


def join_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's monthly purchases beside its monthly street sales, keeping
    agent-months found on either side."""
    left = load_purchases(spark, folder).where(F.col("cod_agente").isNotNull() & F.col("mes").isNotNull())
    left = left.groupBy("cod_agente", "mes").agg(whole_sum(ACTUAL).alias("compras"))
    right = load_street_sales(spark, folder).where(
        F.col("cod_agente_comercial").isNotNull() & F.col("mes").isNotNull()
    )
    right = right.groupBy(F.col("cod_agente_comercial").alias("cod_agente"), "mes").agg(
        whole_sum(ACTUAL).alias("ventas_calle")
    )
    return coalesce_join(left, right, ["cod_agente", "mes"], "full").select("cod_agente", "mes", "compras", "ventas_calle")


def _bundle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded purchases with the loaded product kept beside the mapped flag."""
    df = load_purchases(spark, folder)
    df = df.select(*df.columns, *[F.col(p).alias(f"loaded_{p}") for p in PRODUCT])
    return normalize_products(df, lookups(spark, folder).products)


def unmapped_bundle(mapped: str = "mapped", sub_categoria: str = "loaded_sub_categoria"):
    """A line is an unmapped bundle when its product found no lookup row and
    its loaded sub-category marks a bundle (case-insensitive substring)."""
    return ~F.col(mapped) & contains_any(sub_categoria, [BUNDLE])


def alert_unmapped_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases bundle lines whose product has no lookup mapping."""
    df = _bundle_rows(spark, folder).where(unmapped_bundle())
    return df.select(*LINE_KEY, *[F.col(f"loaded_{p}").alias(p) for p in PRODUCT], ACTUAL)


def collect_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert row per purchases line and failed rule; lines stay in the data."""
    df = _bundle_rows(spark, folder)
    cols = list(PURCHASES.columns)
    rules = {
        "valor faltante": quality.any_null([*LINE_KEY, *[f"loaded_{c}" if c in PRODUCT else c for c in cols]]),
        "monto invalido": quality.any_null(MEASURES),
        "amarre sin homologar": unmapped_bundle(),
    }
    return quality.collect_alerts(df, rules, LINE_KEY)


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files assigned to feeds by name, with latest arrival and uploads."""
    return route(read_table(spark, folder, "landing_files")).select(
        "file_path", "feed", "last_received_at", "uploads"
    )



# ---- DuckDB statements of what the queries above return ------------------


def _feeds_union(select: str) -> str:
    """``select`` (with {table}, {feed}, {hdr}) over the three extracts."""
    parts = [
        select.format(table=s.table, feed=s.feed, hdr=s.header_lines) for s in FEEDS.values()
    ]
    return " UNION ALL ".join(f"({p})" for p in parts)


DUPLICATE_LINES_SQL = _feeds_union(
    "SELECT '{feed}' AS feed, src_file, src_line, count(*) AS copies FROM {table} GROUP BY ALL HAVING count(*) > 1"
)
FILE_LOAD_AUDIT_SQL = _feeds_union(
    "SELECT '{feed}' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE src_line <= {hdr}) AS header_rows, "
    "count(DISTINCT src_line) FILTER (WHERE src_line > {hdr}) AS data_lines, "
    "count(*) - count(DISTINCT src_line) AS repeated_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT t2.src_line, t2.venta_nta_acum_anio_actual, t2.ppto_nta_acum_anio_actual, "
    "t2.venta_nta_acum_anio_anterior FROM {table} t2 WHERE t2.src_file = t.src_file AND t2.src_line > {hdr}) d WHERE "
    + " OR ".join(f"{frag.amount_sql('d.' + m)} IS NULL" for m in MEASURES)
    + ") AS bad_amounts, "
    "(SELECT CAST(coalesce(sum(coalesce(" + frag.amount_sql("d.venta_nta_acum_anio_actual") + ", 0)), 0) AS BIGINT) "
    "FROM (SELECT DISTINCT t2.src_line, t2.venta_nta_acum_anio_actual FROM {table} t2 WHERE t2.src_file = t.src_file "
    "AND t2.src_line > {hdr}) d) AS actual_total FROM {table} t GROUP BY src_file"
)
LATE_ROWS_SQL = frag.statement(
    [],
    "SELECT src_file, file_month, count(*) AS late_lines, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) "
    "AS late_amount, min(mes) AS min_mes FROM (SELECT *, try_cast(regexp_extract(src_file, "
    "'entrada/[0-9]{4}-([0-9]{2})/', 1) AS BIGINT) AS file_month FROM load_purchases) "
    "WHERE mes IS NOT NULL AND mes < file_month GROUP BY ALL",
)
UNKNOWN_AGENTS_SQL = frag.statement(
    frag.PURCHASE_ENRICH + frag.STREET_ENRICH,
    "SELECT feed, code, count(*) AS lines, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS amount "
    "FROM (SELECT 'compra' AS feed, cod_agente AS code, venta_nta_acum_anio_actual FROM enr_purchases UNION ALL "
    "SELECT 'calle', cod_agente_comercial, venta_nta_acum_anio_actual FROM enr_street) "
    "WHERE code IS NOT NULL AND code NOT IN (SELECT codigo_cliente FROM lk_customers) GROUP BY ALL",
)
UNMAPPED_PRODUCTS_SQL = frag.statement(
    [frag.normalized_cte("norm_purchases", "(SELECT *, sector || categoria || sub_categoria || linea || marca "
                         "AS clave FROM load_purchases)")],
    "SELECT clave, count(*) AS lines, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS amount "
    "FROM norm_purchases WHERE NOT mapped GROUP BY clave",
)
OFFICE_SPELLING_MISMATCH_SQL = frag.statement(
    frag.PURCHASE_ENRICH,
    "SELECT p.cod_agente, p.oficina_venta, c.oficina_ventas_ecom AS lookup_office, "
    "coalesce(lower(trim(p.oficina_venta)) = lower(trim(c.oficina_ventas_ecom)), false) AS same_ignoring_case_space, "
    "p.lines FROM (SELECT cod_agente, oficina_venta, count(*) AS lines FROM enr_purchases WHERE cod_agente IS NOT NULL "
    "AND oficina_venta IS NOT NULL GROUP BY ALL) p LEFT JOIN lk_customers c ON c.codigo_cliente = p.cod_agente "
    "WHERE p.oficina_venta IS DISTINCT FROM c.oficina_ventas_ecom",
)
RECODE_CHAINS_SQL = frag.statement(
    [],
    "SELECT actual_codigo_ac, cod_ac_reemplazar, issue, next_code FROM (SELECT r.actual_codigo_ac, r.cod_ac_reemplazar, "
    "CASE WHEN r.cod_ac_reemplazar IS NULL THEN 'sin destino' WHEN r.cod_ac_reemplazar = 0 THEN 'cero' "
    "WHEN n.actual_codigo_ac IS NOT NULL THEN 'cadena' END AS issue, CASE WHEN r.cod_ac_reemplazar <> 0 THEN "
    "n.cod_ac_reemplazar END AS next_code FROM lk_recodes r LEFT JOIN lk_recodes n ON n.actual_codigo_ac = "
    "r.cod_ac_reemplazar AND n.actual_codigo_ac <> r.actual_codigo_ac) WHERE issue IS NOT NULL",
)
RECODE_CLOSURE_SQL = frag.statement_recursive(
    [
        "edges AS (SELECT actual_codigo_ac AS s, cod_ac_reemplazar AS d FROM lk_recodes WHERE cod_ac_reemplazar "
        "IS NOT NULL)",
        "walk(code, cur, hops, path, status) AS (SELECT actual_codigo_ac, actual_codigo_ac, 0, [actual_codigo_ac], "
        "'active' FROM lk_recodes UNION ALL SELECT w.code, CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN "
        "w.cur ELSE e.d END, CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN w.hops ELSE w.hops + 1 END, "
        "CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN w.path ELSE list_append(w.path, e.d) END, "
        "CASE WHEN e.d IS NULL THEN 'done' WHEN list_contains(w.path, e.d) THEN 'cycle' ELSE 'active' END "
        "FROM walk w LEFT JOIN edges e ON e.s = w.cur WHERE w.status = 'active')",
    ],
    "SELECT code AS actual_codigo_ac, CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS final_code, "
    "CAST(hops AS INTEGER) AS hops, status = 'cycle' AS cycle FROM walk WHERE status <> 'active'",
)
CLEAN_AMOUNTS_SQL = (
    "SELECT raw, " + frag.amount_sql("raw") + " AS amount FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(
        f"SELECT {m} AS raw FROM {s.table} WHERE src_line > {s.header_lines}" for s in FEEDS.values() for m in MEASURES
    )
    + "))"
)
CLEAN_CODES_SQL = (
    "SELECT raw, " + frag.code_sql("raw") + " AS code FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(
        f"SELECT {c} AS raw FROM {s.table} WHERE src_line > {s.header_lines}" for s in FEEDS.values() for c in s.codes
    )
    + "))"
)
UNION_ALL_SQL = frag.statement(
    [],
    "SELECT 'compra' AS feed, src_file, src_line, oficina_venta, tipologia, sector, categoria, sub_categoria, linea, "
    "marca, mes, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, venta_nta_acum_anio_anterior FROM "
    "load_purchases UNION ALL SELECT 'directa', src_file, src_line, oficina_venta, tipologia, sector, categoria, "
    "sub_categoria, linea, marca, mes, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, "
    "venta_nta_acum_anio_anterior FROM load_direct_sales UNION ALL SELECT 'calle', src_file, src_line, NULL, "
    "tipologia, sector, categoria, sub_categoria, linea, marca, mes, venta_nta_acum_anio_actual, "
    "ppto_nta_acum_anio_actual, venta_nta_acum_anio_anterior FROM load_street_sales",
)
JOIN_COALESCE_SQL = frag.statement(
    [],
    "SELECT coalesce(l.cod_agente, r.cod_agente) AS cod_agente, coalesce(l.mes, r.mes) AS mes, l.compras, "
    "r.ventas_calle FROM (SELECT cod_agente, mes, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) "
    "AS compras FROM load_purchases WHERE cod_agente IS NOT NULL AND mes IS NOT NULL GROUP BY ALL) l FULL JOIN ("
    "SELECT cod_agente_comercial AS cod_agente, mes, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) "
    "AS ventas_calle FROM load_street_sales WHERE cod_agente_comercial IS NOT NULL AND mes IS NOT NULL GROUP BY ALL) r "
    "ON l.cod_agente = r.cod_agente AND l.mes = r.mes",
)
_BUNDLES = [
    "bundles AS (SELECT l.*, p.clave IS NOT NULL AS mapped FROM load_purchases l LEFT JOIN lk_products p "
    "ON p.clave = l.sector || l.categoria || l.sub_categoria || l.linea || l.marca)",
]
ALERT_UNMAPPED_BUNDLES_SQL = frag.statement(
    _BUNDLES,
    f"SELECT src_file, src_line, {frag.PRODUCT_SQL}, venta_nta_acum_anio_actual FROM bundles "
    "WHERE NOT mapped AND contains(lower(sub_categoria), 'amarr')",
)
COLLECT_ALERTS_SQL = frag.statement(
    _BUNDLES,
    "SELECT src_file, src_line, 'valor faltante' AS description FROM bundles WHERE "
    + " OR ".join(f"{c} IS NULL" for c in ("src_file", "src_line", *PURCHASES.columns))
    + " UNION ALL SELECT src_file, src_line, 'monto invalido' FROM bundles WHERE "
    + " OR ".join(f"{m} IS NULL" for m in MEASURES)
    + " UNION ALL SELECT src_file, src_line, 'amarre sin homologar' FROM bundles WHERE NOT mapped AND "
    "contains(lower(sub_categoria), 'amarr')",
)
ROUTE_FILES_SQL = (
    "SELECT file_path, feed, max(received_at) AS last_received_at, count(*) AS uploads FROM ("
    + " UNION ALL ".join(
        f"SELECT file_path, '{feed}' AS feed, received_at FROM landing_files WHERE (contains(file_path, 'csv') "
        f"OR contains(file_path, 'txt')) AND contains(file_path, '{marker}')"
        for feed, marker in (("directa", "directa"), ("calle", "calle"), ("compra", "compra"), ("driver", "drive"))
    )
    + ") GROUP BY ALL"
)
BAD_AMOUNT_LINES_SQL = " UNION ALL ".join(
    f"(SELECT '{feed}' AS feed, src_file, src_line, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, "
    f"venta_nta_acum_anio_anterior, 'monto invalido' AS description FROM {load} WHERE "
    + " OR ".join(f"{m} IS NULL" for m in MEASURES)
    + ")"
    for feed, load in (("compra", "load_purchases"), ("directa", "load_direct_sales"), ("calle", "load_street_sales"))
)
BAD_AMOUNT_LINES_SQL = frag.statement([], BAD_AMOUNT_LINES_SQL)
MISROUTED_RECODES_SQL = frag.statement_recursive(
    [
        "edges AS (SELECT actual_codigo_ac AS s, cod_ac_reemplazar AS d FROM lk_recodes WHERE cod_ac_reemplazar "
        "IS NOT NULL)",
        "walk(code, cur, hops, path, status) AS (SELECT actual_codigo_ac, actual_codigo_ac, 0, [actual_codigo_ac], "
        "'active' FROM lk_recodes UNION ALL SELECT w.code, CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN "
        "w.cur ELSE e.d END, CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN w.hops ELSE w.hops + 1 END, "
        "CASE WHEN e.d IS NULL OR list_contains(w.path, e.d) THEN w.path ELSE list_append(w.path, e.d) END, "
        "CASE WHEN e.d IS NULL THEN 'done' WHEN list_contains(w.path, e.d) THEN 'cycle' ELSE 'active' END "
        "FROM walk w LEFT JOIN edges e ON e.s = w.cur WHERE w.status = 'active')",
        "closure AS (SELECT code, CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS final_code, "
        "status = 'cycle' AS cycle FROM walk WHERE status <> 'active')",
    ],
    "SELECT p.src_file, p.src_line, p.cod_agente AS loaded_cod_agente, coalesce(r.cod_ac_reemplazar, p.cod_agente) "
    "AS one_hop_cod_agente, c.final_code, c.cycle, p.venta_nta_acum_anio_actual FROM load_purchases p "
    "JOIN closure c ON c.code = p.cod_agente LEFT JOIN lk_recodes r ON r.actual_codigo_ac = p.cod_agente "
    "WHERE c.cycle OR coalesce(r.cod_ac_reemplazar, p.cod_agente) IS DISTINCT FROM c.final_code",
)
