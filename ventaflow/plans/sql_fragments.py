"""DuckDB SQL building blocks that state, independently of the Spark plans,
what the loaders and lookups return. Each query module combines them into a
full statement named after the query (``<NAME>_SQL``); the tests run those
statements over the same tables and compare.

The statements read the raw tables by their names (purchases, direct_sales,
street_sales, lookup_sheet, landing_files).
"""

from __future__ import annotations

from ventaflow.functions.cleaning import MISSING_TOKENS
from ventaflow.spec import DIRECT, MEASURES, PURCHASES, STREET, FeedSpec

TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def code_sql(x: str) -> str:
    """Code rule: tokens/null/empty -> null; first run of '-' and digits;
    no digits -> 0; two or more '-' or overflow -> null."""
    signs = f"regexp_extract({x}, '(-*)([0-9]+)', 1)"
    digits = f"regexp_extract({x}, '(-*)([0-9]+)', 2)"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' OR {x} IN ({TOKENS}) THEN NULL "
        f"WHEN {digits} = '' THEN 0 WHEN length({signs}) >= 2 THEN NULL "
        f"ELSE try_cast({signs} || {digits} AS BIGINT) END)"
    )


def amount_sql(x: str) -> str:
    """Amount rule: drop '.' and ','; null/empty/no digits -> 0; else as codes."""
    y = f"regexp_replace({x}, '[.,]', '', 'g')"
    signs = f"regexp_extract({y}, '(-*)([0-9]+)', 1)"
    digits = f"regexp_extract({y}, '(-*)([0-9]+)', 2)"
    return (
        f"(CASE WHEN {x} IS NULL OR {y} = '' OR {digits} = '' THEN 0 "
        f"WHEN length({signs}) >= 2 THEN NULL "
        f"ELSE try_cast({signs} || {digits} AS BIGINT) END)"
    )


def text_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END)"


def load_cte(spec: FeedSpec, name: str) -> str:
    cols = []
    for c in spec.columns:
        if c in MEASURES:
            cols.append(f"{amount_sql(c)} AS {c}")
        elif c in spec.codes:
            cols.append(f"{code_sql(c)} AS {c}")
        else:
            cols.append(f"{text_sql(c)} AS {c}")
    return (
        f"{name} AS (SELECT src_file, src_line, {', '.join(cols)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY src_file, src_line) AS __rn FROM {spec.table} "
        f"WHERE src_line > {spec.header_lines}) WHERE __rn = 1)"
    )


LOADS = [
    load_cte(PURCHASES, "load_purchases"),
    load_cte(DIRECT, "load_direct_sales"),
    load_cte(STREET, "load_street_sales"),
]


def _first(select: str, key: str, where: str) -> str:
    return (
        f"SELECT * EXCLUDE (__rn) FROM (SELECT {select}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY fila) AS __rn FROM lookup_sheet WHERE {where}) WHERE __rn = 1"
    )


LOOKUPS = [
    "lk_products AS ("
    + _first(
        "clave, vacio7 AS sector, vacio8 AS categoria, vacio9 AS sub_categoria, vacio10 AS linea, "
        "vacio11 AS marca, fila",
        "clave",
        "clave IS NOT NULL",
    )
    + ")",
    "lk_shop_types AS ("
    + _first(
        "tipologia, canal_transformado, subcanal_transformado, segmento_transformado, fila",
        "tipologia",
        "tipologia IS NOT NULL",
    )
    + ")",
    "lk_formats AS ("
    + _first(
        "formato_orig, canal_transformado2, subcanal_transformado2, segmento2, agrupacion, formato, fila",
        "formato_orig",
        "formato_orig IS NOT NULL",
    )
    + ")",
    "lk_recodes AS (SELECT * EXCLUDE (__rn) FROM (SELECT a AS actual_codigo_ac, b AS cod_ac_reemplazar, fila, "
    "row_number() OVER (PARTITION BY a ORDER BY fila) AS __rn FROM (SELECT "
    + code_sql("actual_codigo_ac") + " AS a, " + code_sql("cod_ac_reemplazar")
    + " AS b, fila FROM lookup_sheet) WHERE a IS NOT NULL) WHERE __rn = 1)",
    "lk_customers AS (SELECT * EXCLUDE (__rn) FROM (SELECT c AS codigo_cliente, nombre_cliente, "
    "oficina_ventas_ecom, fila, row_number() OVER (PARTITION BY c ORDER BY fila) AS __rn FROM (SELECT "
    + code_sql("codigo_cliente") + " AS c, nombre_cliente, oficina_ventas_ecom, fila FROM lookup_sheet) "
    "WHERE c IS NOT NULL) WHERE __rn = 1)",
]

PRODUCT_SQL = "sector, categoria, sub_categoria, linea, marca"


def normalized_cte(name: str, source: str) -> str:
    """Products of ``source`` replaced from lk_products where not null."""
    return (
        f"{name} AS (SELECT s.* EXCLUDE (sector, categoria, sub_categoria, linea, marca), "
        "coalesce(p.sector, s.sector) AS sector, coalesce(p.categoria, s.categoria) AS categoria, "
        "coalesce(p.sub_categoria, s.sub_categoria) AS sub_categoria, coalesce(p.linea, s.linea) AS linea, "
        "coalesce(p.marca, s.marca) AS marca, p.clave IS NOT NULL AS mapped "
        f"FROM {source} s LEFT JOIN lk_products p "
        "ON p.clave = s.sector || s.categoria || s.sub_categoria || s.linea || s.marca)"
    )


PURCHASE_ENRICH = [
    normalized_cte("norm_purchases", "load_purchases"),
    "recoded_purchases AS (SELECT n.* EXCLUDE (cod_agente), coalesce(r.cod_ac_reemplazar, n.cod_agente) "
    "AS cod_agente FROM norm_purchases n LEFT JOIN lk_recodes r ON r.actual_codigo_ac = n.cod_agente)",
    "enr_purchases AS (SELECT n.* EXCLUDE (agente), coalesce(c.nombre_cliente, n.agente) AS agente "
    "FROM recoded_purchases n LEFT JOIN lk_customers c ON c.codigo_cliente = n.cod_agente)",
]

NOT_ALL_ZERO = (
    "NOT (coalesce(venta_nta_acum_anio_actual = 0, false) AND coalesce(ppto_nta_acum_anio_actual = 0, false) "
    "AND coalesce(venta_nta_acum_anio_anterior = 0, false))"
)

GROUP_KEYS = "oficina_venta, cod_agente, sector, categoria, sub_categoria, linea, marca, mes"

PURCHASE_GROUPS = PURCHASE_ENRICH + [
    "groups AS (SELECT " + GROUP_KEYS + ", "
    "CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS sum_venta_actual, "
    "CAST(sum(coalesce(ppto_nta_acum_anio_actual, 0)) AS BIGINT) AS sum_venta_ppto, "
    "CAST(sum(coalesce(venta_nta_acum_anio_anterior, 0)) AS BIGINT) AS sum_venta_anterior "
    "FROM enr_purchases WHERE " + NOT_ALL_ZERO + " AND "
    + " AND ".join(f"{k.strip()} IS NOT NULL" for k in GROUP_KEYS.split(","))
    + " GROUP BY " + GROUP_KEYS + ")",
]


def role_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} = 0 OR contains(lower(sector), 'helados') OR contains(lower(sector), 'otros no operacional') "
        "OR contains(lower(sector), 'otros oper no ccial') OR contains(lower(sector), 'servicios') THEN 'excluded' "
        "WHEN contains(lower(categoria), 'sin asignar') THEN 'pool' "
        f"WHEN {v} < 0 THEN 'negative' ELSE 'recipient' END"
    )


CLASSIFIED = PURCHASE_GROUPS + [
    "classified AS (SELECT " + GROUP_KEYS + ", sum_venta_actual AS v, " + role_sql("sum_venta_actual")
    + " AS role FROM groups)",
]


def hierarchical_cte(name: str, source: str, levels: list[str], keys: str) -> str:
    """Row-level statement of the hierarchical rule over ``source`` (columns
    ``keys``, v, role): T_k and P_k as window sums over each level."""
    t = [
        f"sum(CASE WHEN role = 'recipient' THEN v ELSE 0 END) OVER (PARTITION BY {lv}) AS t{k}"
        for k, lv in enumerate(levels)
    ]
    lvl = "CASE " + " ".join(f"WHEN t{k} > 0 THEN {k}" for k in range(len(levels))) + " END"
    p = [
        f"sum(CASE WHEN role = 'pool' AND pool_level = {k} THEN v ELSE 0 END) OVER (PARTITION BY {lv}) AS p{k}"
        for k, lv in enumerate(levels)
    ]
    factor = " + ".join(f"CASE WHEN t{k} > 0 THEN p{k} / t{k} ELSE 0 END" for k in range(len(levels)))
    return (
        f"{name}_t AS (SELECT *, {', '.join(t)} FROM {source} WHERE role <> 'excluded'), "
        f"{name}_l AS (SELECT *, {lvl} AS pool_level FROM {name}_t), "
        f"{name}_p AS (SELECT *, {', '.join(p)} FROM {name}_l), "
        f"{name} AS (SELECT {keys}, v, role, pool_level, CASE WHEN role = 'recipient' THEN "
        f"CAST(v AS DOUBLE) * (1 + {factor}) WHEN role = 'negative' THEN CAST(v AS DOUBLE) END AS value "
        f"FROM {name}_p)"
    )


PURCHASE_LEVEL_SQL = [
    "oficina_venta, cod_agente, sector, mes",
    "oficina_venta, cod_agente, sector",
    "oficina_venta, cod_agente",
]

ALLOCATED = CLASSIFIED + [hierarchical_cte("alloc", "classified", PURCHASE_LEVEL_SQL, GROUP_KEYS)]


def statement(ctes: list[str], body: str) -> str:
    """A full statement: every fragment as a CTE, then ``body``."""
    return "WITH " + ",\n".join([*LOADS, *LOOKUPS, *ctes]) + "\n" + body


STREET_ENRICH = [
    normalized_cte("norm_street", "load_street_sales"),
    "street_st AS (SELECT n.*, s.canal_transformado AS trans_canal, s.subcanal_transformado AS trans_sub_canal, "
    "s.segmento_transformado AS trans_segmento FROM norm_street n LEFT JOIN lk_shop_types s ON s.tipologia = n.tipologia)",
    "street_def AS (SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN contains(lower(tipologia), 'sin asignar') THEN '{v}' ELSE {c} END AS {c}"
        for c, v in (
            ("cod_canal", "T"), ("canal", "Tradicional"), ("cod_sub_canal", "TD"), ("sub_canal", "Tiendas"),
            ("cod_tipologia", "TG"), ("tipologia", "Tienda Mixta"),
        )
    )
    + ") FROM street_st)",
    "street_rc AS (SELECT s.* EXCLUDE (cod_agente_comercial), coalesce(r.cod_ac_reemplazar, s.cod_agente_comercial) "
    "AS cod_agente_comercial FROM street_def s LEFT JOIN lk_recodes r ON r.actual_codigo_ac = s.cod_agente_comercial)",
    "enr_street AS (SELECT s.*, c.nombre_cliente AS nombre_ac, c.oficina_ventas_ecom AS oficina_venta "
    "FROM street_rc s LEFT JOIN lk_customers c ON c.codigo_cliente = s.cod_agente_comercial)",
]

STREET_COLUMNS = (
    "src_file, src_line, cod_canal, canal, cod_sub_canal, sub_canal, cod_tipologia, tipologia, cod_agente_comercial, "
    "nombre_ac, oficina_venta, trans_canal, trans_sub_canal, trans_segmento, sector, categoria, sub_categoria, linea, "
    "marca, mes, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, venta_nta_acum_anio_anterior"
)

DIRECT_ENRICH = [
    normalized_cte("norm_direct", "load_direct_sales"),
    "enr_direct AS (SELECT d.* EXCLUDE (u), "
    "CASE WHEN u THEN s.canal_transformado ELSE f.canal_transformado2 END AS trans_canal, "
    "CASE WHEN u THEN s.subcanal_transformado ELSE f.subcanal_transformado2 END AS trans_sub_canal, "
    "CASE WHEN u THEN s.segmento_transformado ELSE f.segmento2 END AS trans_segmento, "
    "CASE WHEN u THEN '-' ELSE f.agrupacion END AS trans_agrupacion, "
    "CASE WHEN u THEN '-' ELSE f.formato END AS trans_formato "
    "FROM (SELECT *, coalesce(contains(lower(formato), 'sin asignar'), false) AS u FROM norm_direct) d "
    "LEFT JOIN lk_shop_types s ON s.tipologia = d.tipologia LEFT JOIN lk_formats f ON f.formato_orig = d.formato)",
]

DIRECT_COLUMNS = (
    "src_file, src_line, cod_oficina, oficina_venta, canal, sub_canal, tipologia, formato, trans_canal, "
    "trans_sub_canal, trans_segmento, trans_agrupacion, trans_formato, sector, categoria, sub_categoria, linea, "
    "marca, mes, venta_nta_acum_anio_actual, ppto_nta_acum_anio_actual, venta_nta_acum_anio_anterior"
)

K_SQL = "oficina_venta, cod_agente, sector, categoria, sub_categoria, linea, marca"
K_STREET_SQL = "oficina_venta, cod_agente_comercial, sector, categoria, sub_categoria, linea, marca"
K_JOIN = (
    "f.oficina_venta = w.oficina_venta AND f.cod_agente = w.cod_agente_comercial AND f.sector = w.sector "
    "AND f.categoria = w.categoria AND f.sub_categoria = w.sub_categoria AND f.linea = w.linea AND f.marca = w.marca"
)

WEIGHTS = STREET_ENRICH + [
    "cw AS (SELECT " + K_STREET_SQL + ", tipologia, CAST(greatest(sum(coalesce(venta_nta_acum_anio_actual, 0)), 0) "
    "AS BIGINT) AS weight FROM enr_street WHERE " + NOT_ALL_ZERO + " AND "
    + " AND ".join(f"{k.strip()} IS NOT NULL" for k in (K_STREET_SQL + ", tipologia").split(","))
    + " GROUP BY ALL)",
    "clamped AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY " + K_STREET_SQL + ") AS BIGINT) AS total_weight FROM cw)",
    "first_attrs AS (SELECT tipologia, canal, sub_canal, trans_canal, trans_sub_canal, trans_segmento FROM ("
    "SELECT *, row_number() OVER (PARTITION BY tipologia ORDER BY src_file, src_line) AS __rn FROM enr_street "
    "WHERE " + NOT_ALL_ZERO + " AND tipologia IS NOT NULL) WHERE __rn = 1)",
]


def split_ctes(facts: str) -> list[str]:
    """Split ``facts`` (K, mes, v) across shop types by the clamped weights."""
    fk = ", ".join("f." + k.strip() for k in K_SQL.split(","))
    return [
        "pos AS (SELECT * FROM clamped WHERE total_weight > 0)",
        f"split_rows AS (SELECT {fk}, f.mes, w.tipologia, CAST(f.v AS DOUBLE) * w.weight / w.total_weight AS ventas "
        f"FROM {facts} f JOIN pos w ON {K_JOIN} UNION ALL SELECT {fk}, f.mes, 'Tienda Mixta' AS tipologia, "
        f"CAST(f.v AS DOUBLE) AS ventas FROM {facts} f WHERE NOT EXISTS (SELECT 1 FROM pos w WHERE {K_JOIN}))",
        "split AS (SELECT " + K_SQL + ", mes, tipologia, sum(ventas) AS ventas FROM split_rows GROUP BY ALL "
        "HAVING sum(ventas) <> 0)",
    ]


def statement_recursive(ctes: list[str], body: str) -> str:
    return "WITH RECURSIVE " + ",\n".join([*LOADS, *LOOKUPS, *ctes]) + "\n" + body
