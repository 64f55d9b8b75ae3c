"""Row selections and flags over loaded purchases, and single-lookup queries.

These are the building blocks users compose into their own checks: a
comparison, a compound comparison, a pattern, an OR of ANDs, the first N
matches in file order, and boolean flags that keep every row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions import predicates as pred
from ventaflow.functions.custom import apply_converters, filter_custom, python_converter, python_predicate
from ventaflow.operators.lookup import lookup_overwrite as overwrite
from ventaflow.operators.lookup import lookup_replace as replace
from ventaflow.operators.lookup import lookup_replace_where as replace_where
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans.common import load_purchases, loaded, lookup_sheet, lookups, raw
from ventaflow.sources.extracts import data_lines
from ventaflow.spec import ACTUAL, BUNDLE, LINE_KEY, MEASURES, PRIOR, PURCHASES, SHOP_TYPE_BLOCK


def filter_compare(spark: SparkSession, folder: str, value: str = "Tienda Mixta") -> DataFrame:
    """Purchases lines whose shop type differs from ``value`` (null differs)."""
    df = loaded(spark, folder, PURCHASES, ["tipologia"])
    return df.where(pred.compare("tipologia", "diff", value)).select(*LINE_KEY, "tipologia")


def filter_compound(spark: SparkSession, folder: str, month: int = 6, ops: str = "equal_or_less") -> DataFrame:
    """Purchases lines whose cleaned month passes a compound comparison."""
    df = loaded(spark, folder, PURCHASES, ["mes"])
    return df.where(pred.compound("mes", ops, month)).select(*LINE_KEY, "mes")


def filter_regex(spark: SparkSession, folder: str, pattern: str = BUNDLE) -> DataFrame:
    """Purchases lines whose sub-category matches a case-insensitive pattern."""
    df = loaded(spark, folder, PURCHASES, ["sub_categoria"])
    return df.where(pred.matches("sub_categoria", pattern)).select(*LINE_KEY, "sub_categoria")


def filter_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases lines meeting any of two criteria, each an AND of conditions:
    dairy sector with positive current-year amount, or drugstores with a
    known neighbourhood."""
    rules = [
        {
            "sector": lambda c: pred.contains_any(c, ["lacteos"]),
            "venta_nta_acum_anio_actual": lambda c: c > 0,
        },
        {
            "tipologia": lambda c: c == "Drogueria",
            "barrio": lambda c: c.isNotNull(),
        },
    ]
    df = loaded(spark, folder, PURCHASES, ["sector", "tipologia", "barrio", "venta_nta_acum_anio_actual"])
    return df.where(pred.criteria(rules)).select(*LINE_KEY, "sector", "tipologia", "venta_nta_acum_anio_actual")


def first_n_matches(spark: SparkSession, folder: str, prefix: str = "Tienda", n: int = 10) -> DataFrame:
    """The first ``n`` purchases lines in file order whose trade name starts
    with ``prefix``. A distributed top-k: each task keeps its best ``n``."""
    df = loaded(spark, folder, PURCHASES, ["nombre_comercial"])
    hits = df.where(pred.starts_with_any("nombre_comercial", [prefix]))
    return hits.orderBy(*LINE_KEY).limit(n).select(*LINE_KEY, "nombre_comercial")


def flag_empty_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases data lines whose three raw amount cells are all empty or zero."""
    lines = data_lines(raw(spark, folder, PURCHASES), PURCHASES)
    flag = pred.empty_or_zero(MEASURES)
    return lines.select(*LINE_KEY, flag.alias("empty_or_zero"), (~flag).alias("not_empty_or_zero"))


def flag_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup sheet lines blank across the shop-type block."""
    return lookup_sheet(spark, folder).select("fila", pred.all_blank(SHOP_TYPE_BLOCK).alias("blank"))


def flag_prefix(spark: SparkSession, folder: str, prefixes: tuple[str, ...] = ("Tienda", "Super")) -> DataFrame:
    """Purchases lines whose stripped trade name starts with a prefix."""
    df = loaded(spark, folder, PURCHASES, ["nombre_comercial"])
    return df.select(*LINE_KEY, pred.starts_with_any("nombre_comercial", prefixes).alias("starts"))


def flag_contains(spark: SparkSession, folder: str, terms: tuple[str, ...] = ("mayorista", "central")) -> DataFrame:
    """Purchases lines whose agent name contains a term, ignoring case."""
    df = loaded(spark, folder, PURCHASES, ["agente"])
    return df.select(*LINE_KEY, pred.contains_any("agente", terms).alias("contains"))


def flag_not_contains(
    spark: SparkSession, folder: str, terms: tuple[str, ...] = ("mayorista", "central")
) -> DataFrame:
    """Purchases lines whose agent name contains none of the terms."""
    df = loaded(spark, folder, PURCHASES, ["agente"])
    return df.select(*LINE_KEY, pred.not_contains_any("agente", terms).alias("not_contains"))


def lookup_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases agent codes replaced by their recode where there is one."""
    df = load_purchases(spark, folder).withColumn("original_cod_agente", F.col("cod_agente"))
    df = replace(df, lookups(spark, folder).recodes, {"cod_agente": "actual_codigo_ac"}, {"cod_agente": "cod_ac_reemplazar"})
    return df.select(*LINE_KEY, "original_cod_agente", "cod_agente")


def lookup_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchases agent name overwritten from the customer lookup."""
    df = overwrite(
        load_purchases(spark, folder), lookups(spark, folder).customers,
        {"cod_agente": "codigo_cliente"}, {"agente": "nombre_cliente"},
    )
    return df.select(*LINE_KEY, "cod_agente", "agente")


def lookup_replace_where(spark: SparkSession, folder: str) -> DataFrame:
    """Office name from the agent's customer entry where the office code is missing."""
    df = replace_where(
        load_purchases(spark, folder), lookups(spark, folder).customers,
        {"cod_agente": "codigo_cliente"}, {"oficina_venta": "oficina_ventas_ecom"},
        mask=F.col("cod_oficina").isNull(),
    )
    return df.select(*LINE_KEY, "cod_oficina", "oficina_venta")


#: Legal forms at the end of a company's name.
LEGAL_FORM = re.compile(r" +(?:S\.A\.S\.|SAS|Ltda|y Cia)\Z", re.IGNORECASE | re.ASCII)


def without_legal_form(name: str) -> str:
    """A company's name without spaces around it and without its legal form."""
    return LEGAL_FORM.sub("", name.strip(" "))


def fell_by_half(current: int | None, prior: int | None) -> bool:
    """Whether a positive amount of the prior year has fallen to less than half."""
    return current is not None and prior is not None and prior > 0 and 2 * current < prior


def custom_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases lines that fell by half, with agents' plain names: plain Python functions over real lines."""
    lines = loaded(spark, folder, PURCHASES, ["agente", ACTUAL, PRIOR])
    kept = filter_custom(lines, [ACTUAL, PRIOR], python_predicate(fell_by_half))
    named = apply_converters(kept, {"agente": python_converter(without_legal_form)})
    return named.select(*LINE_KEY, "agente", ACTUAL, PRIOR)


# ---- DuckDB statements of what the queries above return ------------------

_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
FILTER_COMPARE_SQL = frag.statement(
    [], "SELECT src_file, src_line, tipologia FROM load_purchases WHERE tipologia IS DISTINCT FROM 'Tienda Mixta'"
)
FILTER_COMPOUND_SQL = frag.statement([], "SELECT src_file, src_line, mes FROM load_purchases WHERE mes = 6 OR mes < 6")
FILTER_REGEX_SQL = frag.statement(
    [], "SELECT src_file, src_line, sub_categoria FROM load_purchases WHERE regexp_matches(sub_categoria, '(?i)amarr')"
)
FILTER_CRITERIA_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, sector, tipologia, venta_nta_acum_anio_actual FROM load_purchases WHERE "
    "coalesce(contains(lower(sector), 'lacteos') AND venta_nta_acum_anio_actual > 0, false) OR "
    "coalesce(tipologia = 'Drogueria' AND barrio IS NOT NULL, false)",
)
FIRST_N_MATCHES_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, nombre_comercial FROM load_purchases WHERE starts_with("
    + _STRIP.format("nombre_comercial") + ", 'Tienda') ORDER BY src_file, src_line LIMIT 10",
)
FLAG_EMPTY_OR_ZERO_SQL = frag.statement(
    [
        "raw_lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_file, src_line) AS __rn "
        "FROM purchases WHERE src_line >= 3) WHERE __rn = 1)",
        "ez AS (SELECT src_file, src_line, "
        + " AND ".join(
            f"coalesce({_STRIP.format(m)} IN ('', '0'), true)"
            for m in ("venta_nta_acum_anio_actual", "ppto_nta_acum_anio_actual", "venta_nta_acum_anio_anterior")
        )
        + " AS e FROM raw_lines)",
    ],
    "SELECT src_file, src_line, e AS empty_or_zero, NOT e AS not_empty_or_zero FROM ez",
)
FLAG_BLANK_ROWS_SQL = (
    "SELECT fila, "
    + " AND ".join(f"coalesce({_STRIP.format(c)}, '') = ''" for c in SHOP_TYPE_BLOCK)
    + " AS blank FROM lookup_sheet"
)
FLAG_PREFIX_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, coalesce(starts_with(" + _STRIP.format("nombre_comercial") + ", 'Tienda') OR "
    "starts_with(" + _STRIP.format("nombre_comercial") + ", 'Super'), false) AS starts FROM load_purchases",
)
FLAG_CONTAINS_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, coalesce(contains(lower(agente), 'mayorista') OR contains(lower(agente), 'central'), "
    "false) AS contains FROM load_purchases",
)
FLAG_NOT_CONTAINS_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, NOT coalesce(contains(lower(agente), 'mayorista') OR contains(lower(agente), "
    "'central'), false) AS not_contains FROM load_purchases",
)
LOOKUP_REPLACE_SQL = frag.statement(
    [],
    "SELECT p.src_file, p.src_line, p.cod_agente AS original_cod_agente, coalesce(r.cod_ac_reemplazar, p.cod_agente) "
    "AS cod_agente FROM load_purchases p LEFT JOIN lk_recodes r ON r.actual_codigo_ac = p.cod_agente",
)
LOOKUP_OVERWRITE_SQL = frag.statement(
    [],
    "SELECT p.src_file, p.src_line, p.cod_agente, c.nombre_cliente AS agente FROM load_purchases p "
    "LEFT JOIN lk_customers c ON c.codigo_cliente = p.cod_agente",
)
LOOKUP_REPLACE_WHERE_SQL = frag.statement(
    [],
    "SELECT p.src_file, p.src_line, p.cod_oficina, CASE WHEN p.cod_oficina IS NULL THEN c.oficina_ventas_ecom "
    "ELSE p.oficina_venta END AS oficina_venta FROM load_purchases p "
    "LEFT JOIN lk_customers c ON c.codigo_cliente = p.cod_agente",
)
