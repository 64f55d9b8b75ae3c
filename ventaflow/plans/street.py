"""Street (sell-out) pipeline: shop-type attributes, defaults for unassigned
shop types, agent recode, agent name and office, then sums by 15 keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.predicates import contains_any
from ventaflow.operators import aggregate as agg
from ventaflow.operators.enrich import normalize_products, recode_agents
from ventaflow.operators.lookup import lookup_enrich, lookup_overwrite
from ventaflow.operators.quality import null_column_alerts
from ventaflow.plans import sql_fragments as frag
from ventaflow.plans.common import Lookups, lines, load_street_sales, lookups
from ventaflow.spec import (
    LINE_KEY,
    MEASURES,
    PRODUCT,
    STREET,
    STREET_DEFAULTS,
    STREET_GROUP,
    UNASSIGNED,
)

ENRICHED_COLUMNS = (
    *LINE_KEY, "cod_canal", "canal", "cod_sub_canal", "sub_canal", "cod_tipologia", "tipologia",
    "cod_agente_comercial", "nombre_ac", "oficina_venta", "trans_canal", "trans_sub_canal",
    "trans_segmento", *PRODUCT, "mes", *MEASURES,
)
STREET_SUMS = {
    "sum_venta_actual": "venta_nta_acum_anio_actual",
    "sum_venta_ppto": "ppto_nta_acum_anio_actual",
    "sum_venta_anterior": "venta_nta_acum_anio_anterior",
}


def with_defaults(df: DataFrame, test_col: str = "tipologia") -> DataFrame:
    """Fixed channel and shop-type values where the shop type is unassigned.

    One projection, so every column is tested against the original shop type
    even though the shop type itself is overwritten too.
    """
    hit = contains_any(test_col, [UNASSIGNED])
    return df.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in STREET_DEFAULTS.items()})


def enrich(loaded: DataFrame, lk: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """Street lines enriched in order: attributes by the original shop type,
    defaults, agent recode, then agent name and office by the new code.
    ``keep`` names further columns to keep."""
    df = normalize_products(loaded, lk.products)
    df = lookup_overwrite(
        df,
        lk.shop_types,
        {"tipologia": "tipologia"},
        {
            "trans_canal": "canal_transformado",
            "trans_sub_canal": "subcanal_transformado",
            "trans_segmento": "segmento_transformado",
        },
        tag="st",
    )
    df = with_defaults(df)
    df = recode_agents(df, lk.recodes, "cod_agente_comercial")
    df = lookup_overwrite(
        df,
        lk.customers,
        {"cod_agente_comercial": "codigo_cliente"},
        {"nombre_ac": "nombre_cliente", "oficina_venta": "oficina_ventas_ecom"},
        tag="sc",
    )
    return df.select(*ENRICHED_COLUMNS, *keep)


def enriched_street(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(load_street_sales(spark, folder), lookups(spark, folder))


def street_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched street lines that may hold copies, for sums."""
    return enrich(lines(spark, folder, STREET), lookups(spark, folder))


def report(enriched: DataFrame) -> DataFrame:
    """Street report: sums by the 15 report keys over lines not all zero; ``enriched`` may hold copies."""
    return agg.sum_lines(enriched, STREET_GROUP, STREET_SUMS, STREET_GROUP)


# ---- queries ---------------------------------------------------------------


def enrich_street(spark: SparkSession, folder: str) -> DataFrame:
    """Street lines with shop-type attributes, defaults, recode, name and office."""
    return enriched_street(spark, folder)


def enrich_street_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched street lines holding a null, naming the null columns."""
    return null_column_alerts(enriched_street(spark, folder), ENRICHED_COLUMNS, LINE_KEY)


def street_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched street sales summed by 15 keys for the three measures."""
    return report(street_lines(spark, folder))


def override_where(spark: SparkSession, folder: str) -> DataFrame:
    """Street lines with defaults applied where the shop type is unassigned."""
    return with_defaults(load_street_sales(spark, folder)).select(
        *LINE_KEY, *STREET_DEFAULTS.keys()
    )


def lookup_enrich_street(spark: SparkSession, folder: str) -> DataFrame:
    """Customer name and office per street line by agent code, '-' when unknown."""
    df = lookup_enrich(
        load_street_sales(spark, folder),
        lookups(spark, folder).customers,
        {"cod_agente_comercial": "codigo_cliente"},
        {"nombre_ac": "nombre_cliente", "oficina_venta": "oficina_ventas_ecom"},
        default="-",
    )
    return df.select(*LINE_KEY, "cod_agente_comercial", "nombre_ac", "oficina_venta")


# ---- DuckDB statements of what the queries above return ------------------

ENRICH_STREET_SQL = frag.statement(frag.STREET_ENRICH, f"SELECT {frag.STREET_COLUMNS} FROM enr_street")
_SG = (
    "oficina_venta, canal, sub_canal, tipologia, cod_agente_comercial, nombre_ac, trans_canal, trans_sub_canal, "
    "trans_segmento, sector, categoria, sub_categoria, linea, marca, mes"
)
STREET_REPORT_SQL = frag.statement(
    frag.STREET_ENRICH,
    f"SELECT {_SG}, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS sum_venta_actual, "
    "CAST(sum(coalesce(ppto_nta_acum_anio_actual, 0)) AS BIGINT) AS sum_venta_ppto, "
    "CAST(sum(coalesce(venta_nta_acum_anio_anterior, 0)) AS BIGINT) AS sum_venta_anterior FROM enr_street "
    f"WHERE {frag.NOT_ALL_ZERO} AND "
    + " AND ".join(f"{k.strip()} IS NOT NULL" for k in _SG.split(","))
    + f" GROUP BY {_SG}",
)
OVERRIDE_WHERE_SQL = frag.statement(
    [],
    "SELECT src_file, src_line, "
    + ", ".join(
        f"CASE WHEN contains(lower(tipologia), 'sin asignar') THEN '{v}' ELSE {c} END AS {c}"
        for c, v in STREET_DEFAULTS.items()
    )
    + " FROM load_street_sales",
)
LOOKUP_ENRICH_STREET_SQL = frag.statement(
    [],
    "SELECT s.src_file, s.src_line, s.cod_agente_comercial, CASE WHEN c.codigo_cliente IS NULL THEN '-' "
    "ELSE c.nombre_cliente END AS nombre_ac, CASE WHEN c.codigo_cliente IS NULL THEN '-' ELSE c.oficina_ventas_ecom "
    "END AS oficina_venta FROM load_street_sales s LEFT JOIN lk_customers c ON c.codigo_cliente = s.cod_agente_comercial",
)
ENRICH_STREET_ALERTS_SQL = frag.statement(
    frag.STREET_ENRICH,
    "SELECT src_file, src_line, nc AS null_columns, 'valor faltante' AS description FROM (SELECT src_file, "
    "src_line, list_filter(["
    + ", ".join(f"CASE WHEN {c.strip()} IS NULL THEN '{c.strip()}' END" for c in frag.STREET_COLUMNS.split(","))
    + "], lambda x: x IS NOT NULL) AS nc FROM enr_street) WHERE len(nc) > 0",
)
