"""Column layouts of the three sales feeds and the lookup sheet.

The names are those of the source system's extracts. A feed's spec says how
many leading lines of each file are titles or headers, which cells hold codes
(cleaned to integers) and which hold amounts.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five product hierarchy columns, coarse to fine.
PRODUCT = ("sector", "categoria", "sub_categoria", "linea", "marca")

# Amount columns: current year, budget, prior year.
ACTUAL = "venta_nta_acum_anio_actual"
BUDGET = "ppto_nta_acum_anio_actual"
PRIOR = "venta_nta_acum_anio_anterior"
MEASURES = (ACTUAL, BUDGET, PRIOR)

LINE_KEY = ("src_file", "src_line")


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one sales extract."""

    feed: str  # short feed name used in reports and alerts
    table: str  # raw-line table name
    header_lines: int  # leading lines of each file that are not data
    columns: tuple[str, ...]  # data columns in file order
    codes: tuple[str, ...]  # columns cleaned to integers by the code rule
    encoding: str = "UTF-8"

    @property
    def texts(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.codes and c not in MEASURES)


PURCHASES = FeedSpec(
    feed="compra",
    table="purchases",
    header_lines=2,
    columns=(
        "cod_oficina", "oficina_venta", "cod_agente", "agente", "nombre_comercial", "barrio",
        "cod_canal", "canal", "cod_sub_canal", "sub_canal", "cod_tipologia", "tipologia",
        "agrupacion", "formato", *PRODUCT, "mes", *MEASURES,
    ),
    codes=("cod_oficina", "cod_agente", "mes"),
)

DIRECT = FeedSpec(
    feed="directa",
    table="direct_sales",
    header_lines=1,
    columns=(
        "cod_oficina", "oficina_venta", "cod_canal", "canal", "cod_sub_canal", "sub_canal",
        "cod_tipologia", "tipologia", "agrupacion_clientes", "formato", *PRODUCT, "mes", *MEASURES,
    ),
    codes=("cod_oficina", "mes"),
    encoding="ISO-8859-1",
)

STREET = FeedSpec(
    feed="calle",
    table="street_sales",
    header_lines=2,
    columns=(
        "cod_canal", "canal", "cod_sub_canal", "sub_canal", "cod_tipologia", "tipologia",
        "cod_agente_comercial", *PRODUCT, "mes", *MEASURES,
    ),
    codes=("cod_agente_comercial", "mes"),
)

FEEDS = {s.feed: s for s in (PURCHASES, DIRECT, STREET)}

# The lookup sheet: five blocks side by side, parted by sepN columns.
PRODUCT_BLOCK = (
    "clave", "id_consecutivo", "sector", "vacio1", "categoria_producto", "vacio2",
    "subcategoria_producto", "vacio3", "linea_producto", "vacio4", "marca_producto", "vacio5",
    "vacio6", "id_consecutivo2", "sector2", "vacio7", "categoria_producto2", "vacio8",
    "subcategoria_producto2", "vacio9", "linea_producto2", "vacio10", "marca_producto2", "vacio11",
)
# The replacement product values, in PRODUCT order.
PRODUCT_VALUES = ("vacio7", "vacio8", "vacio9", "vacio10", "vacio11")
SHOP_TYPE_BLOCK = (
    "codigo_tipologia", "tipologia", "codigo_canal_transformado", "canal_transformado",
    "codigo_subcanal_transformado", "subcanal_transformado", "segmento", "segmento_transformado",
)
FORMAT_BLOCK = (
    "formato_orig", "canal_transformado2", "subcanal_transformado2", "segmento2", "agrupacion",
    "formato",
)
RECODE_BLOCK = ("actual_codigo_ac", "cod_ac_reemplazar")
CUSTOMER_BLOCK = ("codigo_cliente", "nombre_cliente", "oficina_ventas_ecom")

# Allocation levels for purchases, fine to coarse.
PURCHASE_LEVELS = (
    ("oficina_venta", "cod_agente", "sector", "mes"),
    ("oficina_venta", "cod_agente", "sector"),
    ("oficina_venta", "cod_agente"),
)
PURCHASE_GROUP = ("oficina_venta", "cod_agente", *PRODUCT, "mes")

# Allocation levels for direct sales, fine to coarse.
DIRECT_LEVELS = (
    ("oficina_venta", "trans_segmento", "trans_agrupacion", "trans_formato", "sector", "mes"),
    ("oficina_venta", "trans_segmento", "trans_agrupacion", "trans_formato", "sector"),
    ("oficina_venta", "sector"),
)
DIRECT_GROUP = (
    "cod_oficina", "oficina_venta", "canal", "sub_canal", "tipologia", "trans_canal",
    "trans_sub_canal", "trans_segmento", "trans_agrupacion", "trans_formato", *PRODUCT, "mes",
)
STREET_GROUP = (
    "oficina_venta", "canal", "sub_canal", "tipologia", "cod_agente_comercial", "nombre_ac",
    "trans_canal", "trans_sub_canal", "trans_segmento", *PRODUCT, "mes",
)

# Sectors left out of allocation (matched as case-insensitive substrings).
EXCLUDED_SECTORS = ("helados", "otros no operacional", "otros oper no ccial", "servicios")
# Marker of amounts booked to no category (case-insensitive substring).
UNASSIGNED = "sin asignar"
# Marker of product bundles in the sub-category (case-insensitive substring).
BUNDLE = "amarr"

# Shop type that receives purchases with no sell-out mix.
DEFAULT_SHOP_TYPE = "Tienda Mixta"
# Street defaults for lines whose shop type is unassigned.
STREET_DEFAULTS = {
    "cod_canal": "T",
    "canal": "Tradicional",
    "cod_sub_canal": "TD",
    "sub_canal": "Tiendas",
    "cod_tipologia": "TG",
    "tipologia": "Tienda Mixta",
}
# Placeholder for direct-sales attributes that do not apply.
PLACEHOLDER = "-"

# Reconciliation tolerances: absolute for allocation, relative for the split.
PERMISSIBLE_DIFF_TOTAL = 1000
PERMISSIBLE_DIFF_SHARE = 0.01

#: The lookup sheet's columns in file order: the five blocks and what separates them.
LOOKUP_SHEET_COLUMNS = (
    "clave", "id_consecutivo", "sector", "vacio1", "categoria_producto", "vacio2", "subcategoria_producto", "vacio3",
    "linea_producto", "vacio4", "marca_producto", "vacio5", "vacio6", "id_consecutivo2", "sector2", "vacio7",
    "categoria_producto2", "vacio8", "subcategoria_producto2", "vacio9", "linea_producto2", "vacio10", "marca_producto2",
    "vacio11",
    "sep2", "sep3", "sep4", "sep5", "sep6", "sep7", "sep8", "sep9", "sep10",
    "codigo_tipologia", "tipologia", "codigo_canal_transformado", "canal_transformado", "codigo_subcanal_transformado",
    "subcanal_transformado", "segmento", "segmento_transformado",
    "sep11", "sep12", "sep13", "sep14",
    "formato_orig", "canal_transformado2", "subcanal_transformado2", "segmento2", "agrupacion", "formato",
    "sep15", "sep16", "sep17",
    "actual_codigo_ac", "cod_ac_reemplazar",
    "sep18", "sep19",
    "codigo_cliente", "nombre_cliente", "oficina_ventas_ecom",
)
