"""Cutting the lookup sheet into its five lookups.

The sheet holds five unrelated tables side by side. Each block is cut out,
lines blank across the block are dropped, and repeated keys keep the line
that comes first in the sheet (smallest ``fila``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_code
from ventaflow.operators.lookup import first_per_key
from ventaflow.spec import (
    CUSTOMER_BLOCK,
    FORMAT_BLOCK,
    PRODUCT,
    PRODUCT_BLOCK,
    PRODUCT_VALUES,
    RECODE_BLOCK,
    SHOP_TYPE_BLOCK,
)


def _block(sheet: DataFrame, cols: Sequence[str], version: Sequence[str] = ()) -> DataFrame:
    """Rows of the sheet restricted to a block, minus lines null across it."""
    return sheet.select("fila", *version, *cols).na.drop("all", subset=list(cols))


def products(sheet: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """clave -> the five replacement product values (first line wins).

    ``version`` names columns that tell several sheets in one table apart."""
    b = _block(sheet, PRODUCT_BLOCK, version).where(F.col("clave").isNotNull())
    b = b.select(*version, "clave", *[F.col(v).alias(p) for v, p in zip(PRODUCT_VALUES, PRODUCT)], "fila")
    return first_per_key(b, [*version, "clave"], ["fila"])


def shop_types(sheet: DataFrame) -> DataFrame:
    """tipologia -> transformed channel, sub-channel and segment."""
    b = _block(sheet, SHOP_TYPE_BLOCK).where(F.col("tipologia").isNotNull())
    b = b.select("tipologia", "canal_transformado", "subcanal_transformado", "segmento_transformado", "fila")
    return first_per_key(b, ["tipologia"], ["fila"])


def formats(sheet: DataFrame) -> DataFrame:
    """formato_orig -> five transformed attributes of the store format."""
    b = _block(sheet, FORMAT_BLOCK).where(F.col("formato_orig").isNotNull())
    return first_per_key(b.select(*FORMAT_BLOCK, "fila"), ["formato_orig"], ["fila"])


def agent_recodes(sheet: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """Retired agent code -> replacement code, both cleaned as codes; ``version`` as in ``products``."""
    b = _block(sheet, RECODE_BLOCK, version).select(
        *version,
        clean_code("actual_codigo_ac").alias("actual_codigo_ac"),
        clean_code("cod_ac_reemplazar").alias("cod_ac_reemplazar"),
        "fila",
    )
    b = b.where(F.col("actual_codigo_ac").isNotNull())
    return first_per_key(b, [*version, "actual_codigo_ac"], ["fila"])


def customers(sheet: DataFrame) -> DataFrame:
    """Agent code -> customer name and sales office (raw text)."""
    b = _block(sheet, CUSTOMER_BLOCK).select(
        clean_code("codigo_cliente").alias("codigo_cliente"),
        "nombre_cliente",
        "oficina_ventas_ecom",
        "fila",
    )
    b = b.where(F.col("codigo_cliente").isNotNull())
    return first_per_key(b, ["codigo_cliente"], ["fila"])
