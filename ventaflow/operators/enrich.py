"""Enrichment steps shared by the feeds: product normalisation and agent
recoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import composite_key
from ventaflow.operators.lookup import HIT, finish, joined_lookup, lookup_replace
from ventaflow.spec import PRODUCT


def normalize_products(df: DataFrame, products: DataFrame, flag: str = "mapped", also: Sequence[str] = ()) -> DataFrame:
    """Replace the five product values by the lookup's canonical values.

    The key is the five values concatenated with no separator (null if any is
    null, and a null key matches nothing). Each value takes the lookup's value
    where that is not null. ``flag`` tells whether a lookup row matched.
    ``also`` names columns of both tables that must be equal too.
    """
    keyed = df.withColumn("__clave", composite_key(PRODUCT))
    out, cols = joined_lookup(keyed, products, {"__clave": "clave", **{c: c for c in also}}, list(PRODUCT), "np")
    new = {p: F.coalesce(cols[p], F.col(p)) for p in PRODUCT}
    new[flag] = cols[HIT]
    return finish(out, df.columns, new)


def recode_agents(df: DataFrame, recodes: DataFrame, code: str, also: Sequence[str] = ()) -> DataFrame:
    """Replace an agent code by its recode where that is not null; one hop. ``also`` as in ``normalize_products``."""
    return lookup_replace(df, recodes, {code: "actual_codigo_ac", **{c: c for c in also}}, {code: "cod_ac_reemplazar"}, tag="rc")
