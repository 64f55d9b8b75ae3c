"""Cleaning rules against a plain-Python statement of them, on generated
cells, and pipelines on empty inputs."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from ventaflow.functions.cleaning import MISSING_TOKENS, clean_amount, clean_code
from ventaflow.operators import allocate as alloc
from ventaflow.plans import purchases
from ventaflow.plans.common import lookups
from ventaflow.sources.extracts import load_extract
from ventaflow.spec import PURCHASES

_RUN = re.compile(r"(-*)([0-9]+)")
_INT64 = (-(2**63), 2**63 - 1)


def _signed(text):
    m = _RUN.search(text)
    if m is None:
        return 0
    if len(m.group(1)) >= 2:
        return None
    v = int(m.group(1) + m.group(2))
    return v if _INT64[0] <= v <= _INT64[1] else None


def py_code(x):
    if x is None or x == "" or x in MISSING_TOKENS:
        return None
    return _signed(x)


def py_amount(x):
    if x is None:
        return 0
    y = x.replace(".", "").replace(",", "")
    if y == "":
        return 0
    return _signed(y)


def _cells(n, seed=7):
    rnd = random.Random(seed)
    alphabet = "0123456789-.,$() abN/#"
    out = [None, "", *MISSING_TOKENS]
    for _ in range(n):
        k = rnd.randint(0, 12)
        out.append("".join(rnd.choice(alphabet) for _ in range(k)))
    out += ["9" * 19, "9" * 25, "-" + "9" * 19, "-9223372036854775808", "9223372036854775807"]
    return out


def test_cleaning_matches_python_statement(spark):
    cells = _cells(3000)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, raw string")
    rows = df.select("i", clean_amount("raw").alias("a"), clean_code("raw").alias("c")).collect()
    for r in rows:
        raw = cells[r.i]
        assert r.a == py_amount(raw), raw
        assert r.c == py_code(raw), raw


def test_pipeline_on_empty_extract(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "purchases.parquet")).where(F.lit(False))
    loaded = load_extract(raw, PURCHASES)
    assert loaded.count() == 0
    groups = purchases.groups(purchases.enrich(loaded, lookups(spark, folder)))
    assert groups.count() == 0
    c = purchases.classified(groups)
    assert alloc.allocate(c, [("oficina_venta", "cod_agente", "sector", "mes"), ("oficina_venta", "cod_agente")]).count() == 0
