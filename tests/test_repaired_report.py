"""The repaired report against plain Python: amounts read by a parser of their own,
chains followed one by one, and exact fractions from there on."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.test_complete_reports import MEASURES, STREET_MEASURES, plain_allocation, plain_report, rows_of
from ventaflow.plans import all_measures, common, corrections, purchases, repaired, street
from ventaflow.spec import LINE_KEY, PRODUCT, PURCHASE_GROUP, PURCHASE_LEVELS


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def meant(text, loaded):
    """The amount that a cell's text means."""
    if loaded is None or text is None:
        return loaded
    text = re.sub(r"[$\s]", "", text)
    sign = 1
    for pattern in (r"-(.*[^-)])", r"([^-(].*)-", r"\((.*)\)"):
        if found := re.fullmatch(pattern, text):
            text, sign = found[1], -1
            break
    whole, comma, decimals = text.partition(",")
    groups = whole.split(".")
    digits = [*groups, *([decimals] if comma else [])]
    grouped = len(groups) == 1 or (len(groups[0]) <= 3 and all(len(g) == 3 for g in groups[1:]))
    if not grouped or not all(re.fullmatch("[0-9]+", d) for d in digits):
        return loaded
    return sign * (int("".join(groups)) + Fraction(int(decimals or 0), 10 ** len(decimals)))


def repaired_lines(spark, folder, feed, table, enriched):
    """Enriched lines of one feed with live codes, office names and meant amounts, repaired line by line."""
    names = {r["oficina_venta"]: r["office"] for r in rows_of(corrections.office_crosswalk(spark, folder))}
    live = {(r["src_file"], r["src_line"]): r for r in rows_of(corrections.recode_applied_closure(spark, folder)) if r["feed"] == feed}
    texts = {(r["src_file"], r["src_line"]): r for r in rows_of(spark.read.parquet(f"{folder}/{table}.parquet"))}
    for row in rows_of(enriched):
        key = tuple(row[k] for k in LINE_KEY)
        office = live[key]["oficina_venta"]
        code = "cod_agente" if feed == "compra" else "cod_agente_comercial"
        amounts = {m: meant(texts[key][m], row[m]) for m in MEASURES}
        yield row | amounts | {code: live[key]["cod_agente"], "oficina_venta": names[office] if office is not None else None}


def test_against_plain_python(spark, folder):
    lk = common.lookups(spark, folder)
    lines = repaired_lines(spark, folder, "compra", "purchases", purchases.enrich(common.load_purchases(spark, folder), lk))
    sums = defaultdict(lambda: defaultdict(Fraction))
    for r in lines:
        key = tuple(r[k] for k in PURCHASE_GROUP)
        if None not in key and any(r[m] != 0 for m in MEASURES):
            for name, source in purchases.GROUP_SUMS.items():
                sums[key][name] += r[source] or 0
    groups = [dict(zip(PURCHASE_GROUP, key)) | {n: v[n] for n in purchases.GROUP_SUMS} for key, v in sums.items()]
    sold = repaired_lines(spark, folder, "calle", "street_sales", street.enriched_street(spark, folder))
    expected, _ = plain_report(groups, list(sold))

    found = {tuple(r[k] for k in all_measures.REPORT_KEY): r for r in rows_of(repaired.repaired_report(spark, folder))}
    assert found.keys() == expected.keys()
    for key, amounts in expected.items():
        for measure in STREET_MEASURES:
            assert found[key][measure] == pytest.approx(float(amounts[measure]), rel=1e-9, abs=1e-6)
    assert any(r["ventas"] != 0 for r in found.values())

    left = {(*[r[k] for k in PURCHASE_GROUP], r["measure"]): r["v"] for r in rows_of(repaired.repaired_unallocated(spark, folder))}
    stuck = {}
    for measure, source in all_measures.SUMS.items():
        for i in plain_allocation(groups, source, PURCHASE_LEVELS)[1]:
            stuck[(*[groups[i][k] for k in PURCHASE_GROUP], measure)] = groups[i][source]
    assert {k: Fraction(v) for k, v in left.items()} == stuck


def test_cents_that_cancel_leave_no_row(spark):
    """An unassigned return of as many cents as an agent sold makes exactly 0, whatever floating point says."""
    product = dict.fromkeys(PRODUCT, "x")
    row = {"oficina_venta": "Norte", "cod_agente": 1, **product, "mes": 1}
    columns = ", ".join([*(f"{k} {'bigint' if k in ('cod_agente', 'mes') else 'string'}" for k in row), "a string"])
    made = [("p", "0.10"), ("q", "0.20"), ("sin asignar", "-0.30")]
    rows = [tuple((row | {"categoria": c}).values()) + (a,) for c, a in made]
    df = spark.createDataFrame(rows, columns)
    amounts = [f"CAST(a AS DECIMAL(38,8)) AS {s}" for s in all_measures.SUMS.values()]
    groups = df.selectExpr(*PURCHASE_GROUP, *amounts)
    assert all_measures.allocate_each(groups, repaired.CENTS).count() == 0
