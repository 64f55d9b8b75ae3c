"""Amounts that each fit 64 bits but don't add up within them must not stop a query."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ventaflow.plans import audit, consolidated, purchases
from ventaflow.plans.common import load_purchases
from ventaflow.plans.selections import custom_functions
from ventaflow.spec import ACTUAL, MEASURES, PRIOR, PRODUCT
from ventaflow.streaming import totals

LARGE = 9 * 10**18


@pytest.fixture(scope="module")
def folder(data_root):
    """The small tables with six made-up lines of nearly the largest amount in one office and month."""
    source, target = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="ventaflow-test-large-")
    for name in ("direct_sales", "street_sales", "lookup_sheet"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    table = pq.read_table(os.path.join(source, "purchases.parquet"))
    rows = table.to_pylist()
    line = next(r for r in rows if r["src_line"] > 2 and r["oficina_venta"] and all(r[c] for c in PRODUCT) and r["categoria"].lower().strip() != "sin asignar")
    for i in range(6):
        rows.append(line | {"src_file": "entrada/2026-01/extracto_compra_large.csv", "src_line": 10 + i, "mes": "3"} | dict.fromkeys(MEASURES, str(LARGE)))
    pq.write_table(pa.Table.from_pylist(rows, table.schema), os.path.join(target, "purchases.parquet"))
    return target


@pytest.mark.parametrize("query", [
    purchases.allocate_hierarchical, purchases.budget_vs_actual, purchases.unassigned_share_by_office, purchases.reconcile_totals,
    audit.unknown_agents, audit.join_coalesce, consolidated.consolidated_report, consolidated.reconcile_consolidation,
], ids=lambda q: q.__name__)
def test_queries_survive_large_totals(spark, folder, query):
    assert query(spark, folder).collect()


def test_totals_beyond_64_bits_are_null(spark, folder):
    audited = {r.src_file: r.actual_total for r in audit.file_load_audit(spark, folder).collect()}
    assert [f for f, total in audited.items() if total is None] == ["entrada/2026-01/extracto_compra_large.csv"]
    running = totals.running_totals_stream(spark, folder).where("amount is null").collect()
    assert len(running) == 1 and running[0].mes == 3


def test_user_functions_over_purchases(spark, data_root):
    folder, want = os.path.join(data_root, "odd"), set()
    for r in load_purchases(spark, folder).collect():
        name = r.agente and r.agente.strip(" ")
        for form in (" s.a.s.", " sas", " ltda", " y cia") if name else ():
            if name.lower().endswith(form):
                name = name[: -len(form)].rstrip(" ")
                break
        if r[ACTUAL] is not None and (r[PRIOR] or 0) > 0 and r[ACTUAL] < r[PRIOR] / 2:
            want.add((r.src_file, r.src_line, name, r[ACTUAL], r[PRIOR]))
    got = custom_functions(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0
