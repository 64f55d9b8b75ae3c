"""Operators checked against plain-Python brute force on generated rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ventaflow.operators import allocate as alloc
from ventaflow.operators.recode import resolve_chains
from ventaflow.plans import audit, purchases
from ventaflow.plans.common import load_purchases

LEVELS = [("office", "agent", "sector", "mes"), ("office", "agent", "sector"), ("office", "agent")]


def _brute_allocation(rows):
    """Closed-form allocation written directly from its definition."""
    def key(r, k):
        return tuple(r[c] for c in LEVELS[k])

    t = [defaultdict(int) for _ in LEVELS]
    for r in rows:
        if r["role"] == "recipient":
            for k in range(len(LEVELS)):
                t[k][key(r, k)] += r["v"]
    p = [defaultdict(int) for _ in LEVELS]
    residual = 0
    for r in rows:
        if r["role"] == "pool":
            lvl = next((k for k in range(len(LEVELS)) if t[k][key(r, k)] > 0), None)
            if lvl is None:
                residual += r["v"]
            else:
                p[lvl][key(r, lvl)] += r["v"]
    out = {}
    for r in rows:
        if r["role"] == "recipient":
            f = 1 + sum(p[k][key(r, k)] / t[k][key(r, k)] for k in range(len(LEVELS)))
            out[r["id"]] = r["v"] * f
        elif r["role"] == "negative":
            out[r["id"]] = float(r["v"])
    return out, residual


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_allocation_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        cat = rnd.choice(["A", "B", "C", "Sin asignar", "SIN ASIGNAR "])
        rows.append(
            {
                "id": i,
                "office": rnd.choice(["O1", "O2"]),
                "agent": rnd.randint(1, 4),
                "sector": rnd.choice(["S1", "S2", "S3", "Helados"]),
                "mes": rnd.randint(1, 3),
                "categoria": cat,
                "v": rnd.choice([0, rnd.randint(-50, 200)]),
            }
        )
    df = spark.createDataFrame(rows, "id int, office string, agent int, sector string, mes int, categoria string, v long")
    df = df.withColumn("role", alloc.role("v"))
    roles = {r.id: r.role for r in df.collect()}
    for r in rows:
        r["role"] = roles[r["id"]]
    want, residual = _brute_allocation(rows)
    got = {r.id: r.value for r in alloc.allocate(df, LEVELS).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6)
    got_residual = sum(r.v for r in alloc.pool_levels(df, LEVELS).where(F.col("level").isNull()).collect())
    assert got_residual == residual
    kept = sum(r["v"] for r in rows if r["role"] != "excluded")
    assert sum(got.values()) + got_residual == pytest.approx(kept)


def _brute_closure(edges):
    out = {}
    for code in edges:
        seen, cur, hops = {code}, code, 0
        while True:
            nxt = edges.get(cur)
            if nxt is None:
                out[code] = (cur, hops, False)
                break
            if nxt in seen:
                out[code] = (None, hops, True)
                break
            seen.add(nxt)
            cur, hops = nxt, hops + 1
    return out


def test_recode_closure_matches_brute_force(spark):
    # Made-up recode table: chains, a cycle, a self-loop, missing and zero targets.
    pairs = {1: 2, 2: 3, 3: None, 4: 5, 5: 4, 6: 6, 7: 0, 8: 1, 9: 10, 10: None, 11: 12}
    pairs |= {n: n + 1 for n in range(100, 137)}  # a long chain
    pairs |= {n: n + 1 for n in range(200, 220)} | {220: 213}  # a long way into a cycle
    df = spark.createDataFrame(list(pairs.items()), "actual_codigo_ac long, cod_ac_reemplazar long")
    got = {r.actual_codigo_ac: (r.final_code, r.hops, r.cycle) for r in resolve_chains(df).collect()}
    edges = {k: v for k, v in pairs.items() if v is not None}
    edges.update({k: None for k, v in pairs.items() if v is None})
    want = _brute_closure(edges)
    assert got == want
    assert got[8] == (3, 3, False)
    assert got[4] == (None, 1, True)
    assert got[100] == (137, 37, False)
    assert got[200] == (None, 20, True)


def test_approximations_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.cod_agente: r.products for r in audit.approx_distinct_products(spark, folder).collect()}
    enr = purchases.enrich_purchases(spark, folder).where(F.col("cod_agente").isNotNull()).dropna(
        subset=["sector", "categoria", "sub_categoria", "linea", "marca"]
    )
    exact = {
        r.cod_agente: r.n
        for r in enr.groupBy("cod_agente").agg(
            F.count_distinct("sector", "categoria", "sub_categoria", "linea", "marca").alias("n")
        ).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
    q = {r.oficina_venta: r for r in audit.approx_amount_quantiles(spark, folder).collect()}
    loaded = load_purchases(spark, folder)
    amounts = defaultdict(list)
    for r in loaded.where("oficina_venta IS NOT NULL AND venta_nta_acum_anio_actual IS NOT NULL").collect():
        amounts[r.oficina_venta].append(r.venta_nta_acum_anio_actual)
    for office, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert q[office].lines == n
        for qq, got in ((0.5, q[office].p50), (0.9, q[office].p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            target = max(1, math.ceil(qq * n))
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
