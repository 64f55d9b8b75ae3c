"""The complete report, its whole-unit form, subtotals, live agent codes and alerts,
against plain Python with exact fractions over the small tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ventaflow.operators.whole_units import whole_units
from ventaflow.plans import alerts, all_measures, audit, common, consolidated, corrections, direct, purchases, street, subtotals
from ventaflow.spec import DIRECT_GROUP, DIRECT_LEVELS, EXCLUDED_SECTORS, PRODUCT, PURCHASE_GROUP, PURCHASE_LEVELS, PURCHASES, STREET

STREET_MEASURES = {"ventas": "venta_nta_acum_anio_actual", "ventas_anterior": "venta_nta_acum_anio_anterior", "ppto": "ppto_nta_acum_anio_actual"}
MEASURES = list(STREET_MEASURES.values())
SPLIT_KEY = ("oficina_venta", "cod_agente", *PRODUCT)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def role(row, value):
    if value == 0 or any(s in row["sector"].lower() for s in EXCLUDED_SECTORS):
        return "excluded"
    if "sin asignar" in row["categoria"].lower():
        return "pool"
    return "negative" if value < 0 else "recipient"


def plain_allocation(groups, value, levels):
    """Results by row number, and the pools that nobody receives; pools are handed out one by one."""
    roles = [role(g, g[value]) for g in groups]
    members = [defaultdict(list) for _ in levels]
    for i, g in enumerate(groups):
        if roles[i] == "recipient":
            for k, level in enumerate(levels):
                members[k][tuple(g[c] for c in level)].append(i)
    out = {i: Fraction(g[value]) for i, g in enumerate(groups) if roles[i] in ("recipient", "negative")}
    stuck = []
    for i, g in enumerate(groups):
        if roles[i] == "pool":
            found = next((m for k, level in enumerate(levels) if (m := members[k].get(tuple(g[c] for c in level)))), None)
            if not found:
                stuck.append(i)
                continue
            total = sum(groups[j][value] for j in found)
            for j in found:
                out[j] += Fraction(g[value] * groups[j][value], total)
    return out, stuck


def plain_report(groups, lines):
    """(key, shop type) -> measure -> exact amount, and agent -> measure -> exact total."""
    lines = [r for r in lines if any(r[m] != 0 for m in MEASURES)]
    report, totals = defaultdict(lambda: defaultdict(Fraction)), defaultdict(lambda: defaultdict(Fraction))
    for measure, source in all_measures.SUMS.items():
        weights = defaultdict(lambda: defaultdict(int))
        for r in lines:
            key = (r["oficina_venta"], r["cod_agente_comercial"], *[r[p] for p in PRODUCT])
            if None not in key and r["tipologia"] is not None:
                weights[key][r["tipologia"]] += r[STREET_MEASURES[measure]] or 0
        for i, amount in plain_allocation(groups, source, PURCHASE_LEVELS)[0].items():
            g = groups[i]
            mix = {t: w for t, w in weights[tuple(g[k] for k in SPLIT_KEY)].items() if w > 0} or {"Tienda Mixta": 1}
            totals[g["oficina_venta"], g["cod_agente"]][measure] += amount
            for shop_type, weight in mix.items():
                report[(*[g[k] for k in PURCHASE_GROUP], shop_type)][measure] += amount * Fraction(weight, sum(mix.values()))
    return {k: v for k, v in report.items() if any(v.values())}, totals


def test_complete_report_and_whole_units(spark, folder):
    groups = rows_of(purchases.group_sum(spark, folder))
    expected, totals = plain_report(groups, rows_of(street.enrich_street(spark, folder)))
    found = {tuple(r[k] for k in all_measures.REPORT_KEY): r for r in rows_of(all_measures.consolidated_all_measures(spark, folder))}
    whole = {tuple(r[k] for k in all_measures.REPORT_KEY): r for r in rows_of(all_measures.whole_unit_report(spark, folder))}
    assert found.keys() == expected.keys() == whole.keys()
    attributes = {r["tipologia"]: r for r in rows_of(consolidated.attach_first_attributes(spark, folder))}
    sums = defaultdict(lambda: defaultdict(int))
    given, refused = defaultdict(list), defaultdict(list)
    for key, amounts in expected.items():
        for measure in STREET_MEASURES:
            exact, unit = amounts[measure], whole[key][measure]
            assert found[key][measure] == pytest.approx(float(exact), rel=1e-9, abs=1e-6)
            assert abs(unit - exact) < 1
            sums[key[:2]][measure] += unit
            part = exact - math.floor(exact)
            if part:
                (given if unit > exact else refused)[key[:2], measure].append(part)
        for column in consolidated.ATTRIBUTES:
            looked_up = attributes.get(key[-1], {}).get(column)
            assert found[key][column] == whole[key][column] == looked_up
    for agent, by_measure in sums.items():
        for measure, total in by_measure.items():
            assert total == totals[agent][measure]
            if given[agent, measure] and refused[agent, measure]:
                assert min(given[agent, measure]) > max(refused[agent, measure]) - Fraction(1, 1000)

    left = {(*[r[k] for k in PURCHASE_GROUP], r["measure"]): r["v"] for r in rows_of(all_measures.all_measures_unallocated(spark, folder))}
    stuck = {}
    for measure, source in all_measures.SUMS.items():
        for i in plain_allocation(groups, source, PURCHASE_LEVELS)[1]:
            stuck[(*[groups[i][k] for k in PURCHASE_GROUP], measure)] = groups[i][source]
    assert left == stuck


def test_trace_explains_every_allocated_amount(spark, folder):
    groups = rows_of(purchases.group_sum(spark, folder))
    found = {}
    for r in rows_of(purchases.allocation_trace(spark, folder)):
        pool = (*[r[k] for k in ("oficina_venta", "cod_agente")], *[r[f"pool_{c}"] for c in (*PRODUCT, "mes")])
        found[r["measure"], pool, tuple(r[k] for k in PURCHASE_GROUP)] = (r["level"], r["amount"])
    expected = {}
    for measure in ("sum_venta_actual", "sum_venta_anterior"):
        receiving = [g for g in groups if role(g, g[measure]) == "recipient"]
        for pool in (g for g in groups if role(g, g[measure]) == "pool"):
            for k, level in enumerate(PURCHASE_LEVELS):
                if near := [g for g in receiving if all(g[c] == pool[c] for c in level)]:
                    total = sum(g[measure] for g in near)
                    for g in near:
                        key = (measure, tuple(pool[c] for c in PURCHASE_GROUP), tuple(g[c] for c in PURCHASE_GROUP))
                        expected[key] = (k, pytest.approx(pool[measure] * g[measure] / total, rel=1e-9))
                    break
    assert found == expected


def test_pools_that_cancel_recipients_leave_no_row(spark):
    """1 - 1/3 - 2/3 is not 0 in floating point; made-up purchases, one pool per level."""
    def group(sector, category, month, amount):
        return ("Oficina", 1, sector, category, "s", "l", "m", month, amount, 0, 0)

    rows = [group("A", "Pan", 1, 3), group("A", "Sin asignar", 1, -1), group("A", "Sin asignar", 2, -2), group("B", "Pan", 1, -5)]
    schema = "oficina_venta string, cod_agente bigint, sector string, categoria string, sub_categoria string, linea string, marca string, " \
        "mes bigint, sum_venta_actual bigint, sum_venta_ppto bigint, sum_venta_anterior bigint"
    out = all_measures.allocate_each(spark.createDataFrame(rows, schema)).collect()
    assert [(r["sector"], r["ventas"]) for r in out] == [("B", -5.0)]


def test_whole_units_of_ties_and_large_amounts(spark):
    draw = random.Random(8)
    amounts = {"ties": [0.5] * 1001 + [0.25, 0.25], "large": [3e15 / 7, 0.4, 0.6, -2.5, 4e17 / 3], "whole": [2.9999999999, 3.0000000001, -4.0]}
    amounts["mixed"] = [draw.randrange(-900, 900) / 8 for _ in range(400)]
    totals = {g: round(sum(map(Fraction, v))) for g, v in amounts.items()}
    amounts["mixed"].append(totals["mixed"] - math.fsum(amounts["mixed"]))
    rows = [(g, i, x) for g, v in amounts.items() for i, x in enumerate(v)]
    results = []
    for parts in (1, 7):
        df = spark.createDataFrame(draw.sample(rows, len(rows)), "g string, i int, x double").repartition(parts)
        out = whole_units(df, spark.createDataFrame(list(totals.items()), "g string, total bigint"), ["g"], ["g", "i"], "x", "total")
        results.append({(r["g"], r["i"]): r["x"] for r in out.collect()})
    assert results[0] == results[1]
    for g, values in amounts.items():
        assert sum(results[0][g, i] for i in range(len(values))) == totals[g]
        assert all(abs(results[0][g, i] - x) < max(1, abs(x) * 1e-12) for i, x in enumerate(values))


def test_several_values_get_whole_units_in_one_pass(spark):
    rows = [("a", i, i / 8, -i / 3) for i in range(16)]
    totals = spark.createDataFrame([("a", 15, -40)], "g string, t bigint, u bigint")
    out = whole_units(spark.createDataFrame(rows, "g string, i int, x double, y double"), totals, ["g"], ["g", "i"], ["x", "y"], ["t", "u"]).collect()
    assert len(out) == 16 and (sum(r["x"] for r in out), sum(r["y"] for r in out)) == (15, -40)
    assert all(abs(r["x"] - r["i"] / 8) < 1 and abs(r["y"] + r["i"] / 3) < 1 for r in out)


def test_subtotals_equal_separate_sums(spark, folder):
    found = {(r["report"], r["level"], *[r[c] for c in subtotals.STEPS], r["mes"]): r for r in rows_of(subtotals.report_subtotals(spark, folder))}
    reports = {
        "directa": (direct.direct_report, ("sum_venta_actual", None, "sum_venta_anterior")),
        "calle": (street.street_report, ("sum_venta_actual", "sum_venta_ppto", "sum_venta_anterior")),
        "compra": (consolidated.consolidated_report, ("ventas", "ppto", "ventas_anterior")),
    }
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for name, (report, sources) in reports.items():
        for r in rows_of(report(spark, folder)):
            for level in range(7):
                for month in (r["mes"], None):
                    steps = [r[c] if i < level else None for i, c in enumerate(subtotals.STEPS)]
                    sums = expected[(name, level, *steps, month)]
                    for i, source in enumerate(sources):
                        sums[i] = None if source is None else sums[i] + r[source]
    assert found.keys() == expected.keys()
    for key, sums in expected.items():
        assert [found[key][a] for a in subtotals.AMOUNTS] == [s if s is None else pytest.approx(s, rel=1e-9, abs=1e-3) for s in sums]


def test_live_codes(spark, folder):
    ends = {r["actual_codigo_ac"]: r["final_code"] for r in rows_of(audit.recode_closure(spark, folder)) if not r["cycle"]}
    customers = {r["codigo_cliente"]: r for r in rows_of(common.lookup_customers(spark, folder))}
    found = {(r["feed"], r["src_file"], r["src_line"]): r for r in rows_of(corrections.recode_applied_closure(spark, folder))}
    products = {(r["src_file"], r["src_line"]): r for r in rows_of(purchases.normalize_products(spark, folder))}
    lines = 0
    for feed, load, column in (("compra", common.load_purchases, "cod_agente"), ("calle", common.load_street_sales, "cod_agente_comercial")):
        for r in rows_of(load(spark, folder)):
            lines += 1
            out = found[feed, r["src_file"], r["src_line"]]
            code = ends.get(r[column], r[column])
            customer = customers.get(code, {"nombre_cliente": None, "oficina_ventas_ecom": None})
            assert (out["original_code"], out["cod_agente"]) == (r[column], code)
            assert out["agente"] == (customer["nombre_cliente"] or r.get("agente"))
            assert out["oficina_venta"] == (r["oficina_venta"] if feed == "compra" else customer["oficina_ventas_ecom"])
            if feed == "compra":
                assert [out[p] for p in PRODUCT] == [products[r["src_file"], r["src_line"]][p] for p in PRODUCT]
            assert ends.get(code, code) == code
    assert len(found) == lines


def plain_alerts(feed, enriched, loaded, columns, known, keys=None, levels=None):
    """The alerts of one feed, from its enriched and loaded lines."""
    out, groups = set(), defaultdict(lambda: [0, 0])
    lines = [r for r in enriched if any(r[m] != 0 for m in MEASURES)]
    for r in lines:
        line = (feed, r["src_file"], r["src_line"])
        if missing := [c for c in columns if r[c] is None]:
            out.add((*line, "valor faltante", ",".join(missing)))
        raw = loaded[line[1:]]
        parts = [raw[p] for p in PRODUCT]
        if "amarr" in (raw["sub_categoria"] or "").lower() and (None in parts or "".join(parts) not in known):
            out.add((*line, "amarre sin homologar", raw["sub_categoria"]))
        if keys and all(r[k] is not None for k in keys):
            for i, m in enumerate(MEASURES[:2]):
                groups[tuple(r[k] for k in keys)][i] += r[m] or 0
    if keys:
        rows = [{**dict(zip(keys, k)), "sum_venta_actual": v[0], "sum_venta_anterior": v[1]} for k, v in groups.items()]
        for measure in ("sum_venta_actual", "sum_venta_anterior"):
            stuck = {tuple(rows[i][k] for k in keys) for i in plain_allocation(rows, measure, levels)[1]}
            out |= {(feed, r["src_file"], r["src_line"], "sin receptor", measure) for r in lines if tuple(r[k] for k in keys) in stuck}
    return out


def test_alerts_and_written_outputs(spark, folder, tmp_path):
    known = {r["clave"] for r in rows_of(common.lookup_products(spark, folder))}

    def by_line(load):
        return {(r["src_file"], r["src_line"]): r for r in rows_of(load(spark, folder))}

    bought = by_line(common.load_purchases)
    enriched = [{**bought[r["src_file"], r["src_line"]], **r} for r in rows_of(purchases.enrich_purchases(spark, folder))]
    expected = {
        "directa": plain_alerts(
            "directa", rows_of(direct.enrich_direct(spark, folder)), by_line(common.load_direct_sales),
            direct.ENRICHED_COLUMNS, known, DIRECT_GROUP, DIRECT_LEVELS,
        ),
        "calle": plain_alerts(
            "calle", rows_of(street.enrich_street(spark, folder)), by_line(common.load_street_sales), street.ENRICHED_COLUMNS, known
        ),
        "compra": plain_alerts(
            "compra", enriched, bought, ["src_file", "src_line", *PURCHASES.columns], known, PURCHASE_GROUP, PURCHASE_LEVELS
        ),
    }
    found = [tuple(r) for r in alerts.direct_alerts(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected["directa"]
    counts = dict(alerts.write_all(spark, folder, str(tmp_path / "run")).collect())
    reports = {"directa": direct.direct_report, "calle": street.street_report, "compra": consolidated.consolidated_report}
    assert counts == {
        **{name: report(spark, folder).count() for name, report in reports.items()},
        **{f"{name}_alerts": len(rows) for name, rows in expected.items()},
    }


def test_alerts_can_stop_a_run(spark, data_root, tmp_path):
    with pytest.raises(alerts.AlertsFound, match="directa_alerts"):
        alerts.write_all(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "run"), stop_on_alerts=True)
    assert sorted(os.listdir(tmp_path / "run")) == ["calle_alerts", "compra_alerts", "directa_alerts"]


def test_copies_of_a_line_alert_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    loaded = alerts.with_loaded_bundle(common.lines(spark, folder, STREET))
    sold = street.enrich(loaded, common.lookups(spark, folder), alerts.EXTRA)
    found = alerts.line_alerts(sold.unionByName(sold), STREET.feed, street.ENRICHED_COLUMNS).collect()
    assert len(found) == len(set(found)) > 0
