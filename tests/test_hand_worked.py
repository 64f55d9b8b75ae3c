"""Enrichment, reports and audits on a few lines whose results were worked out by hand.

All codes, names and amounts are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest

from ventaflow.plans import audit, direct, street
from ventaflow.spec import DIRECT, LOOKUP_SHEET_COLUMNS, PRODUCT, PURCHASES, STREET

TRANSFORMED = ("trans_canal", "trans_sub_canal", "trans_segmento", "trans_agrupacion", "trans_formato")

SHEET = [
    {
        "clave": "SCSCLM", "vacio7": "S1", "vacio9": "SC1", "vacio10": "L1", "vacio11": "M1",
        "tipologia": "Tienda", "canal_transformado": "Canal T", "subcanal_transformado": "Sub T", "segmento_transformado": "Seg T",
        "formato_orig": "Super", "canal_transformado2": "Canal F", "subcanal_transformado2": "Sub F", "segmento2": "Seg F",
        "agrupacion": "Agr F", "formato": "Formato F",
        "actual_codigo_ac": "10", "cod_ac_reemplazar": "20",
        "codigo_cliente": "20", "nombre_cliente": "Cliente 20", "oficina_ventas_ecom": "Norte",
    },
    {
        "tipologia": "Sin asignar", "canal_transformado": "Canal S", "subcanal_transformado": "Sub S", "segmento_transformado": "Seg S",
        "codigo_cliente": "30", "nombre_cliente": "Cliente 30",
    },
    {"tipologia": "Tienda", "canal_transformado": "later lines of a key don't count"},
]
PRODUCT_CELLS = dict(zip(PRODUCT, ("S", "C", "SC", "L", "M"), strict=True))
OTHER_PRODUCT = {**PRODUCT_CELLS, "sector": "X"}
AMOUNTS = {"venta_nta_acum_anio_actual": "1.000", "ppto_nta_acum_anio_actual": "0", "venta_nta_acum_anio_anterior": "10"}
DIRECT_CELLS = {"cod_oficina": "1", "oficina_venta": "Norte", "canal": "c", "sub_canal": "s", "tipologia": "Tienda", "mes": "3", **AMOUNTS}

DIRECT_LINES = {
    2: {**DIRECT_CELLS, **PRODUCT_CELLS, "formato": "SIN ASIGNAR"},
    3: {**DIRECT_CELLS, **OTHER_PRODUCT, "formato": "Super"},
    4: {**DIRECT_CELLS, **OTHER_PRODUCT},
    5: {**DIRECT_CELLS, **OTHER_PRODUCT, "formato": "Otro"},
    6: {**DIRECT_CELLS, **OTHER_PRODUCT, "formato": "Sin asignar", "tipologia": "Nada"},
    7: {
        **DIRECT_CELLS, **OTHER_PRODUCT, "formato": "Super", "categoria": "Sin Asignar",
        "venta_nta_acum_anio_actual": "500", "venta_nta_acum_anio_anterior": "0",
    },
    8: {
        **DIRECT_CELLS, **OTHER_PRODUCT, "formato": "Super", "categoria": "D",
        "venta_nta_acum_anio_actual": "3.000", "venta_nta_acum_anio_anterior": "0",
    },
}
STREET_LINES = {
    3: {"tipologia": "sin asignar", "canal": "c", "cod_agente_comercial": "10", "venta_nta_acum_anio_actual": "7"},
    4: {"tipologia": "Sin asignar", "canal": "c", "cod_agente_comercial": "20", "venta_nta_acum_anio_actual": "7"},
    5: {"tipologia": "Tienda", "canal": "c", "cod_agente_comercial": "40", "venta_nta_acum_anio_actual": "7"},
    6: {"canal": "c", "venta_nta_acum_anio_actual": "7"},
}
PURCHASE_LINES = {
    3: {"cod_agente": "10", "oficina_venta": "norte ", "venta_nta_acum_anio_actual": "1"},
    4: {"cod_agente": "30", "oficina_venta": "Sur", "venta_nta_acum_anio_actual": "2"},
    5: {"cod_agente": "40", "oficina_venta": "Sur", "venta_nta_acum_anio_actual": "100"},
    6: {"cod_agente": "40", "oficina_venta": "Sur", "venta_nta_acum_anio_actual": "--5"},
    7: {"cod_agente": "20", "oficina_venta": "Norte", "venta_nta_acum_anio_actual": "4"},
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="ventaflow-test-")

    def write(name, key, columns, rows):
        schema = ", ".join([*key, *[f"{c} string" for c in columns]])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")

    write("lookup_sheet", ["fila long"], LOOKUP_SHEET_COLUMNS, [(i, *map(row.get, LOOKUP_SHEET_COLUMNS)) for i, row in enumerate(SHEET)])
    for spec, lines in ((DIRECT, DIRECT_LINES), (STREET, STREET_LINES), (PURCHASES, PURCHASE_LINES)):
        titles = {n: dict.fromkeys(spec.columns, "titulo") for n in range(1, spec.header_lines + 1)}
        rows = [("f.csv", n, *map(cells.get, spec.columns)) for n, cells in (titles | lines).items()]
        if spec is PURCHASES:
            rows.append(rows[4])  # line 5 was loaded twice
        write(spec.table, ["src_file string", "src_line long"], spec.columns, rows)
    return path


def test_direct_attributes_come_from_shop_type_or_format(spark, folder):
    rows = {r.src_line: r for r in direct.enrich_direct(spark, folder).collect()}
    by_format = ("Canal F", "Sub F", "Seg F", "Agr F", "Formato F")
    assert {n: tuple(r[c] for c in TRANSFORMED) for n, r in rows.items()} == {
        2: ("Canal T", "Sub T", "Seg T", "-", "-"),
        3: by_format,
        4: (None,) * 5,
        5: (None,) * 5,
        6: (None, None, None, "-", "-"),
        7: by_format,
        8: by_format,
    }
    # The lookup gives no category for the first product and nothing for the other.
    assert tuple(rows[2][c] for c in PRODUCT) == ("S1", "C", "SC1", "L1", "M1")
    assert tuple(rows[3][c] for c in PRODUCT) == ("X", "C", "SC", "L", "M")


def test_direct_report_spreads_unassigned_amounts(spark, folder):
    rows = direct.direct_report(spark, folder).collect()
    got = {(r.sector, r.categoria): (r.sum_venta_actual, r.sum_venta_anterior) for r in rows}
    # The 500 of no category go to C and D as 1 to 3; lines without a format have null keys.
    want = {("S1", "C"): (1000, 10), ("X", "C"): (1125, 10), ("X", "D"): (3375, 0)}
    assert len(rows) == 3 and got.keys() == want.keys()
    for key, amounts in want.items():
        assert got[key] == pytest.approx(amounts)


def test_street_lines_take_attributes_before_defaults(spark, folder):
    columns = ("tipologia", "cod_canal", "canal", "cod_agente_comercial", "nombre_ac", "oficina_venta", "trans_canal")
    rows = street.enrich_street(spark, folder).collect()
    assert {r.src_line: tuple(r[c] for c in columns) for r in rows} == {
        3: ("Tienda Mixta", "T", "Tradicional", 20, "Cliente 20", "Norte", None),  # the lookup spells it otherwise
        4: ("Tienda Mixta", "T", "Tradicional", 20, "Cliente 20", "Norte", "Canal S"),
        5: ("Tienda", None, "c", 40, None, None, "Canal T"),
        6: (None, None, "c", None, None, None, None),
    }


def test_agents_without_a_customer(spark, folder):
    assert sorted(map(tuple, audit.unknown_agents(spark, folder).collect())) == [("calle", 40, 1, 7), ("compra", 40, 2, 100)]


def test_offices_that_differ_from_the_customer_lookup(spark, folder):
    rows = audit.office_spelling_mismatch(spark, folder).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        (20, "norte ", "Norte", True, 1), (30, "Sur", None, False, 1), (40, "Sur", None, False, 2),
    ]


def test_load_audit_counts_copies_once(spark, folder):
    rows = audit.file_load_audit(spark, folder).collect()
    # feed, file, rows, header lines, data lines, repeated, bad amounts, total
    assert sorted(map(tuple, rows)) == [
        ("calle", "f.csv", 6, 2, 4, 0, 0, 28),
        ("compra", "f.csv", 8, 2, 5, 1, 1, 107),
        ("directa", "f.csv", 8, 1, 7, 0, 0, 8500),
    ]
