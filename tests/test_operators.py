"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, clean_code
from ventaflow.functions.predicates import compound, criteria, empty_or_zero, starts_with_any
from ventaflow.operators import allocate as alloc
from ventaflow.operators import consolidate as cons
from ventaflow.operators.aggregate import exact_long_sum, exact_sum, whole_long_sum
from ventaflow.operators.lookup import (
    first_per_key,
    join_coalesce,
    lookup_enrich,
    lookup_overwrite,
    lookup_replace,
    lookup_replace_where,
)
from ventaflow.plans.street import with_defaults
from ventaflow.spec import DIRECT_LEVELS, PURCHASE_LEVELS

# raw text -> (amount, code)
CLEANING = [
    ("1.234.567", 1234567, 1),
    ("1.234,56", 123456, 1),
    ("$ -1.200", -1200, -1),
    ("-$1.200", 1200, 1),
    ("1.200-", 1200, 1),
    ("(1.200)", 1200, 1),
    ("AC-0042", -42, -42),
    ("03.2022", 32022, 3),
    ("abc", 0, 0),
    ("#", 0, 0),
    ("", 0, None),
    (None, 0, None),
    ("--5", None, None),
    ("9" * 20, None, None),
    (" 1 200 ", 1, 1),
    ("-0", 0, 0),
    ("N/A", 0, None),
    ("#N/A", 0, None),
    ("  ", 0, 0),
    (" 101 ", 101, 101),
    ("AC-0123456", -123456, -123456),
    ("-9223372036854775808", -9223372036854775808, -9223372036854775808),
    ("9223372036854775808", None, None),
]


def test_cleaning_rules(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in CLEANING], "raw string")
    by_name = df.select("raw", clean_amount("raw").alias("a"), clean_code("raw").alias("c")).collect()
    by_col = df.select("raw", clean_amount(F.col("raw")).alias("a"), clean_code(F.col("raw")).alias("c")).collect()
    want = {r: (a, c) for r, a, c in CLEANING}
    for rows in (by_name, by_col):
        assert {r.raw: (r.a, r.c) for r in rows} == want


def test_predicates(spark):
    df = spark.createDataFrame(
        [(1, " Tienda Sol", "0", " ", None), (2, "tienda", "0,00", "0", "0"), (3, None, None, None, None), (7, "Super", "-0", "", "")],
        "mes int, name string, a string, b string, c string",
    )
    rows = df.select(
        "mes",
        compound("mes", "equal_or_less", 2).alias("le"),
        compound("mes", ["more", "diff"], 2, how="and").alias("gt"),
        starts_with_any("name", ["Tienda", "Super"]).alias("st"),
        empty_or_zero(["a", "b", "c"]).alias("ez"),
        criteria([{"mes": lambda c: c > 2, "name": lambda c: c.isNotNull()}, {"a": lambda c: c == "0"}]).alias("cr"),
    ).orderBy("mes").collect()
    assert [r.le for r in rows] == [True, True, False, False]
    assert [r.gt for r in rows] == [False, False, True, True]
    assert [r.st for r in rows] == [True, False, False, True]
    assert [r.ez for r in rows] == [True, False, True, False]
    assert [r.cr for r in rows] == [True, False, False, True]


LEVELS = [("office", "agent", "sector", "mes"), ("office", "agent", "sector"), ("office", "agent")]


def _alloc_input(spark):
    rows = [
        (1, "S1", 1, "A", 60),
        (1, "S1", 1, "B", 40),
        (1, "S1", 2, "A", 100),
        (1, "S2", 1, "A", 200),
        (1, "S1", 1, "C", -15),
        (1, "S1", 1, "Sin asignar", -10),
        (1, "S1", 3, "Sin asignar", 50),
        (1, "S3", 1, "SIN ASIGNAR", -40),
        (1, "Helados", 1, "A", 999),
        (1, "S2", 2, "B", 0),
        (2, "S1", 1, "Sin asignar", 70),
        (3, "S1", 1, "A", 100),
        (3, "S1", 1, "Sin asignar", 30),
        (3, "S2", 1, "Sin asignar", -100),
    ]
    df = spark.createDataFrame(rows, "agent int, sector string, mes int, categoria string, v long")
    df = df.withColumn("office", F.lit("O1"))
    return df.withColumn("role", alloc.role("v"))


def test_hierarchical_allocation_hand_worked(spark):
    df = _alloc_input(spark)
    out = {
        (r.agent, r.sector, r.mes, r.categoria): r.value
        for r in alloc.allocate(df, LEVELS).collect()
    }
    assert out == pytest.approx(
        {
            (1, "S1", 1, "A"): 63.0,
            (1, "S1", 1, "B"): 42.0,
            (1, "S1", 2, "A"): 115.0,
            (1, "S2", 1, "A"): 180.0,
            (1, "S1", 1, "C"): -15.0,
            (3, "S1", 1, "A"): 30.0,
        }
    )
    pools = {(r.agent, r.sector, r.mes): r.level for r in alloc.pool_levels(df, LEVELS).collect()}
    assert pools == {(1, "S1", 1): 0, (1, "S1", 3): 1, (1, "S3", 1): 2, (2, "S1", 1): None, (3, "S1", 1): 0, (3, "S2", 1): 2}
    # Conservation: output plus residual equals the input that is not excluded.
    assert sum(out.values()) + 70 == pytest.approx(485)


def test_one_level_allocation_keeps_orphan_pools(spark):
    df = _alloc_input(spark)
    out = {(r.agent, r.sector, r.mes, r.categoria): r.value for r in alloc.allocate_one_level(df, list(LEVELS[0])).collect()}
    assert out[(1, "S1", 1, "A")] == pytest.approx(60 * (1 - 10 / 100))
    assert out[(2, "S1", 1, "Sin asignar")] == 70
    assert (1, "S1", 1, "Sin asignar") not in out
    assert sum(out.values()) == pytest.approx(sum(r.v for r in df.where("role <> 'excluded'").collect()))


def test_levels_must_nest():
    with pytest.raises(ValueError):
        alloc.check_levels([("a", "b"), ("a", "c")])


def test_weighted_split_hand_worked(spark):
    street = spark.createDataFrame(
        [
            ("O", 1, "P1", "Tienda Mixta", 20, 10, 0),
            ("O", 1, "P1", "Tienda Mixta", 10, 0, 5),
            ("O", 1, "P1", "Minimercado", 10, 30, 15),
            ("O", 1, "P1", "Drogueria", -5, 0, 0),
            ("O", 1, "P3", "Minimercado", -7, 0, 0),
        ],
        "office string, agent long, product string, tipologia string, cur long, prev long, bud long",
    )
    weights = cons.clamped_weights(street, ["office", "agent", "product"], "tipologia", {"w_cur": "cur", "w_prev": "prev", "w_bud": "bud"})
    facts = spark.createDataFrame(
        [("O", 1, "P1", 1, 100, 80, 120), ("O", 1, "P2", 1, 50, 0, 60), ("O", 1, "P3", 1, 30, 0, 0)],
        "office string, agent long, product string, mes int, cur long, prev long, bud long",
    )
    parts = [cons.Part("cur", "w_cur", "ventas"), cons.Part("prev", "w_prev", "anterior"), cons.Part("bud", "w_bud", "ppto")]
    on = {"office": "office", "agent": "agent", "product": "product"}
    out = cons.split_by_weights(facts, weights, on, "tipologia", parts, "Tienda Mixta", ["office", "agent", "product", "mes"])
    got = {(r.product, r.tipologia): (r.ventas, r.anterior, r.ppto) for r in out.where("ventas <> 0").collect()}
    assert got == {
        ("P1", "Tienda Mixta"): (75.0, 20.0, 30.0),
        ("P1", "Minimercado"): (25.0, 60.0, 90.0),
        ("P2", "Tienda Mixta"): (50.0, 0.0, 60.0),
        ("P3", "Tienda Mixta"): (30.0, 0.0, 0.0),
    }


def test_lookup_modes(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, val string")
    dim = spark.createDataFrame([(1, "X", 1), (1, "Y", 2), (2, None, 3)], "k long, v string, ord int")
    dim = first_per_key(dim, ["k"], ["ord"])
    on, pairs = {"k": "k"}, {"val": "v"}

    def col(df, c="val"):
        return [r[c] for r in df.orderBy("k").collect()]

    assert col(lookup_replace(fact, dim, on, pairs)) == ["X", "b", "c"]
    assert col(lookup_overwrite(fact, dim, on, pairs)) == ["X", None, None]
    assert col(lookup_replace_where(fact, dim, on, pairs, F.col("k") <= 2)) == ["X", None, "c"]
    assert col(lookup_replace_where(fact, dim, on, pairs, F.col("k") <= 2, invert=True)) == ["a", "b", None]
    assert col(lookup_enrich(fact, dim, on, {"new": "v"}), "new") == ["X", None, None]
    assert col(lookup_enrich(fact, dim, on, {"new": "v"}, default="-"), "new") == ["X", None, "-"]
    assert lookup_replace(fact, dim, on, pairs).count() == 3


def test_join_coalesce_full(spark):
    left = spark.createDataFrame([(1, 1, 10), (2, 1, 20)], "a long, m long, x long")
    right = spark.createDataFrame([(2, 1, 5), (3, 2, 7)], "a long, m long, y long")
    rows = sorted(tuple(r) for r in join_coalesce(left, right, ["a", "m"]).collect())
    assert rows == [(1, 1, 10, None), (2, 1, 20, 5), (3, 2, None, 7)]


def test_street_defaults_test_original_shop_type(spark):
    df = spark.createDataFrame(
        [("X", "x", "Y", "y", "Z", "sin asignar  "), ("X", "x", "Y", "y", "Z", None), ("X", "x", "Y", "y", "Z", "Tienda")],
        "cod_canal string, canal string, cod_sub_canal string, sub_canal string, cod_tipologia string, tipologia string",
    )
    rows = with_defaults(df).collect()
    assert tuple(rows[0]) == ("T", "Tradicional", "TD", "Tiendas", "TG", "Tienda Mixta")
    assert tuple(rows[1]) == ("X", "x", "Y", "y", "Z", None)
    assert tuple(rows[2]) == ("X", "x", "Y", "y", "Z", "Tienda")


def test_whole_sums_without_decimals(spark):
    """Made-up amounts near the ends of 64 bits: the way there may leave them, the total may not."""
    top, low = 2**63 - 1, -(2**63)
    sums = {"a": [top, top, -top], "b": [top, 1], "c": [low, None], "d": [low, -1], "e": [-1, -2**32, 5], "f": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in sums.items() for v in vs], "k string, v bigint")
    got = rows.groupBy("k").agg(whole_long_sum("v").alias("whole"), exact_long_sum("v").alias("exact"), exact_sum("v").alias("want")).collect()
    assert len(got) == len(sums)
    for r in got:
        total = sum(v or 0 for v in sums[r.k])
        assert r.exact == r.want == total
        assert r.whole == (total if low <= total <= top else None)


@pytest.mark.parametrize("levels", [PURCHASE_LEVELS, DIRECT_LEVELS], ids=["purchases", "direct"])
def test_measures_are_allocated_in_one_pass_a_level(spark, levels):
    """Totals and pools of all measures take one window each per coarser level, with the groups in order once for each."""
    columns = [*levels[0], "v", "w", "x", "role"]
    rows = spark.createDataFrame([], ", ".join(f"`{c}` {'bigint' if c in 'vwx' else 'string'}" for c in columns))
    factors = alloc.level_factors(rows, levels, [(m, "role") for m in "vwx"])
    plan = factors._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 2 * (len(levels) - 1)
