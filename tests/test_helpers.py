"""Positional helpers, literal rows and user-supplied functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ventaflow.functions.custom import apply_converters, filter_custom, python_converter, python_predicate
from ventaflow.sources.positions import column_range, from_rows, line_range, select_from, select_positions


def test_positions_and_ranges(spark):
    df = from_rows(spark, [("f", "1", "a", "x"), ("f", "2", "b", "y"), ("f", "3", "c", "z")], ["src_file", "n", "c1", "c2"])
    df = df.withColumn("src_line", F.col("n").cast("long"))
    assert select_positions(df, [3, 2]).columns == ["c2", "c1"]
    assert select_from(df, "c1").columns == ["c1", "c2", "src_line"]
    assert [r.c1 for r in line_range(df, 2, 3).collect()] == ["b"]
    assert column_range(df, 1, 3, keep=["src_line"]).columns == ["src_line", "n", "c1"]
    with pytest.raises(ValueError):
        from_rows(spark, [("a",)], ["x", "y"])
    with pytest.raises(ValueError):
        select_from(df, "nope")


def test_converters_and_custom_filters(spark):
    df = from_rows(spark, [(" a ", "1"), ("b", None), (None, "3")], ["name", "num"])
    out = apply_converters(df, {"name": lambda c: F.trim(c), 1: python_converter(lambda v: int(v) * 2, "long")})
    assert [tuple(r) for r in out.collect()] == [("a", 2), ("b", None), (None, 6)]
    with pytest.raises(ValueError):
        apply_converters(df, [None])
    kept = filter_custom(df, ["name", "num"], python_predicate(lambda n, v: n is not None and v is not None))
    assert [r.name for r in kept.collect()] == [" a "]
    native = filter_custom(df, ["num"], lambda c: c.cast("int") > 1)
    assert [r.num for r in native.collect()] == ["3"]


def test_converters_get_plain_values(spark):
    df = spark.createDataFrame([(1,), (None,), (2**60 + 1,)], "n long")
    got = apply_converters(df, {"n": python_converter(lambda v: f"{type(v).__name__} {v}", "string")}).collect()
    assert sorted(str(r.n) for r in got) == ["None", "int 1", f"int {2**60 + 1}"]


def test_sums_beyond_64_bits_do_not_end_the_job(spark):
    from ventaflow.operators.aggregate import group_sum

    df = spark.createDataFrame([("a", 2**62), ("a", 2**62), ("b", 2**62), ("b", 2**62), ("b", -5), ("b", -(2**62)), ("c", None)], "k string, v long")
    assert dict(group_sum(df, ["k"], {"s": "v"}).collect()) == {"a": None, "b": 2**62 - 5, "c": 0}
