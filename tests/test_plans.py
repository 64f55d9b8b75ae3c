"""Physical plans: pruned scans, pushed filters, broadcast lookups, no
Python workers, and one computation of the grouped stage per query."""

from __future__ import annotations

import os
import re

import pytest

from ventaflow.plans import consolidated, direct, purchases, selections, street


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(selections.filter_compare(spark, folder))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<src_file:string,src_line:bigint,tipologia:string>" in scan
    assert "GreaterThan(src_line,2)" in scan


def test_selections_filter_before_the_shuffle_and_do_not_sort(spark, folder):
    for query in (selections.filter_compare, selections.filter_compound, selections.filter_regex, selections.filter_criteria, purchases.drop_all_zero):
        plan = _plan(query(spark, folder))
        shuffle = plan.index("Exchange hashpartitioning")
        assert "Filter" not in plan[:shuffle] and "Filter" in plan[shuffle:]
        assert "SortAggregate" not in plan and "Sort [" not in plan


def test_lookups_are_broadcast_and_no_python(spark, folder):
    for df in (
        purchases.group_sum(spark, folder),
        purchases.allocate_hierarchical(spark, folder),
        consolidated.consolidated_report(spark, folder),
    ):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grouped_stage_is_computed_once(spark, folder):
    df = purchases.allocate_hierarchical(spark, folder)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_size_estimate_drives_broadcast_hint(spark, folder):
    from ventaflow.operators.lookup import estimated_bytes, sized_broadcast
    from ventaflow.plans.common import lookups

    dim = lookups(spark, folder).customers
    size = estimated_bytes(dim)
    assert isinstance(size, int) and 0 < size < 32 * 1024 * 1024
    hinted = sized_broadcast(dim)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert sized_broadcast(dim, max_bytes=0) is dim


def test_sums_shuffle_lines_once(spark, folder):
    """Lines are dealt out by what they are summed by, not by their file and line first."""
    for query in (purchases.group_sum, street.street_report, direct.direct_report, consolidated.consolidated_report, consolidated.consolidated_current_year):
        plan = _plan(query(spark, folder))
        assert "Exchange hashpartitioning" in plan and "hashpartitioning(src_file" not in plan


def test_the_jvm_can_compile_the_code_that_reads_sales_lines(spark, folder, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan isn't there yet
    try:
        purchases.purchase_groups(spark, folder).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # bytes of a method, beyond which the JVM only interprets it


def test_lines_are_summed_in_one_hash_map(spark, folder):
    df = purchases.group_sum(spark, folder)
    df.collect()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = df._jdf.queryExecution().explainString(mode)
    assert "doAggregateWithKeys" in code and "FastHashMap" not in code


def test_amounts_without_marks_are_not_copied(spark, folder):
    plan = _plan(purchases.group_sum(spark, folder))
    assert "replace(" in plan and "translate(" not in plan
