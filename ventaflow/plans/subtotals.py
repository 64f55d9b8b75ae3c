"""Subtotals of the three sales reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.plans import consolidated, direct, street
from ventaflow.spec import PRODUCT

STEPS = ("oficina_venta", *PRODUCT)
AMOUNTS = ("actual", "budget", "prior")


def subtotals(rows: DataFrame) -> DataFrame:
    """Sums of the amounts at every step from the whole down to the brand, each per month and for the year.

    Rows are summed at the finest step first, so only these sums are repeated for
    the coarser ones. ``level`` counts the columns in use, which tells a subtotal
    from a null value.
    """
    finest = rows.groupBy("report", *STEPS, "mes").agg(*[F.sum(a).alias(a) for a in AMOUNTS])
    sets = [["report", *STEPS[:n], *month] for n in range(len(STEPS) + 1) for month in (["mes"], [])]
    level = len(STEPS) - reduce(Column.__add__, [F.grouping(c).cast("int") for c in STEPS])
    sums = finest.groupingSets(sets, "report", *STEPS, "mes").agg(level.alias("level"), *[F.sum(a).alias(a) for a in AMOUNTS])
    return sums.select("report", "level", *STEPS, "mes", *AMOUNTS)


def report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Subtotals of the direct, street and consolidated reports in one table."""
    reports = {
        "directa": (direct.direct_report, "sum_venta_actual", None, "sum_venta_anterior"),
        "calle": (street.street_report, "sum_venta_actual", "sum_venta_ppto", "sum_venta_anterior"),
        "compra": (consolidated.consolidated_report, "ventas", "ppto", "ventas_anterior"),
    }

    def rows(name: str) -> DataFrame:
        report, *sources = reports[name]
        amounts = [(F.col(s) if s else F.lit(None)).cast("double").alias(a) for a, s in zip(AMOUNTS, sources)]
        return report(spark, folder).select(F.lit(name).alias("report"), *STEPS, "mes", *amounts)

    return subtotals(reduce(DataFrame.unionByName, map(rows, reports)))
