"""The complete report from repaired input: one name per sales office, live agent
codes, and amounts with the decimals and signs that were written.

Everything after the repairs works on the repaired values, so an office under two
spellings or an agent under a retired code shares one allocation and one street mix.
Amounts are kept to eight decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators.aggregate import exact_sum
from ventaflow.operators.lookup import lookup_replace
from ventaflow.operators.recode import DST, SRC, resolve_chains
from ventaflow.plans import all_measures, corrections, purchases, street
from ventaflow.plans.common import Lookups, lines, lookup_sheet
from ventaflow.session import materialize
from ventaflow.spec import PURCHASES, STREET

CENTS = 100


def live_lookups(sheet: DataFrame) -> Lookups:
    """The lookups of a sheet, with every recode leading to the end of its chain; recodes into a cycle are left out."""
    lk = Lookups(sheet)
    live = resolve_chains(lk.recodes).where(~F.col("cycle"))
    lk.recodes = live.select(SRC, F.col("final_code").alias(DST))
    return lk


def with_office_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """``df`` with every sales office under its one name; ``names`` as ``office_crosswalk`` returns them."""
    names = names.select(F.col("oficina_venta").alias("spelling"), "office")
    return lookup_replace(df, names, {"oficina_venta": "spelling"}, {"oficina_venta": "office"}, tag="of")


def repaired_purchases(spark: SparkSession, folder: str, lk: Lookups, names: DataFrame) -> DataFrame:
    """Purchase groups of repaired lines."""
    repaired = with_office_names(purchases.enrich(lines(spark, folder, PURCHASES, decimals=True), lk), names)
    return purchases.groups_of_lines(repaired, exact_sum)


def repaired_street(spark: SparkSession, folder: str, lk: Lookups, names: DataFrame) -> DataFrame:
    """Enriched street lines with repaired agents, offices and amounts; they may hold copies."""
    return with_office_names(street.enrich(lines(spark, folder, STREET, decimals=True), lk), names)


def _repairs(spark: SparkSession, folder: str) -> tuple[Lookups, DataFrame]:
    names = materialize(corrections.office_crosswalk(spark, folder), "office-names")
    return live_lookups(lookup_sheet(spark, folder)), names


def repaired_report(spark: SparkSession, folder: str) -> DataFrame:
    """The complete report as it is once offices, agent codes and amounts are repaired."""
    lk, names = _repairs(spark, folder)
    groups = repaired_purchases(spark, folder, lk, names)
    return all_measures.complete_report(groups, repaired_street(spark, folder, lk, names), CENTS)


def repaired_unallocated(spark: SparkSession, folder: str) -> DataFrame:
    """Unassigned amounts that the repaired report leaves out because nobody can receive them."""
    return all_measures.left_over(repaired_purchases(spark, folder, *_repairs(spark, folder)))
