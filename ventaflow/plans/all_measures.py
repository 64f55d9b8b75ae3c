"""The consolidated report with every measure complete: prior year and budget
keep the amounts that have no current-year counterpart. Also in whole units."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.operators import allocate as alloc
from ventaflow.operators.aggregate import exact_sum
from ventaflow.operators.whole_units import whole_units
from ventaflow.plans import consolidated as cons
from ventaflow.plans import purchases, street
from ventaflow.session import materialize
from ventaflow.spec import PURCHASE_GROUP, PURCHASE_LEVELS

#: Each measure of the report and the purchase sum that it is made from.
SUMS = dict(zip(cons.REPORT_MEASURES, ("sum_venta_actual", "sum_venta_anterior", "sum_venta_ppto")))
REPORT_KEY = (*cons.SPLIT_GROUP, "tipologia")


def with_roles(groups: DataFrame) -> DataFrame:
    """Purchase groups with each measure's allocation role, decided on the measure itself."""
    return groups.withColumns({f"role_{m}": alloc.role(s) for m, s in SUMS.items()})


def _factors(groups: DataFrame) -> DataFrame:
    return alloc.level_factors(groups, PURCHASE_LEVELS, [(s, f"role_{m}") for m, s in SUMS.items()])


def allocate_each(groups: DataFrame, parts: int = 1) -> DataFrame:
    """Every measure allocated by itself; 0 where a group has no result for it. ``parts`` as in ``exact_factor``."""
    groups, fine = with_roles(groups), list(PURCHASE_LEVELS[0])
    factors = [alloc.exact_factor(i, len(PURCHASE_LEVELS), parts).alias(f"exact_{m}") for i, m in enumerate(SUMS)]
    scaled = groups.join(_factors(groups).select(*fine, *factors), fine, "left")
    values = [F.coalesce(alloc.allocated_value(s, f"role_{m}", f"exact_{m}"), F.lit(0.0)).alias(m) for m, s in SUMS.items()]
    return scaled.select(*PURCHASE_GROUP, *values).where(any_amount())


def any_amount() -> Column:
    return reduce(Column.__or__, [F.col(m) != 0 for m in SUMS])


def left_over(groups: DataFrame) -> DataFrame:
    """Pools that find no recipient at any level, one row per measure concerned."""
    groups, fine = with_roles(groups), list(PURCHASE_LEVELS[0])
    levels = _factors(groups).select(*fine, *[F.col(f"level_{i}").alias(f"level_{m}") for i, m in enumerate(SUMS)])
    stuck = [
        F.when((F.col(f"role_{m}") == alloc.POOL) & F.col(f"level_{m}").isNull(), F.struct(F.lit(m).alias("measure"), F.col(s).alias("v")))
        for m, s in SUMS.items()
    ]
    pools = groups.join(levels, fine).select(*PURCHASE_GROUP, F.explode(F.array_compact(F.array(*stuck))).alias("pool"))
    return pools.select(*PURCHASE_GROUP, "pool.*", F.lit("sin receptor").alias("description"))


def agent_totals(groups: DataFrame) -> DataFrame:
    """What each office's agent has of each measure in the report, exactly, without pools that nobody receives."""
    def kept(measure: str, source: str) -> Column:
        def part(role: str) -> Column:
            return exact_sum(F.when(F.col(f"role_{measure}") == role, F.col(source)))

        pools = F.when(part(alloc.RECIPIENT) > 0, part(alloc.POOL)).otherwise(0)
        return (part(alloc.RECIPIENT) + part(alloc.NEGATIVE) + pools).alias(f"total_{measure}")

    return with_roles(groups).groupBy(*PURCHASE_LEVELS[-1]).agg(*[kept(m, s) for m, s in SUMS.items()])


def in_whole_units(report: DataFrame, groups: DataFrame) -> DataFrame:
    """The report's measures as whole numbers that add up to each agent's totals."""
    return whole_units(report, agent_totals(groups), PURCHASE_LEVELS[-1], REPORT_KEY, list(SUMS), [f"total_{m}" for m in SUMS])


def complete_report(groups: DataFrame, enriched_street: DataFrame, parts: int = 1) -> DataFrame:
    """All measures allocated and split by shop type, one row for each that has an amount."""
    split, attributes = cons.by_shop_type(allocate_each(groups, parts), enriched_street)
    return cons.with_attributes(split.where(any_amount()), attributes).select(*cons.REPORT_COLUMNS)


# ---- queries ---------------------------------------------------------------


def consolidated_all_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated report with complete prior year and budget."""
    return complete_report(purchases.purchase_groups(spark, folder), street.street_lines(spark, folder))


def all_measures_unallocated(spark: SparkSession, folder: str) -> DataFrame:
    """Unassigned amounts that the complete report leaves out because nobody can receive them."""
    return left_over(purchases.purchase_groups(spark, folder))


def whole_unit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The complete report in whole currency units that still add up."""
    groups = materialize(purchases.purchase_groups(spark, folder), "purchase-groups")
    split, attributes = cons.by_shop_type(allocate_each(groups), street.street_lines(spark, folder))
    split = materialize(split.where(any_amount()), "split-measures")
    return cons.with_attributes(in_whole_units(split, groups), attributes).select(*cons.REPORT_COLUMNS)
