"""Rounding amounts to whole units without changing what they add up to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.operators.aggregate import exact_sum
from ventaflow.session import materialize

#: Fractional parts are compared in steps of 1 / STEPS; rows of one step are spread over SLOTS.
STEPS, SLOTS = 1024, 64


def _parts(x: Column) -> tuple[Column, Column]:
    """An amount rounded down, and the step of its fractional part: -1 for a whole amount."""
    # A whole amount may have come out slightly below or above itself.
    noise = F.least(F.greatest(F.abs(x) * 1e-14, F.lit(1e-6)), F.lit(1e-3))
    base = F.floor(x + noise)
    return base, F.when(x - base > noise, F.floor((x - base) * STEPS)).otherwise(-1).cast("int")


def whole_units(
    amounts: DataFrame, totals: DataFrame, group: Sequence[str], key: Sequence[str], value: str | Sequence[str], total: str | Sequence[str]
) -> DataFrame:
    """``amounts`` with ``value`` as whole numbers that sum to the group's ``total``; several values each by itself.

    Amounts are rounded down. The units then missing go, one each, to the largest
    fractional parts. Parts within one step count as equal, and a hash of ``key``,
    which is unique in a group, decides between them, so reruns agree. Units that
    no fraction accounts for come from the limited precision of very large amounts
    and go to the group's largest.

    A group is never ranked in one task: its rows are counted per step and slot, and
    the counts tell the last cell whose rows get a unit. Only where that cell has more
    rows than units left are its rows ranked. These few cells are written first, so
    that Spark knows their size and the rows need no shuffle to find them; the rows
    are shuffled once, to meet their group's last cell. ``totals`` has one row per group.
    """
    values, sums = ([value], [total]) if isinstance(value, str) else (list(value), list(total))
    group, own = list(group), F.struct(*[k for k in key if k not in group])
    each, cell = [*group, "__i"], ["__step", "__slot"]

    def slot(v: str) -> Column:
        # Of several values, each has its own order of rows.
        return F.pmod(F.xxhash64(*key, *[F.lit(v)] * (len(values) > 1)), F.lit(SLOTS)).cast("int")

    def part(i: int, v: str) -> Column:
        base, step = _parts(F.col(v))
        return F.struct(F.lit(i).alias("__i"), base.alias("__base"), step.alias("__step"), slot(v).alias("__slot"), F.abs(v).alias("__size"))

    rows = amounts.select(*group, own.alias("__key"), F.explode(F.array(*map(part, range(len(values)), values))).alias("__p"))
    rows = rows.select(*group, "__key", "__p.*")
    cells = rows.groupBy(*each, *cell).agg(F.count(F.lit(1)).alias("__n"), exact_sum("__base").alias("__sum"), F.max("__size").alias("__size"))
    whole = Window.partitionBy(*each)
    earlier = whole.orderBy(F.desc("__step"), "__slot").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, F.array(*[F.col(t).cast("decimal(38,0)") for t in sums]).alias("__totals"))
    cells = cells.join(totals, group).select(
        *each, *cell, "__n", "__size",
        (F.get("__totals", F.col("__i")) - F.sum("__sum").over(whole)).alias("__missing"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        F.sum(F.when(F.col("__step") >= 0, F.col("__n")).otherwise(0)).over(whole).alias("__fractions"),
    )
    units = F.greatest(F.least("__missing", "__fractions"), F.lit(0))
    left = units - F.col("__before")
    last = (left > 0) & (left <= F.col("__n"))
    cuts = cells.groupBy(*each).agg(
        *[F.max(F.when(last, F.col(c))).alias(f"__last{c}") for c in (*cell, "__n")], F.max(F.when(last, left)).alias("__left"),
        F.max(F.col("__missing") - units).alias("__rest"), F.max("__size").alias("__largest"),
    )
    cuts = materialize(cuts, "last-units")

    # Which rows of the last cell get a unit, and which row is the largest, where that matters.
    open_cell = F.coalesce(F.col("__left") < F.col("__last__n"), F.lit(False))
    unclear = materialize(cuts.where(open_cell | (F.col("__rest") != 0)), "unclear-units")
    in_cell = open_cell & (F.col("__step") == F.col("__last__step")) & (F.col("__slot") == F.col("__last__slot"))
    largest = (F.col("__rest") != 0) & (F.col("__size") == F.col("__largest"))
    near = rows.join(unclear, each).select(*each, "__key", "__left", in_cell.alias("__in"), largest.alias("__top")).where("__in or __top")
    rank = F.row_number().over(Window.partitionBy(*each, "__in").orderBy("__key"))
    near = near.withColumn("__rank", rank).groupBy(*each).agg(
        F.max(F.when(F.col("__in") & (F.col("__rank") == F.col("__left")), F.col("__key"))).alias("__last_key"),
        F.max(F.when(F.col("__top"), F.col("__key"))).alias("__largest_key"),
    )
    cuts = cuts.join(near, each, "left").groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("__i", "__last__step", "__last__slot", "__last_key", "__rest", "__largest_key"))).alias("__cuts")
    )

    def exact(i: int, v: str) -> Column:
        (base, step), cut = _parts(F.col(v)), F.get("__cuts", F.lit(i))
        same_cell = (slot(v) == cut["__last__slot"]) & F.coalesce(own <= cut["__last_key"], F.lit(True))
        unit = (step > cut["__last__step"]) | ((step == cut["__last__step"]) & ((slot(v) < cut["__last__slot"]) | same_cell))
        rest = F.when(own == cut["__largest_key"], cut["__rest"]).otherwise(0)
        return (base.cast("decimal(20,0)") + F.when(unit, 1).otherwise(0) + rest).try_cast("bigint")

    new = {v: exact(i, v).alias(v) for i, v in enumerate(values)}
    return amounts.join(cuts, group).select(*[new.get(c, F.col(c)) for c in amounts.columns])
