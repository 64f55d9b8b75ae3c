"""Allocation of unassigned amounts.

Rows are grouped sums. Each is classified for a measure: *excluded* (zero or
an excluded sector), *pool* (booked to no category, either sign), *negative*
or *recipient*. Pools are spread over the recipients of their group pro rata;
a pool whose group has no recipient falls back to the next, coarser level.

Levels are nested, so a coarser level scales every recipient of a finer group
by the same factor. The recursion therefore has a closed form: with ``T_k``
the recipients' total in a row's level-k group and ``P_k`` the pools that
settle at level k in that group,

    recipient result = v * (1 + P_0/T_0 + P_1/T_1 + ...)

and a pool settles at the smallest k with ``T_k > 0`` (none: residual).
All of this is computed on the finest-level group table, which has one row
per group rather than per product, and joined back to the rows. A hot agent
therefore never puts its rows in one task: the rows meet the factor table in
a broadcast join when Spark's size check lets it (the planner's estimate,
then the measured size under adaptive execution), otherwise in a shuffle
join on the finest group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.functions.predicates import contains_any
from ventaflow.operators.aggregate import exact_sum, exact_total
from ventaflow.spec import EXCLUDED_SECTORS, UNASSIGNED

EXCLUDED, POOL, NEGATIVE, RECIPIENT = "excluded", "pool", "negative", "recipient"


def role(
    value: str | Column,
    sector: str = "sector",
    category: str = "categoria",
    excluded_sectors: Sequence[str] = EXCLUDED_SECTORS,
    unassigned: str = UNASSIGNED,
) -> Column:
    """The allocation role of a row for one measure; first matching rule wins."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when((v == 0) | contains_any(sector, excluded_sectors), F.lit(EXCLUDED))
        .when(contains_any(category, [unassigned]), F.lit(POOL))
        .when(v < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(RECIPIENT))
    )


def check_levels(levels: Sequence[Sequence[str]]) -> None:
    """Levels must go fine to coarse, each a subset of the one before."""
    if not levels:
        raise ValueError("at least one allocation level is needed")
    for fine, coarse in zip(levels, levels[1:]):
        if not set(coarse) <= set(fine):
            raise ValueError(f"level {list(coarse)} is not nested in {list(fine)}")


def level_factors(
    df: DataFrame, levels: Sequence[Sequence[str]], measures: Sequence[tuple[str, str]]
) -> DataFrame:
    """Per finest-level group: recipients' totals, pool level and factor.

    ``measures`` lists (value column, role column) pairs; each gets its own
    columns suffixed ``_<i>``: ``t<k>_<i>`` (recipients' total at level k),
    ``pool_<i>`` (pool sum), ``pools_<i>`` (pool rows), ``level_<i>`` (level
    where the group's pools settle, null if none) and ``factor_<i>``.

    One aggregation builds the group table; all window sums then run under a
    single hash partitioning on the coarsest level, which satisfies every
    finer level, so the group table is shuffled once.
    """
    check_levels(levels)
    fine = list(levels[0])
    aggs = []
    for i, (v, r) in enumerate(measures):
        total = exact_total(df, [v])
        aggs += [
            total(F.when(F.col(r) == RECIPIENT, F.col(v))).alias(f"t0_{i}"),
            total(F.when(F.col(r) == POOL, F.col(v))).alias(f"pool_{i}"),
            F.count(F.when(F.col(r) == POOL, F.lit(1))).alias(f"pools_{i}"),
        ]
    g = df.groupBy(*fine).agg(*aggs)
    n = len(levels)
    # Coarse to fine, so each window reuses the coarsest level's partitioning. Each level
    # names the coarser one's columns first, so the order made for the finest serves all.
    ordered = list(dict.fromkeys(c for level in reversed(levels) for c in level))
    windows = {k: Window.partitionBy(*[c for c in ordered if c in levels[k]]) for k in range(1, n)}
    each = range(len(measures))

    def settled(k: int, i: int) -> Column:
        pool = F.when(F.col(f"level_{i}") == k, F.col(f"pool_{i}")).otherwise(F.lit(0))
        return F.sum(pool).over(windows[k]) if k else pool

    def level(i: int) -> Column:
        found = F.coalesce(*[F.when(F.col(f"t{k}_{i}") > 0, F.lit(k)) for k in range(n)])
        return F.when(F.col(f"pools_{i}") > 0, found)

    def factor(i: int) -> Column:
        out = F.lit(1.0)
        for k in range(n):
            t = F.col(f"t{k}_{i}")
            out = out + F.when(t > 0, F.col(f"p{k}_{i}").cast("double") / t.cast("double")).otherwise(0.0)
        return out

    # All measures of a level share one pass over the groups.
    for k in range(n - 1, 0, -1):
        g = g.withColumns({f"t{k}_{i}": F.sum(f"t0_{i}").over(windows[k]) for i in each})
    g = g.withColumns({f"level_{i}": level(i) for i in each})
    for k in range(n - 1, -1, -1):
        g = g.withColumns({f"p{k}_{i}": settled(k, i) for i in each})
    return g.withColumns({f"factor_{i}": factor(i) for i in each})


def exact_factor(i: int, levels: int, parts: int = 1) -> Column:
    """Factor ``i`` of ``level_factors``, with 0 where pools cancel the recipients exactly.

    In floating point such a factor may come out as a tiny number instead. The
    fraction's numerator tells, as long as it fits a decimal. ``parts`` is what a unit is
    counted in: 100 for amounts with cents. Finer amounts are left to floating point."""

    def counted(amount: Column) -> Column:
        if parts > 1:
            amount = F.try_multiply(amount, F.lit(parts))
            amount = F.when(amount == F.round(amount), amount)
        return amount.cast("decimal(38,0)")

    above = below = F.lit(1).cast("decimal(38,0)")
    negative = F.lit(False)  # without a negative pool the factor is 1 or more
    for k in range(levels):
        total = F.col(f"t{k}_{i}")
        negative = negative | (F.col(f"p{k}_{i}") < 0)
        pool = counted(F.when(total > 0, F.col(f"p{k}_{i}")).otherwise(0))
        total = counted(F.when(total > 0, total).otherwise(1))
        above = F.try_add(F.try_multiply(above, total), F.try_multiply(pool, below))
        below = F.try_multiply(below, total)
    return F.when(negative & (above == 0), 0.0).otherwise(F.col(f"factor_{i}"))


def _with_factors(df: DataFrame, factors: DataFrame, fine: Sequence[str], cols: Sequence[str]) -> DataFrame:
    f = factors.select(*fine, *cols)
    return df.join(f, list(fine), "left")


def allocated_value(value: str, role_col: str, factor: str) -> Column:
    """Result of a row: recipients scaled by the factor, negatives unchanged,
    anything else null (not output)."""
    v = F.col(value).cast("double")
    return (
        F.when(F.col(role_col) == RECIPIENT, v * F.col(factor))
        .when(F.col(role_col) == NEGATIVE, v)
    )


def allocate(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    value: str = "v",
    role_col: str = "role",
    out: str = "value",
) -> DataFrame:
    """Recipients and negatives of ``df`` with their allocated ``out`` value."""
    fine = list(levels[0])
    g = level_factors(df, levels, [(value, role_col)])
    j = _with_factors(df, g, fine, ["factor_0"])
    j = j.withColumn(out, allocated_value(value, role_col, "factor_0")).drop("factor_0")
    return j.where(F.col(out).isNotNull())


def pool_levels(
    df: DataFrame, levels: Sequence[Sequence[str]], value: str = "v", role_col: str = "role"
) -> DataFrame:
    """Every pool row with the level where it settles (null: no recipient at
    any level)."""
    fine = list(levels[0])
    g = level_factors(df, levels, [(value, role_col)])
    pools = df.where(F.col(role_col) == POOL)
    return _with_factors(pools, g, fine, ["level_0"]).withColumnRenamed("level_0", "level")


def trace(
    df: DataFrame, levels: Sequence[Sequence[str]], columns: Sequence[str], value: str = "v", role_col: str = "role"
) -> DataFrame:
    """What each recipient gets of each pool: pairs that share the group in which the pool settles.

    ``columns`` tell rows apart; those that the coarsest level lacks come twice, the
    pool's with the prefix ``pool_``. Each recipient is offered once per level, so one
    equi-join finds the pairs, and only pairs that carry an amount arise.
    """
    fine, shared = list(levels[0]), list(levels[-1])
    own = [c for c in columns if c not in shared]
    groups = level_factors(df, levels, [(value, role_col)]).where(F.col("level_0").isNotNull())
    total = F.coalesce(*[F.when(F.col("level_0") == k, F.col(f"t{k}_0")) for k in range(len(levels))])
    groups = groups.select(*fine, F.col("level_0").alias("level"), total.cast("double").alias("total"))

    def place(c: str) -> Column:
        return F.when(F.col("level").isin([k for k, level in enumerate(levels) if c in level]), F.col(c))

    finer = [c for c in fine if c not in shared]
    pools = df.where(F.col(role_col) == POOL).join(groups, fine).select(
        *[F.col(c).alias(f"__{c}") for c in shared], *[F.col(c).alias(f"pool_{c}") for c in own],
        *[place(c).alias(f"__{c}") for c in finer], F.col("level").alias("__level"), "total", F.col(value).alias("__v"),
    )
    receiving = df.where(F.col(role_col) == RECIPIENT).withColumn("level", F.explode(F.array(*map(F.lit, range(len(levels))))))
    receiving = receiving.withColumns({f"at_{c}": place(c) for c in finer})
    same = F.col("level") == F.col("__level")
    for c in shared:
        same = same & (F.col(c) == F.col(f"__{c}"))
    for c in finer:
        same = same & F.col(f"at_{c}").eqNullSafe(F.col(f"__{c}"))
    amount = F.col("__v").cast("double") * F.col(value).cast("double") / F.col("total")
    return pools.join(receiving, same).select(*shared, *[f"pool_{c}" for c in own], *own, "level", amount.alias("amount"))


def orphan_groups(
    df: DataFrame, keys: Sequence[str], value: str = "v", role_col: str = "role"
) -> DataFrame:
    """Groups holding pools that do not net to 0 and no recipient."""
    g = df.groupBy(*keys).agg(
        F.count(F.when(F.col(role_col) == POOL, 1)).alias("pools"),
        exact_sum(F.when(F.col(role_col) == POOL, F.col(value))).alias("pool_total"),
        F.count(F.when(F.col(role_col) == RECIPIENT, 1)).alias("recipients"),
    )
    return g.where((F.col("pools") > 0) & (F.col("pool_total") != 0) & (F.col("recipients") == 0)).select(
        *keys, F.col("pool_total").try_cast("bigint").alias("pool_total")
    )


def allocate_one_level(
    df: DataFrame, keys: Sequence[str], value: str = "v", role_col: str = "role", out: str = "value"
) -> DataFrame:
    """Pro-rata spreading within one level: recipients scaled by 1 + P/T,
    negatives unchanged, pools kept as they are where nothing can receive
    them. Excluded rows are not output."""
    g = level_factors(df.where(F.col(role_col) != EXCLUDED), [keys], [(value, role_col)])
    rows = df.where(F.col(role_col).isin(RECIPIENT, NEGATIVE, POOL))
    j = _with_factors(rows, g, keys, ["t0_0", "factor_0"])
    v = F.col(value).cast("double")
    res = (
        F.when(F.col(role_col) == RECIPIENT, v * F.col("factor_0"))
        .when(F.col(role_col) == NEGATIVE, v)
        .when((F.col(role_col) == POOL) & (F.col("t0_0") <= 0), v)
    )
    return j.withColumn(out, res).where(F.col(out).isNotNull()).drop("t0_0", "factor_0")


def share_of_total(df: DataFrame, keys: Sequence[str], value: str = "v", role_col: str = "role") -> DataFrame:
    """Each recipient's share of its group's recipients' total."""
    rec = df.where(F.col(role_col) == RECIPIENT)
    totals = rec.groupBy(*keys).agg(exact_sum(value).alias("__total"))
    j = rec.join(totals, list(keys))
    return j.withColumn("share", F.col(value).cast("double") / F.col("__total").cast("double")).drop("__total")
