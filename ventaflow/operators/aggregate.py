"""Grouped sums and row filters that precede them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ventaflow.spec import LINE_KEY, MEASURES


def not_all_zero(measures: Sequence[str]) -> Column:
    """True unless every measure equals 0; a null measure is not 0."""
    all_zero = F.lit(True)
    for m in measures:
        all_zero = all_zero & F.coalesce(F.col(m) == 0, F.lit(False))
    return ~all_zero


def drop_all_zero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows whose listed measures are not all 0."""
    return df.where(not_all_zero(measures))


def no_null_key(keys: Sequence[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.col(k).isNotNull()
    return out


def exact_sum(value: str | Column) -> Column:
    """The exact sum of whole amounts, also beyond 64 bits, or of decimals; null amounts count 0, also where all are null."""
    amount = F.col(value) if isinstance(value, str) else value
    # Beside a decimal of 20 digits, a 64-bit amount becomes one too, and decimals keep their places.
    return F.coalesce(F.sum(F.coalesce(amount, F.lit(0).cast("decimal(20,0)"))), F.lit(0).cast("decimal(30,0)"))


def whole_sum(value: str | Column) -> Column:
    """The same as a 64-bit integer; null if it doesn't fit."""
    return exact_sum(value).try_cast("bigint")


def _halves(value: str | Column) -> tuple[Column, Column]:
    """The sum of 64-bit amounts as a count of 2^32 and the rest. Each half is summed as a 64-bit integer."""
    amount = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)).cast("bigint")
    mask = F.lit(0xFFFFFFFF)
    low = F.sum(amount.bitwiseAND(mask))
    return F.sum(F.shiftright(amount, 32)) + F.shiftright(low, 32), low.bitwiseAND(mask)


def exact_long_sum(value: str | Column) -> Column:
    """``exact_sum`` of 64-bit amounts per group, with one decimal for a group instead of one for each row."""
    high, low = _halves(value)
    return (high.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + low).cast("decimal(30,0)")


def exact_total(df: DataFrame, measures: Sequence[str]) -> Callable[[str | Column], Column]:
    """``exact_long_sum`` where all ``measures`` of ``df`` are 64-bit integers, else ``exact_sum``."""
    return exact_long_sum if all(df.schema[m].dataType == LongType() for m in measures) else exact_sum


def whole_long_sum(value: str | Column) -> Column:
    """``whole_sum`` of 64-bit amounts per group, without decimals."""
    high, low = _halves(value)
    return F.when(high.between(-(2**31), 2**31 - 1), F.shiftleft(high, 32).bitwiseOR(low))


def group_sum(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, str], total: Callable[[str], Column] = whole_sum
) -> DataFrame:
    """Sum measures per group of non-null keys; a null amount counts as 0.

    ``sums`` maps output name to input measure. Rows with a null key are left
    out here; ``null_key_rows`` reports them. The aggregate is partial on the
    map side, so a hot key costs one row per task before the shuffle. Sums are
    exact beyond 64 bits on the way; a total that doesn't fit in the end is null.
    For decimals, ``total`` is ``exact_sum``.
    """
    return df.where(no_null_key(keys)).groupBy(*keys).agg(*[total(src).alias(out) for out, src in sums.items()])


def sum_lines(
    lines: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    place: Sequence[str],
    total: Callable[[str], Column] = whole_long_sum,
) -> DataFrame:
    """``group_sum`` over lines that are not all zero, each counted once although ``lines`` may hold copies.

    Copies of a line are equal in every column, so they meet wherever lines are
    dealt out by some of the ``keys``. One shuffle by ``place``, a part of the keys,
    then serves to drop copies, to sum, and for later steps by the same columns.
    All-zero lines are left out by their group rather than by a filter, which
    would clean every amount twice. For decimals, ``total`` is ``exact_sum``.
    """
    once = lines.where(no_null_key(keys)).select(*LINE_KEY, *keys, *MEASURES).repartition(*place).distinct()
    found = F.max(not_all_zero(MEASURES)).alias("__found")
    groups = once.groupBy(*keys).agg(*[total(src).alias(out) for out, src in sums.items()], found)
    return groups.where("__found").drop("__found")


def null_key_rows(df: DataFrame, keys: Sequence[str], line_key: Sequence[str]) -> DataFrame:
    """Rows that a grouping on ``keys`` leaves out, with the null key names."""
    names = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]))
    return df.where(~no_null_key(keys)).select(
        *line_key,
        F.lit("clave de agrupacion nula").alias("description"),
        names.alias("null_columns"),
    )


def group_sum_nonzero(groups: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Groups whose summed measure is not 0 (a HAVING filter)."""
    return groups.where(F.col(measure) != 0).select(*keys, measure)
