"""Splitting amounts across buckets by another table's mix.

A distributor's purchases are split across shop types in proportion to its
sell-out per shop type. Weights are summed per key and bucket over all
months and clamped at zero; a key with no positive weight sends its amount
whole to a default bucket, decided per measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.operators.aggregate import exact_sum, no_null_key
from ventaflow.operators.lookup import first_per_key


def _dbl(c: str):
    return F.col(c).cast("double")


def clamped_weights(
    df: DataFrame, keys: Sequence[str], bucket: str, measures: Mapping[str, str]
) -> DataFrame:
    """Per key and bucket: ``greatest(0, sum(measure))`` for each measure, and
    per key the total of those weights (column ``total_<name>``).

    ``measures`` maps weight name to measure column; null amounts count 0.
    Rows with a null key or bucket are left out.
    """
    sums = df.where(no_null_key([*keys, bucket])).groupBy(*keys, bucket).agg(*[exact_sum(m).alias(n) for n, m in measures.items()])
    return clamped_sums(sums, keys, list(measures))


def clamped_sums(sums: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``clamped_weights`` from sums that have one row per key and bucket already.

    The window runs over these sums (a handful of buckets per key), not over the rows."""
    clamped = sums.withColumns({n: F.greatest(n, F.lit(0)) for n in names})
    w = Window.partitionBy(*keys)
    return clamped.withColumns({f"total_{n}": F.sum(n).over(w) for n in names})


@dataclass(frozen=True)
class Part:
    """One measure to split: fact value column, weight name, output name."""

    value: str
    weight: str
    out: str


def split_by_weights(
    facts: DataFrame,
    weights: DataFrame,
    on: Mapping[str, str],
    bucket: str,
    parts: Sequence[Part],
    default: str,
    group: Sequence[str],
) -> DataFrame:
    """Split fact values across the buckets of their key.

    ``on`` maps fact key columns to weight key columns; ``group`` are the fact
    columns kept in the output (key plus e.g. month). For each part, a fact
    row whose key has a positive total weight gives ``v * weight / total`` to
    each bucket; otherwise ``v`` goes whole to ``default``. Results are summed
    per output group and bucket.

    One left join to the weight table (broadcast when Spark's size check
    allows, under adaptive execution with measured sizes): each fact row
    fans out to its key's buckets, and one bucket row per key (the carrier) also emits the
    fallback amounts for parts whose total is not positive.
    """
    wkeys = list(on.values())
    totals = [F.col(f"total_{p.weight}") for p in parts]
    any_pos = F.lit(False)
    for t in totals:
        any_pos = any_pos | (t > 0)
    w = weights.where(any_pos)
    w = w.withColumn(
        "__carrier", F.col(bucket) == F.min(bucket).over(Window.partitionBy(*wkeys))
    )
    # Weights become doubles here, once each, and not again for every fact row that they meet.
    amounts = {n for p in parts for n in (p.weight, f"total_{p.weight}")}
    ren = {c: f"__w_{c}" for c in (*wkeys, bucket, "__carrier", *sorted(amounts))}
    w = w.select(*[(_dbl(c) if c in amounts else F.col(c)).alias(n) for c, n in ren.items()])
    cond = None
    for fc, wc in on.items():
        p = F.col(fc) == F.col(ren[wc])
        cond = p if cond is None else cond & p
    j = facts.join(w, cond, "left")

    matched = F.col(ren[bucket]).isNotNull()
    shares, fallbacks = [], []
    any_fallback = F.lit(False)
    for p in parts:
        tot = F.col(ren[f"total_{p.weight}"])
        pos = matched & (tot > 0)
        shares.append(F.when(pos, _dbl(p.value) * F.col(ren[p.weight]) / tot).otherwise(0.0).alias(p.out))
        fb = ~pos
        fallbacks.append(F.when(fb, _dbl(p.value)).otherwise(0.0).alias(p.out))
        any_fallback = any_fallback | fb
    share_row = F.when(matched, F.struct(F.col(ren[bucket]).alias(bucket), *shares))
    fallback_row = F.when(
        (~matched | F.col(ren["__carrier"])) & any_fallback, F.struct(F.lit(default).alias(bucket), *fallbacks)
    )
    exploded = j.select(*group, F.explode(F.array_compact(F.array(share_row, fallback_row))).alias("__r"))
    flat = exploded.select(*group, "__r.*")
    return flat.groupBy(*group, bucket).agg(*[F.sum(p.out).alias(p.out) for p in parts])


def fallback_flags(facts: DataFrame, weights: DataFrame, on: Mapping[str, str], weight: str) -> DataFrame:
    """Fact rows with ``fallback`` = their key has no positive total weight."""
    pos = weights.where(F.col(f"total_{weight}") > 0).select(*on.values()).distinct()
    ren = {c: f"__k_{c}" for c in on.values()}
    pos = pos.select(*[F.col(c).alias(ren[c]) for c in on.values()]).withColumn("__pos", F.lit(True))
    cond = None
    for fc, wc in on.items():
        p = F.col(fc) == F.col(ren[wc])
        cond = p if cond is None else cond & p
    j = facts.join(pos, cond, "left")
    return j.select(*facts.columns, F.col("__pos").isNull().alias("fallback"))


def first_attributes(df: DataFrame, key: str, attributes: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Attributes of the first row per key in the given order.

    Few combinations of key and attributes occur, so the rows are first counted
    down, where they lie, to the smallest last ``order`` column of each."""
    *before, last = order
    rows = df.where(F.col(key).isNotNull()).groupBy(key, *attributes, *before).agg(F.min(last).alias(last))
    return first_per_key(rows, [key], order).select(key, *attributes)
