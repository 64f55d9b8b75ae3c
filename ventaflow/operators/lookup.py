"""Lookup joins: replace, overwrite, enrich and switch columns of a fact table
from a dimension table, plus first-row deduplication of dimensions.

Every join is a left equi-join that keeps the fact row count, so the
dimension must be unique on its key; ``first_per_key`` makes it so. Small
dimensions are broadcast after a size check against the optimizer's estimate;
larger ones fall back to a shuffle join (and adaptive execution may still
broadcast them once their real size is known). Tables derived from the facts
themselves (allocation factors, weights) are left to Spark's own size check
instead: their estimate would cost a full optimizer pass over the upstream
plan, and adaptive execution decides on their measured size.
"""

from __future__ import annotations

import weakref
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a dimension that is broadcast outright.
# The estimate of a Parquet-derived plan starts from the compressed size on
# disk, which understates the in-memory size several times, so the limit is
# kept well below what executors could hold.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

HIT = "__lk_hit"

# Dimensions already shown to be small (see ``mark_small``).
_KNOWN_SMALL: weakref.WeakSet = weakref.WeakSet()


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:  # Spark Connect sessions expose no plan statistics
        return None
    # The gateway hands a Scala BigInt over as a Python int, or as an object
    # whose text is the number.
    return int(size) if isinstance(size, int) else int(str(size))


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    Otherwise ``df`` is returned unmarked and Spark picks the join (sort-merge,
    or broadcast after adaptive re-planning with measured sizes).
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def mark_small(df: DataFrame) -> DataFrame:
    """Record that ``df`` is known to be small enough to broadcast, because a
    table it is cut from passed the size check; joins then broadcast it
    without estimating it again."""
    _KNOWN_SMALL.add(df)
    return df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ties: any).

    A hash aggregate with ``min_by`` rather than a sorted window: partial
    aggregation keeps a hot key from loading one task with all its rows.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("__first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])


def joined_lookup(
    fact: DataFrame, dim: DataFrame, on: Mapping[str, str], values: Sequence[str], tag: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Left join ``fact`` to ``dim`` (fact column -> dim key) and return the
    joined frame with a Column for each looked-up value and the hit flag."""
    keys = list(on.values())
    ren = {c: f"__{tag}_{c}" for c in [*keys, *values]}
    d = dim.select(*[F.col(c).alias(ren[c]) for c in dict.fromkeys([*keys, *values])])
    d = d.withColumn(f"__{tag}{HIT}", F.lit(True))
    cond = None
    for fc, dc in on.items():
        p = F.col(fc) == F.col(ren[dc])
        cond = p if cond is None else cond & p
    out = fact.join(F.broadcast(d) if dim in _KNOWN_SMALL else sized_broadcast(d), cond, "left")
    cols = {v: F.col(ren[v]) for v in values}
    cols[HIT] = F.col(f"__{tag}{HIT}").isNotNull()
    return out, cols


def finish(out: DataFrame, fact_cols: Sequence[str], new: Mapping[str, Column]) -> DataFrame:
    sel = [new[c].alias(c) if c in new else F.col(c) for c in fact_cols]
    sel += [v.alias(k) for k, v in new.items() if k not in fact_cols]
    return out.select(*sel)


def lookup_replace(
    fact: DataFrame, dim: DataFrame, on: Mapping[str, str], pairs: Mapping[str, str], tag: str = "r"
) -> DataFrame:
    """Overwrite fact columns with looked-up values where those are not null.

    ``pairs`` maps a fact column to the dimension column that replaces it.
    """
    out, cols = joined_lookup(fact, dim, on, list(pairs.values()), tag)
    new = {t: F.coalesce(cols[s], F.col(t)) for t, s in pairs.items()}
    return finish(out, fact.columns, new)


def lookup_overwrite(
    fact: DataFrame, dim: DataFrame, on: Mapping[str, str], pairs: Mapping[str, str], tag: str = "o"
) -> DataFrame:
    """Overwrite fact columns with looked-up values on every row; a miss or a
    null lookup value gives null."""
    out, cols = joined_lookup(fact, dim, on, list(pairs.values()), tag)
    return finish(out, fact.columns, {t: cols[s] for t, s in pairs.items()})


def lookup_replace_where(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    pairs: Mapping[str, str],
    mask: Column,
    invert: bool = False,
    tag: str = "w",
) -> DataFrame:
    """Overwrite fact columns with looked-up values (even null) inside a mask,
    or outside it when ``invert``; other rows keep their values."""
    m = F.coalesce(mask, F.lit(False))
    if invert:
        m = ~m
    out, cols = joined_lookup(fact.withColumn("__mask", m), dim, on, list(pairs.values()), tag)
    new = {t: F.when(F.col("__mask"), cols[s]).otherwise(F.col(t)) for t, s in pairs.items()}
    return finish(out, fact.columns, new)


def lookup_enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    pairs: Mapping[str, str],
    default: object = None,
    tag: str = "e",
) -> DataFrame:
    """Add (or reset) columns from the dimension. A fact row with no match gets
    ``default``; a matched row keeps the lookup value, null included."""
    out, cols = joined_lookup(fact, dim, on, list(pairs.values()), tag)
    new = {
        t: F.when(cols[HIT], cols[s]).otherwise(F.lit(default)) for t, s in pairs.items()
    }
    return finish(out, fact.columns, new)


def lookup_switch(
    fact: DataFrame,
    use_first: Column,
    first: tuple[DataFrame, Mapping[str, str], Mapping[str, str]],
    second: tuple[DataFrame, Mapping[str, str], Mapping[str, str]],
) -> DataFrame:
    """Take columns from lookup A where ``use_first`` holds, else from lookup B.

    Each lookup is (dim, on, pairs) with pairs mapping output column to dim
    column. Columns a lookup does not provide become null on its rows unless
    given as literals in its pairs (use a Column for a constant).
    """
    sel = F.coalesce(use_first, F.lit(False))
    base = fact.withColumn("__use_first", sel)
    a_dim, a_on, a_pairs = first
    b_dim, b_on, b_pairs = second
    a_src = [s for s in a_pairs.values() if isinstance(s, str)]
    b_src = [s for s in b_pairs.values() if isinstance(s, str)]
    out, a_cols = joined_lookup(base, a_dim, a_on, a_src, "sa")
    out, b_cols = joined_lookup(out, b_dim, b_on, b_src, "sb")
    targets = list(dict.fromkeys([*a_pairs, *b_pairs]))

    def pick(pairs, cols, t):
        s = pairs.get(t)
        if s is None:
            return F.lit(None).cast("string")
        return cols[s] if isinstance(s, str) else s

    new = {
        t: F.when(F.col("__use_first"), pick(a_pairs, a_cols, t)).otherwise(pick(b_pairs, b_cols, t))
        for t in targets
    }
    return finish(out, fact.columns, new)


def join_coalesce(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two tables on same-named keys and merge every column they share,
    taking the left value and falling back to the right one."""
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    lren = left.select(*[F.col(c).alias(f"__l_{c}") for c in left.columns])
    rren = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in keys:
        p = F.col(f"__l_{k}") == F.col(f"__r_{k}")
        cond = p if cond is None else cond & p
    j = lren.join(rren, cond, how)
    cols = []
    for c in left.columns:
        if c in keys or c in shared:
            cols.append(F.coalesce(F.col(f"__l_{c}"), F.col(f"__r_{c}")).alias(c))
        else:
            cols.append(F.col(f"__l_{c}").alias(c))
    cols += [F.col(f"__r_{c}").alias(c) for c in right.columns if c not in left.columns]
    return j.select(*cols)
