"""Mixing sources to target weights.

Every document gets a random key from a hash of its id and text. Within each
source the documents are ordered by that key, in ranges of about equally many
rows. Sums per range give distributed prefix sums, which name the one range that
holds the source's budget; only that range is looked at row by row to find the
exact cut. A document before the cut is taken whole, the one at the cut in part.
A budget beyond the source's own size repeats whole epochs first.

No text is shuffled, and no source, however large, meets in one task.

Edge cases: a null source is a source of its own, after all others; null and
empty texts have size 0 and are taken with 0 words; fully equal rows at the cut
share what is left of the budget; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Expected documents per key range.
RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words part a text into one piece more than there are words."""
    return F.coalesce(F.size(F.split(text, WORD, -1)) - 1, F.lit(0)).cast("long")


def random_key(*cols: Column, seed: int = 0) -> Column:
    """A reproducible random number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def key_range(key: Column, ranges: Column) -> Column:
    """Which of ``ranges`` equal ranges of all keys holds the key; grows with the key."""
    return F.shiftright(F.shiftright(key, 32) * ranges, 31)


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, null last."""
    at = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at + 1))


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size, weight).

    The targets share ``share`` times the total size by weight. None exceeds
    ``max_epochs`` times its source's size; the excess is shared again by
    weight among the others until no target is above its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    # Sources reach their limits in the order of limit / weight. The first whose
    # ratio covers an even share of what the earlier ones leave sets the level.
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    ranked = sources.withColumn("ratio", limit / F.col("weight")).withColumn("level", level)
    settled = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(every)["level"]
    target = F.least(limit, F.coalesce(settled * F.col("weight"), limit))
    return ranked.withColumn("target", target).drop("ratio", "level")


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """One row per source: its size, target, whole epochs and where the rest is cut.

    ``sized`` has ``source``, ``key`` and ``size``. Columns: ``source``,
    ``source_size``, ``target``, ``epochs``, ``cut_key``, ``cut_words`` (what
    each row at the cut still gives; rows with smaller keys give all).
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = source_targets(cycled_weights(sources, weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("epochs", epochs).select(
        F.col("source").alias("of"), "source_size", "target", "epochs",
        (F.round("target").cast("long") - F.col("epochs") * F.col("source_size")).alias("rest"),
        F.ceil(F.col("rows") / range_rows).alias("ranges"),
    )
    sources = materialize(sources, "mix-sources")

    ranged = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("range", key_range(F.col("key"), F.col("ranges")))

    def at_budget(sums: DataFrame, order: str) -> DataFrame:
        """The row of each source in which its running sum passes the rest of the budget."""
        upto = F.sum("words").over(Window.partitionBy("of").orderBy(order))
        return sums.withColumn("before", F.col("start") + upto - F.col("words")).where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
        )

    ranges = ranged.groupBy("of", "range", "rest").agg(F.sum("size").alias("words")).withColumn("start", F.lit(0))
    hit = materialize(at_budget(ranges, "range").select(F.col("of").alias("hit_of"), F.col("range").alias("hit_range"), "before"), "mix-ranges")
    inside = ranged.join(hit, F.col("of").eqNullSafe(F.col("hit_of")) & (F.col("range") == F.col("hit_range")))
    keys = inside.groupBy("of", "key", "rest", F.col("before").alias("start")).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cuts = at_budget(keys, "key").select(
        F.col("of").alias("cut_of"), F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words")
    )
    plan = sources.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    return materialize(plan.select(F.col("of").alias("source"), "source_size", "target", "epochs", "cut_key", "cut_words"), "mix-plan")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (source, key, size, ...) with the plan of the source and ``part``, the words taken beyond whole epochs."""
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    plan = plan.withColumnRenamed("source", "of")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", part.cast("long"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.
    """
    sized = materialize(_sized(docs, id_col, text_col, source_col, seed), "mix-sizes")
    taken = F.col("epochs") * F.col("size") + F.col("part")
    return _with_plan(sized, plan_mix(sized, weights, share, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken")
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        random_key(F.col(id_col), F.col(text_col), seed=seed).alias("key"),
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
) -> DataFrame:
    """The mix itself: each document once per epoch that takes it, with all its columns.

    The one document at a source's cut ends after the words that are left.
    Documents without words are taken once per whole epoch.
    """
    sized = materialize(_sized(docs, id_col, text_col, source_col, seed), "mix-sizes")
    plan = plan_mix(sized, weights, share, max_epochs)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    key = random_key(docs[id_col], docs[text_col], seed=seed).alias("key")
    at_cut = _with_plan(
        docs.select(row, docs[source_col].alias("source"), key, word_count(docs[text_col]).alias("size")), plan
    )
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col(f"row.`{text_col}`"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("part").cast("int")), "")
    whole = F.array_repeat(F.lit(False), F.col("epochs").cast("int"))
    rest = F.when(F.col("part") == 0, F.array().cast("array<boolean>")).otherwise(F.array(F.col("part") < F.col("size")))
    copies = at_cut.select("row", "part", F.explode(F.concat(whole, rest)).alias("partly"))
    text = F.when(F.col("partly"), cut).otherwise(F.col(f"row.`{text_col}`"))
    return copies.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
