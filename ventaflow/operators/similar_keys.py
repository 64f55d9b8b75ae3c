"""The most similar known key for each key that a lookup lacks.

Two texts that are at most two edits apart have something in common: what is left
of both after up to two deletions each. Keys are therefore joined on hashes of all
such remainders, and only pairs that share one are compared. Every key meets a few
others, never the whole lookup.

A text of n letters has about n²/2 remainders. Texts of more than ``LONG`` letters
are cut into three pieces instead: two edits leave one piece as it was, at most two
places from where it stood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import squeezed

EDITS, LONG = 2, 100


def remainders(text: str) -> Column:
    """Hashes of what is left of a text after up to two deletions."""
    size = f"char_length({text})"
    left = f"xxhash64(left({text}, p - 1) || substr({text}, p + 1, q - p - 1) || substr({text}, q + 1))"
    return F.expr(f"flatten(transform(sequence(1, {size} + 1), p -> transform(sequence(p + 1, {size} + 2), q -> {left})))")


def pieces(text: str, slack: int) -> Column:
    """Hashes of the three pieces of texts up to ``slack`` letters longer or shorter, looked for up to ``slack`` places away."""
    size, end = f"char_length({text})", "cast(size * (i + 1) div 3 as int)"
    start = "cast(size * i div 3 as int)"
    piece = f"xxhash64(i, size, substr({text}, {start} + 1 + shift, {end} - {start}))"
    shifts = f"transform(sequence(-{slack}, {slack}), shift -> {piece})"
    return F.expr(f"flatten(flatten(transform(sequence({size} - {slack}, {size} + {slack}), size -> transform(sequence(0, 2), i -> {shifts}))))")


def common_parts(text: str, slack: int) -> Column:
    """What two texts within two edits share at least once; one side is given a ``slack`` of 2, the other of 0."""
    size, none = F.char_length(text), F.array().cast("array<bigint>")
    short = F.when(size <= LONG + EDITS, remainders(text)).otherwise(none)
    return F.array_distinct(F.concat(short, F.when(size > LONG - EDITS, pieces(text, slack)).otherwise(none)))


def nearest_keys(asked: DataFrame, known: DataFrame, key: str, order: str) -> DataFrame:
    """For every ``key`` of ``asked`` the nearest one of ``known``: columns ``key``, ``suggestion`` and ``distance``.

    Letter case and white space don't count. The distance is the least number of
    letters added, left out or exchanged; beyond two there is no suggestion. Of
    equally near keys the one with the smallest ``order`` wins.
    """
    asked = asked.select(key, squeezed(key).alias("text"))
    texts = asked.select("text").distinct().select("text", F.xxhash64("text").alias("asked_id"))
    first = F.min(F.struct(F.col(order).alias("order"), F.col(key).alias("key"))).alias("first")
    lookup = known.select(squeezed(key).alias("known_text"), key, order).groupBy("known_text").agg(first)
    lookup = lookup.withColumn("known_id", F.xxhash64("known_text"))

    pairs = texts.select("asked_id", F.explode(common_parts("text", EDITS)).alias("part")).join(
        lookup.select("known_id", F.explode(common_parts("known_text", 0)).alias("part")), "part"
    )
    pairs = pairs.select("asked_id", "known_id").distinct().join(texts, "asked_id").join(lookup, "known_id")
    distance = F.levenshtein("text", "known_text", EDITS)  # -1 beyond the limit
    near = pairs.select("text", distance.alias("distance"), "first").where("distance >= 0")
    best = near.groupBy("text").agg(F.min(F.struct("distance", "first")).alias("best"))
    return asked.join(best, "text", "left").select(key, F.col("best.first.key").alias("suggestion"), F.col("best.distance").alias("distance"))
