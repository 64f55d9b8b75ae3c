"""Secret scanning by patterns and by character Markov models.

Patterns find what names itself: assignments to a secret's name, access keys
and hex strings. A pair of character Markov models finds what doesn't: one model
is trained on random strings, one on the ordinary words of all documents, and a
long token is reported when the first explains it far better than the second.

Everything is a Spark SQL expression over one row, so a scan needs no shuffle;
training shuffles the distinct words.

Edge cases: a null text counts as empty and has no spans; offsets count code
points, ends are exclusive; texts of any length are scanned whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length decides, and its least length.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
MODEL_KIND = "random"
#: What the models judge: long tokens in the alphabet of keys and identifiers.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Ordinary words in the same alphabet, and what joins them to paths or is drawn out to lines.
ORDINARY = r"[A-Za-z0-9+/_=-]{6,}"
JOINTS = "+/_=-"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Where the pattern matches: leftmost matches that don't overlap, without those whose group is too short."""
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("hit"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("size"),
    )

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]
        end = start + F.coalesce(piece["hit"], F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(piece["size"] >= least, F.concat(so_far["spans"], found)).otherwise(so_far["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, zero, add, lambda x: x["spans"])).otherwise(none)


def train_randomness(samples: DataFrame, backing: float = 8.0) -> str:
    """Log-likelihood ratios of character pairs, random against ordinary.

    ``samples`` has ``token`` and ``is_random``. The result lists the natural
    log of P(next | char, random) / P(next | char, ordinary) for the 128 x 128
    pairs of ASCII characters, separated by commas. What follows a rare character
    is backed by ``backing`` draws from how common the next character is at all.
    """
    chars = F.split("token", "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.char_length("token"), F.lit(1))), lambda a, b: F.ascii(a) * 128 + F.ascii(b))
    seen = samples.select("is_random", F.explode(pairs).alias("pair")).where("pair < 16384 AND pair % 128 > 0")
    rows = seen.groupBy("is_random", "pair").count().collect()  # at most 2 x 128 x 128

    def chances(is_random: bool) -> np.ndarray:
        counts = np.zeros(128 * 128)
        for row in rows:
            counts[row["pair"]] += row["count"] * (row["is_random"] == is_random)
        counts = counts.reshape(128, 128)
        common = (counts.sum(axis=0) + 0.5) / (counts.sum() + 64)
        return (counts + backing * common) / (counts.sum(axis=1, keepdims=True) + backing)

    return ",".join(f"{x:.3f}" for x in np.log(chances(True) / chances(False)).ravel())


def randomness(token: Column, ratios: str) -> Column:
    """Log-likelihood ratio of an ASCII token, summed over its character pairs."""
    table = F.split(F.lit(ratios), ",").cast("array<float>")
    chars = F.split(token, "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.char_length(token), F.lit(1))), lambda a, b: F.when(
        F.ascii(b) > 0, F.get(table, F.ascii(a) * 128 + F.ascii(b))))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x.cast("double"), F.lit(0.0)))


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Training samples from the words of all documents.

    Ordinary: the distinct words outside the patterns' matches, as they are and
    joined as in paths, compound names and ruled lines; a corpus may have few
    of those, and what joins words must not look random for that.
    Random: digests of the same words, written in hex and in base 64.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    for _, pattern, _, _ in RULES:
        text = F.regexp_replace(text, pattern, " ")
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).alias("word")).distinct()
    one, two = (F.substring(F.lit(JOINTS), F.pmod(F.xxhash64("word", F.lit(k)), F.lit(len(JOINTS))).cast("int") + 1, F.lit(1)) for k in range(2))
    digest = F.sha2("word", 256)
    labelled = F.array(
        F.struct(F.col("word").alias("token"), F.lit(False).alias("is_random")),
        F.struct(F.concat(one, one, two, "word", F.initcap("word"), two).alias("token"), F.lit(False).alias("is_random")),
        F.struct(digest.alias("token"), F.lit(True).alias("is_random")),
        F.struct(F.base64(F.unhex(digest)).alias("token"), F.lit(True).alias("is_random")),
    )
    return words.select(F.explode(labelled).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, ratios: str, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = 1.0) -> DataFrame:
    """All secret spans of every text.

    Columns: ``doc_id``; ``base``, the spans of the patterns, and ``spans``,
    those and the tokens that the models call random: on average, a character
    pair must be ``e ** least_ratio`` times likelier in a random string. Spans are
    structs of start, kind (an index into ``kinds()``) and end, in this order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    found = found.select("*", F.array_sort(F.concat(*[spans(F.col("text"), p, k, g, n) for k, (_, p, g, n) in enumerate(RULES)])).alias("base"))
    tokens = spans(F.col("text"), TOKEN, len(RULES))

    def is_new(span: Column) -> Column:
        token = F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (randomness(token, ratios) > least_ratio * (span["end"] - span["start"]))

    found = found.select("*", tokens.alias("tokens"))
    more = F.when(F.size("tokens") > 0, F.filter("tokens", is_new)).otherwise(F.col("tokens"))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def kinds() -> list[str]:
    return [name for name, *_ in RULES] + [MODEL_KIND]


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    names = F.array(*[F.lit(k) for k in kinds()])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
