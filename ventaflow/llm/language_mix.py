"""Language identification by inferring each document's mixture of languages.

Every language has a distribution over hashed letter trigrams. A document's
trigrams are taken as draws from a mixture of those distributions, whose
proportions expectation-maximisation estimates. Of the sets made of its one,
two, ... largest languages, the one with the highest likelihood after a penalty
for each further language names the languages of the document.

The distributions are fitted on a bounded sample per language; prediction reads
every text whole, task by task, without a shuffle.

Edge cases: a text that is null or has no letter is ``und`` with score 0; texts
without a label are not learned from; repeated rows are predicted one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 14
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Letters read at a time, which bounds memory for very long texts.
CHUNK = 1 << 20
#: No code point from here on is a letter.
LETTERS_END = 0x40000


@cache
def letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0."""
    folded = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(LETTERS_END))
    return np.array([ord(c[0]) for c in folded], np.uint32)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter trigrams, words parted by a blank; null without any letter."""
    counts, seen = np.zeros(BUCKETS, np.int64), False
    text = text or ""
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK].encode("utf-32-le", "replace"), np.uint32)
        found = np.pad(letters()[np.minimum(codes, LETTERS_END - 1)], 1)
        seen = seen or bool(found.any())
        pairs = found[:-2] * MIX[0] + found[1:-1] * MIX[1] + found[2:] * MIX[2]
        blank = found[1:-1] == 0  # what a non-letter is the middle of says nothing
        counts += np.bincount(pairs[~blank] >> np.uint32(18), minlength=BUCKETS)
    return counts if seen else None


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500) -> dict[str, np.ndarray]:
    """Trigram distributions, by language, from about ``per_language`` documents each."""
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    picks = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (found := trigram_counts(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + found
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": [lang], "counts": [total]})

    sample = labelled.where(draw < picks[F.col("lang")]).coalesce(8)
    totals = {lang: np.full(BUCKETS, 0.5) for lang in sizes}
    for row in sample.mapInPandas(count, "lang string, counts array<long>").toLocalIterator():
        totals[row["lang"]] += np.array(row["counts"])
    return {lang: total / total.sum() for lang, total in sorted(totals.items())}


def mixture(counts: np.ndarray, chances: np.ndarray, start: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Proportions of the languages in ``chances`` (language x trigram) and their log-likelihood."""
    shares = start
    for _ in range(steps):
        weighted = shares[:, None] * chances
        shares = weighted @ (counts / weighted.sum(axis=0)) / counts.sum()
    return shares, float(counts @ np.log(shares @ chances))


def infer_languages(counts: np.ndarray, chances: np.ndarray, penalty: float = 10.0) -> tuple[list[int], np.ndarray]:
    """The languages of a document, largest first, and their proportions.

    Each language beyond the first costs ``penalty`` times half the log of the
    number of trigrams; overlapping trigrams carry less than they count.
    """
    seen = np.flatnonzero(counts)
    counts, chances = counts[seen].astype(float), chances[:, seen]
    shares, _ = mixture(counts, chances, np.full(len(chances), 1 / len(chances)), 12)
    order = np.argsort(-shares, kind="stable")
    best, chosen, proportions = -math.inf, order[:1], np.ones(1)
    for n in range(1, len(order) + 1):
        start = shares[order[:n]] + 1e-9
        part, likelihood = mixture(counts, chances[order[:n]], start / start.sum(), 4 if n > 1 else 0)
        value = likelihood - (n - 1) * penalty * math.log(counts.sum() + 1) / 2
        if value <= best:
            break
        best, chosen, proportions = value, order[:n], part
    rank = np.argsort(-proportions, kind="stable")
    return chosen[rank].tolist(), proportions[rank]


def is_explained(counts: np.ndarray, mixed: np.ndarray, penalty: float = 10.0) -> bool:
    """Whether a mixture explains a document; if not, trigrams drawn evenly do so clearly better.

    Clearly means by as much as a further language must gain, so short texts get the benefit of the doubt.
    """
    seen = np.flatnonzero(counts)
    gain = float(counts[seen] @ np.log(mixed[seen] * BUCKETS))
    return gain >= -penalty * math.log(counts.sum() + 1) / 2


def language_of(spark: SparkSession, model: dict[str, np.ndarray], known_only: bool = False) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its languages.

    The result is a struct of ``lang``, the largest language; ``score``, its
    proportion; and ``languages``, all with their proportions. With ``known_only``,
    texts that no mixture of the languages explains are ``und``.
    """
    names = list(model)
    shared = spark.sparkContext.broadcast(np.array(list(model.values())))  # BUCKETS doubles a language

    @F.pandas_udf("lang string, score double, languages array<struct<lang:string,share:double>>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = trigram_counts(text) if names else None
            chosen, shares = infer_languages(counts, shared.value) if counts is not None else ([], None)
            if not chosen or known_only and not is_explained(counts, shares @ shared.value[chosen]):
                rows.append((UNDETERMINED, 0.0, []))
            else:
                languages = [{"lang": names[i], "share": float(s)} for i, s in zip(chosen, shares, strict=True)]
                rows.append((names[chosen[0]], min(1.0, float(shares[0])), languages))
        return pd.DataFrame(rows, columns=["lang", "score", "languages"])

    return predict


def drop_undetermined(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents in the languages of their own labels, with all their columns.

    Without any label there is no language to compare with, and all texts with a letter stay.
    """
    model = train_languages(docs, text_col, lang_col)
    if not model:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    predict = language_of(docs.sparkSession, model, known_only=True)
    return docs.where(predict(text_col)["lang"] != UNDETERMINED)
