"""Ranked search of texts by shared terms, with bounds on pairs of terms.

A document's score for an item is a sum over the item's terms: each has a weight
that falls with the number of documents holding it, times an impact that grows
with its occurrences and falls with the document's length. Everything after the
weights is whole-number arithmetic, so results don't depend on how work is split.

Documents are cut into segments. A segment's index holds, for each term, the
documents with it, their scores and the highest one. For pairs of an item's most
common terms it also holds the highest score that both reach together, taken from
the intersection of their lists. Two common terms rarely peak in one document, so
this joint maximum is well below the sum of both.

An item's terms are worked through from the highest bound down. Once the bounds
left can't lift a new document among the best k, only documents that still can
get there are looked up in the lists left. What is skipped is below the k-th
score in any case, so results are exact.

Items are taken in blocks of ``ITEM_BLOCK``, each with one pass that keeps the
block's terms of every document and one over those. Tasks return k rows an item.

Edge cases: null texts and texts without terms match nothing; documents without
an id count for the weights, but are never returned; repeated documents and items
are ranked each on their own; empty tables give an empty result.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventaflow.session import materialize

ITEM_BLOCK, SEGMENT = 4096, 8192

#: Bytes of terms: ASCII letters in lower case, digits, and all that isn't ASCII. The rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_scores(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What terms add to the scores of documents of ``lengths`` terms that hold them ``counts`` times."""
    spread = 100 - 90 + (90 * lengths * documents) // total
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 8 * spread))


def common_pairs(items: Iterable[list[int]], holding: np.ndarray) -> list[list[tuple[int, ...]]]:
    """Each item's terms in pairs, the most common with the next; an odd one stays alone."""
    return [list(batched(sorted(item, key=lambda t: (-holding[t], t)), 2)) for item in items]


class Segment:
    """The lists of some documents: places and scores by term, and the bounds of terms and pairs."""

    def __init__(self, places: np.ndarray, found: np.ndarray, scores: np.ndarray, size: int, pairs: Iterable[tuple[int, ...]]):
        order = np.argsort(found, kind="stable")
        found, cuts = np.unique(found[order], return_index=True)
        cuts = [*cuts.tolist(), len(order)]
        self.size = size
        self.lists = {t: (places[order[a:b]], scores[order[a:b]]) for t, a, b in zip(found.tolist(), cuts, cuts[1:])}
        self.best = {t: int(s.max()) for t, (_, s) in self.lists.items()}
        self.bounds = {pair: self._bound(pair) for pair in pairs}

    def _bound(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of a pair add to one document."""
        held = [t for t in pair if t in self.lists]
        alone = max((self.best[t] for t in held), default=0)
        if len(held) < 2:
            return alone
        (a, a_scores), (b, b_scores) = (self.lists[t] for t in held)
        _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        return max(alone, int((a_scores[in_a] + b_scores[in_b]).max(initial=0)))

    def search(self, pairs: list[tuple[int, ...]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that can be among the best k with a score of ``least`` or more."""
        pairs = sorted((p for p in pairs if self.bounds[p]), key=self.bounds.__getitem__, reverse=True)
        left = sum(self.bounds[p] for p in pairs)
        sums, open_places = np.zeros(self.size, np.int64), None
        for pair in pairs:
            if open_places is None and left < least:
                open_places = np.flatnonzero(sums)
            if open_places is not None:
                open_places = open_places[sums[open_places] + left >= least]
            for term in pair:
                if term not in self.lists:
                    continue
                places, scores = self.lists[term]
                if open_places is None:
                    sums[places] += scores
                else:
                    at = np.minimum(np.searchsorted(places, open_places), len(places) - 1)
                    sums[open_places] += np.where(places[at] == open_places, scores[at], 0)
            left -= self.bounds[pair]
            if open_places is None and self.size >= k:
                least = max(least, int(np.partition(sums, self.size - k)[self.size - k]))
        found = np.flatnonzero(sums) if open_places is None else open_places
        found = found[sums[found] >= max(least, 1)]
        return found, sums[found]


def _block_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Every document's number of terms, and those of the vocabulary with their occurrences."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                all_terms = terms(text)
                held = Counter(map(vocabulary.get, all_terms))
                held.pop(None, None)
                lengths.append(len(all_terms))
                found.append(list(held))
                counts.append(list(held.values()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "terms": found, "counts": counts})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    return rows.mapInPandas(count, "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0")


def _rank_block(docs: DataFrame, item_terms: list[list[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    """The best k documents for each item by its place in the block."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for item in item_terms for t in item))}
    held = materialize(_block_terms(docs, vocabulary, id_col, text_col), "document-terms")
    documents, total = held.agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the block
        holding[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    items = common_pairs([[vocabulary[t] for t in dict.fromkeys(item)] for item in item_terms], holding)
    pairs = {pair for item in items for pair in item}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for at in range(0, len(batch), SEGMENT):
                part = batch.iloc[at : at + SEGMENT]
                ids, sizes = part["doc_id"].to_numpy(np.int64), part["terms"].map(len).to_numpy(np.int64)
                if not sizes.sum():
                    continue
                places = np.repeat(np.arange(len(part)), sizes)
                found, counts = (np.concatenate(part[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
                scores = term_scores(weights[found], counts, part["length"].to_numpy(np.int64)[places], documents, total)
                segment = Segment(places, found, scores, len(part), pairs)
                for i, item in enumerate(items):
                    known, known_scores = best[i]
                    new, new_scores = segment.search(item, k, int(known_scores[-1]) if len(known) == k else 0)
                    known, known_scores = np.concatenate([known, ids[new]]), np.concatenate([known_scores, new_scores])
                    order = np.lexsort([known, -known_scores])[:k]
                    best[i] = known[order], known_scores[order]
        place = np.repeat(np.arange(len(items)), [len(found) for found, _ in best])
        yield pd.DataFrame({"place": place, "doc_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc_id"))
    found = held.where("doc_id is not null and size(terms) > 0").mapInPandas(search, "place int, doc_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """The k documents that score highest for each item.

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, which is above 0.
    """
    spark, kind = docs.sparkSession, items.schema[item_id_col].dataType.simpleString()
    asked = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in batched(asked.toLocalIterator(), item_block):
        item_terms = [terms(row["text"]) for row in block]
        if not any(item_terms):
            continue
        ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"place int, item_id {kind}")
        found = _rank_block(docs, item_terms, k, id_col, text_col).join(F.broadcast(ids), "place")  # a block of ids
        results.append(materialize(found.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    return functools.reduce(DataFrame.unionByName, results)
