"""Similarity join of texts on the Jaccard similarity of their word shingles.

Texts with the same set of shingles form a class; classes are joined by chosen
paths. A path is a series of sampled tokens that all sets on it share: each run
splits the sets by the smallest token under a random order, splits buckets that
are still large by a further one, and so on. Small buckets are compared in full.
Similar sets share a path with high probability, and runs are repeated until the
target recall is reached. Long paths are shared less often, so the sets of buckets
that two tokens leave large get further runs. Before that, the sets of each large
bucket are compared with one of them: what is similar to it forms a cluster, and
buckets within one cluster need no splitting.

Comparing first uses short signatures and only says which sets belong together.
Every such cluster is then compared exactly, text by text, each pair once. Work
on a large bucket or cluster is divided into pairs of blocks, so no task holds
more than two blocks, and tasks return a row per text, never the pairs.

Edge cases: words are what white space parts, in lower case; a text of fewer
words than a shingle is one shingle; null and empty texts are similar to
nothing; repeated rows and null ids count as documents of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventaflow.llm.components import connected_components
from ventaflow.llm.kept_rows import keep_rows
from ventaflow.operators.lookup import sized_broadcast
from ventaflow.session import materialize

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
SIGNATURE = 64
#: Sets whose signatures are compared by one task, and the tokens of a path at most.
BUCKET, DEPTH = 256, 6
#: Texts and shingles of a block in the exact comparison.
BLOCK_TEXTS, BLOCK_SHINGLES = 250, 2_000_000
#: Tokens that the exact comparison works on at a time.
TOKENS_AT_ONCE = 250_000

_random = np.random.default_rng(7)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
WORD_FACTORS = _random.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TOKEN_ORDERS = _random.integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
STEP = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


POWERS, INVERSES = _powers(BASE, STEP), _powers(pow(BASE, -1, 2**64), STEP)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over the bytes of the text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    at = np.arange(len(data)) % STEP if len(data) > STEP else slice(len(data))
    np.cumsum(BYTE_CODES[data] * POWERS[at], out=sums[1:])
    if len(data) <= STEP:
        return _mixed((sums[ends] - sums[starts]) * INVERSES[starts])
    # Powers start again at every step; a word that crosses one is hashed on its own.
    hashes = (sums[ends] - sums[starts]) * INVERSES[starts % STEP]
    for i in np.flatnonzero(starts // STEP != (ends - 1) // STEP):
        codes = BYTE_CODES[data[starts[i] : ends[i]]]
        hashes[i] = (codes * np.resize(POWERS, len(codes))).sum(dtype=np.uint64)
    return _mixed(hashes)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - words + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        total += hashes[i : i + n] * WORD_FACTORS[i]
    return np.unique(_mixed(total))


def signature(tokens: np.ndarray) -> np.ndarray:
    """The smallest token under each random order, shortened to 32 bits."""
    least = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for i in range(0, len(tokens), 2048):
        np.minimum(least, np.multiply.outer(TOKEN_ORDERS, tokens[i : i + 2048]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows with equal keys together, from batches sorted by key."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1] :] if len(batch) else None
    if rest is not None and len(rest):
        yield rest


def _leaders(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links is connected to."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label, len(linked)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _block_pairs(rows: DataFrame, blocks: Column) -> DataFrame:
    """Adds i and j: each row joins every pair of blocks that its own block is in, and ``block``."""
    rows = rows.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other")


def text_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document: its id, a hash of its text, and count, digest and signature of its shingles (null without any)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "size": [len(s) for s in found],
                "digest": [hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None for s in found],
                "signature": [signature(s) if len(s) else None for s in found],
            })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInPandas(sets, f"doc_id {kind}, text_hash long, size int, digest binary, signature array<int>")


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the limit has shared a path of ``depth`` tokens with the given probability.

    Runs draw their tokens from the same signature, so a pair that agrees in few of them misses many runs at once.
    """
    agree = np.arange(SIGNATURE + 1)
    chance = np.array([math.comb(SIGNATURE, n) * similarity**n * (1 - similarity) ** (SIGNATURE - n) for n in agree])
    shared = np.array([math.comb(n, depth) / math.comb(SIGNATURE, depth) for n in agree])
    return next(runs for runs in itertools.count(1) if chance @ (1 - shared) ** runs <= 1 - recall)


def _path(run: int, order: list[int], tokens: int) -> Column:
    """The path of a set after so many of a run's tokens."""
    return F.xxhash64(F.lit(run), *[F.col("signature")[i] for i in order[:tokens]])


def _orders(runs: range, depth: int) -> dict[int, list[int]]:
    """The places in a signature whose tokens make up each run's path."""
    return {run: random.Random(run).sample(range(SIGNATURE), depth) for run in runs}


def leader_links(classes: DataFrame, runs: range, least: float, limit: int, depth: int) -> DataFrame:
    """Links (a, b) from the sets of large buckets to one set of their bucket, where the signatures agree in a share of ``least``.

    Sets are compared with one other each, so a large group of near copies becomes one cluster at a linear price.
    """
    steps = [F.struct(F.lit(r).alias("run"), _path(r, order, 1).alias("path")) for r, order in _orders(runs, depth).items()]
    steps = classes.select("node", "signature", F.explode(F.array(*steps)).alias("step")).select("node", "signature", "step.*")
    sizes = steps.groupBy("run", "path").agg(F.count("*").alias("count"), F.min(F.struct(F.xxhash64("run", "node"), "node")).alias("first"))
    leaders = sizes.where(F.col("count") > limit).select("run", "path", F.col("first.node").alias("leader"))
    leaders = materialize(leaders.join(classes.select(F.col("node").alias("leader"), F.col("signature").alias("led")), "leader"), "leaders")
    agree = F.aggregate(F.zip_with("signature", "led", lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, same: total + same)
    near = steps.join(sized_broadcast(leaders), ["run", "path"]).where((F.col("node") != F.col("leader")) & (agree >= least * SIGNATURE))
    return near.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()


def _meetings(members: DataFrame, limit: int) -> DataFrame:
    """Adds i and j, the blocks of its bucket that a set meets.

    Where few are outside the main cluster, they join every block of it; else all pairs of blocks meet.
    """
    members = members.withColumn("blocks", F.ceil(F.col("count") / limit).cast("int"))
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    few = F.transform(F.when(F.col("cluster") == F.col("main"), F.array(own)).otherwise(every), lambda b: F.struct(b.alias("i"), b.alias("j")))
    pairs = F.transform(every, lambda b: F.struct(F.least(own, b).alias("i"), F.greatest(own, b).alias("j")))
    return members.select("run", "path", "node", "count", F.inline(F.when(F.col("outside") <= limit, few).otherwise(pairs)))


def _split(classes: DataFrame, runs: range, limit: int, depth: int) -> tuple[list[DataFrame], DataFrame | None]:
    """The buckets at the ends of the paths of ``runs``, and the sets on paths of more than two tokens.

    Sets of one cluster needn't meet, as clusters are compared in full later on. So a bucket is split no further
    once few of its sets are outside its main cluster: those are compared with all of it. The sets that are split
    further are found once per token and written, as counting, meeting and the list of deep sets all read them.
    """
    orders, ends, large, deep = _orders(runs, depth), [], None, None
    for tokens in range(1, depth + 1):
        paths = {"path": tokens} if large is None else {"path": tokens, "parent": tokens - 1}
        steps = [F.struct(F.lit(r).alias("run"), *[_path(r, order, n).alias(p) for p, n in paths.items()]) for r, order in orders.items()]
        steps = classes.select("node", "cluster", F.explode(F.array(*steps)).alias("step")).select("node", "cluster", "step.*")
        if large is not None:
            steps = steps.join(large.select("run", F.col("path").alias("parent")), ["run", "parent"], "left_semi")
            steps = materialize(steps.drop("parent"), "split-sets")
        if tokens == 3:
            deep = steps.select("node").distinct()
        counts = steps.groupBy("run", "path", "cluster").count().groupBy("run", "path").agg(
            F.sum("count").alias("count"), F.max(F.struct("count", "cluster")).alias("main")
        )
        outside = F.col("count") - F.col("main.count")
        counts = counts.select("run", "path", "count", F.col("main.cluster").alias("main"), outside.alias("outside"))
        counts = materialize(counts.where("outside > 0"), "buckets")
        done = counts if tokens == depth else counts.where(F.col("outside") <= limit)
        ends.append(_meetings(steps.join(done, ["run", "path"]), limit))
        large = counts.where(F.col("outside") > limit)
        if large.isEmpty():
            break
    return ends, deep


def buckets(classes: DataFrame, similarity: float, recall: float, limit: int = BUCKET, depth: int = DEPTH) -> DataFrame:
    """The buckets at the ends of all paths: ``run``, ``path``, ``node``, the bucket's ``count``, and its blocks ``i`` and ``j``.

    ``classes`` has ``cluster``, as far as clusters are known; buckets within one are left out. A pair
    is missed if it never shares two tokens, or if it does in a large bucket and then never shares a
    whole path; each may take half of what recall leaves.
    """
    each = (1 + recall) / 2
    runs = runs_needed(similarity, each, 2)
    ends, deep = _split(classes, range(runs), limit, depth)
    if deep is not None:
        deep = materialize(classes.join(deep, "node", "left_semi"), "deep-sets")
        ends += _split(deep, range(runs, runs_needed(similarity, each, depth)), limit, depth)[0]
    return functools.reduce(DataFrame.unionByName, ends)


def likely_links(classes: DataFrame, similarity: float, recall: float, least: float, limit: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all sets of a bucket whose signatures agree in a share of ``least``."""
    keys = ["run", "path", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for group in _groups(batches, keys):
            if len(group) > 1:
                signs, nodes = np.stack(group["signature"].to_numpy()), group["node"].to_numpy()
                alike = np.zeros((len(signs), len(signs)), np.int32)
                for column in signs.T:
                    alike += column[:, None] == column
                leader = _leaders(alike >= least * SIGNATURE)
                a.extend(nodes[leader != np.arange(len(nodes))].tolist())
                b.extend(nodes[leader[leader != np.arange(len(nodes))]].tolist())
        yield pd.DataFrame({"a": np.array(a, "int64"), "b": np.array(b, "int64")})

    led = materialize(leader_links(classes, range(runs_needed(similarity, (1 + recall) / 2, 2)), least, limit, DEPTH), "leader-links")
    known = connected_components(led).select("node", F.col("label").alias("cluster"))
    sets = classes.select("node", "signature").join(known, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    sets = materialize(sets, "clustered-sets")
    ends = buckets(sets, similarity, recall, limit).drop("count")
    members = ends.join(classes.select("node", "signature"), "node").repartition(*keys).sortWithinPartitions(*keys)
    return members.mapInPandas(compare, "a long, b long").unionByName(led)


def shared_tokens(sets: list[np.ndarray], at_once: int = TOKENS_AT_ONCE) -> np.ndarray:
    """How many tokens each pair of sets shares.

    ``sets`` are sorted hashes. They are compared range by range, each holding
    about ``at_once`` tokens, so that memory doesn't grow with the texts.
    """
    ranges = max(1, math.ceil(sum(map(len, sets)) / at_once))
    limits = np.array([2**64 * r // ranges for r in range(1, ranges)], np.uint64)
    cuts = [[0, *np.searchsorted(s, limits).tolist(), len(s)] for s in sets]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for r in range(ranges):
        parts = [s[cut[r] : cut[r + 1]] for s, cut in zip(sets, cuts, strict=True)]
        owner = np.repeat(np.arange(len(sets)), [len(p) for p in parts])
        _, token, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        column = np.cumsum(count > 1) - 1  # tokens of one set only are shared with nobody
        keep = count[token] > 1
        owner, token = owner[keep], column[token[keep]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
            a, b = np.searchsorted(token, [start, start + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[a:b], token[a:b] - start] = 1
            shared += has @ has.T
    return shared


def exact_links(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compares the texts of each cluster, every pair in one block pair.

    ``texts`` has cluster, i, j, block, node, copies and text. Columns: ``node``,
    ``leader`` (a node it is connected to) and ``links``, the similar documents.
    """
    keys = ["cluster", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, keys):
            group = group.drop_duplicates("node")
            sets, nodes, block = [shingles(t, words) for t in group["text"]], group["node"].to_numpy(), group["block"].to_numpy()
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = shared_tokens(sets)
            linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
            np.fill_diagonal(linked, False)
            if group["i"].iloc[0] != group["j"].iloc[0]:
                linked &= block[:, None] != block
            yield pd.DataFrame({"node": nodes, "leader": nodes[_leaders(linked)], "links": linked @ group["copies"].to_numpy()})

    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "node long, leader long, links long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
) -> DataFrame:
    """One row per document with its class of similar documents.

    Columns: ``doc_id``; ``class_id``, the smallest id that a chain of similar
    documents leads to; ``links``, how many other documents are similar to this
    one; ``same_id``, the smallest id with the same shingles; ``row``, a number of
    the row, and ``class_row``, that of the row that stands for the class.
    """
    rows = text_sets(docs, id_col, text_col, words).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows, "text-sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("row"), F.col("text_hash"))).alias("first")
    classes = rows.where("size > 0").groupBy("digest").agg(
        first, F.count("*").alias("copies"), F.any_value("size").alias("size"), F.any_value("signature").alias("signature")
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "text-classes")

    # A signature of 64 tokens strays from the similarity by 0.05; four times that is spare.
    spare = 4 * math.sqrt(similarity * (1 - similarity) / SIGNATURE)
    clusters = connected_components(likely_links(classes, similarity, recall, similarity - spare))
    members = clusters.select("node", F.col("label").alias("cluster")).join(classes.drop("signature", "digest"), "node")
    sums = members.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"))
    members = members.join(sums, "cluster").select(
        "cluster", "node", "copies", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"),
        F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"),
    )
    members = sized_broadcast(materialize(members, "clusters"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts = texts.join(members, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")))
    texts = _block_pairs(texts.select("cluster", "node", "copies", "blocks", "text"), F.col("blocks"))

    links = materialize(exact_links(texts, words, similarity), "exact-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    links = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = classes.select("digest", "node", "copies", "first").join(groups, "node", "left").join(links, "node", "left")
    labelled = materialize(labelled.withColumn("label", F.coalesce("label", "node")), "similar-classes")
    best = labelled.groupBy("label").agg(F.min("first").alias("best"))
    named = labelled.join(best, "label").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "first", "best"
    )
    named = materialize(named, "named-classes")
    return rows.drop("signature").join(named, "digest", "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("same_id"),
        "row",
        F.coalesce("best.row", "row").alias("class_row"),
        "text_hash",
    )


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of similar documents, with all its columns."""
    found = similar_documents(docs, id_col, text_col)
    return keep_rows(docs, found.withColumn("kept", F.col("row") == F.col("class_row")), id_col, text_col)
