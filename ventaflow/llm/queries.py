"""The operators applied to the standard tables, with production settings.

Every function takes a session and the folder of the tables, reads the whole
table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.llm import (
    byte_bpe, exact_dedup, jaccard_join, language_mix, lexical_ranking, mixing, ring_sharding, secret_spans, top_k_search,
    toxic_terms, url_reputation, vector_codes,
)
from ventaflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold from 0 for each document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = language_mix.train_languages(docs.where(fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), language_mix.language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document."""
    docs = read_table(spark, folder, "documents")
    ratios = secret_spans.train_randomness(secret_spans.labelled_tokens(docs))
    found = secret_spans.find_secrets(docs, ratios)
    found_kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{name}") for k, (name, *_) in enumerate(secret_spans.RULES)
    ]
    digest = F.sha2(secret_spans.written(F.col("base")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_spans.written(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again, as digests."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = file.read()
    return byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks, with_ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their urls."""
    return url_reputation.judge_urls(read_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of similar documents and its number of links."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents")).select("doc_id", "class_id", "links", "same_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for every document's text."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards whose numbers of documents differ by one at most."""
    placed = ring_sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return top_k_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in sixteen bytes, with the error of its code."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(codebooks)))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return lexical_ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxic_terms.train_toxicity(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return toxic_terms.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
