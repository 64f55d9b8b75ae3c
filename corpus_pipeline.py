"""From raw documents to token ids, in five stages.

Each stage works on all documents that the one before it kept. What it returns is
written as Parquet and read again as the next one's input, so a lost executor
never repeats more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ventaflow.llm import byte_bpe, exact_dedup, jaccard_join, language_mix, mixing
from ventaflow.llm.queries import RANK_FILE
from ventaflow.session import materialize
from ventaflow.sources.tables import read_table


#: Texts that Python workers get at a time; a text can be long, and each executor has several workers.
TEXTS_AT_ONCE = 1000


def limit_batches(spark: SparkSession) -> None:
    """Sets how many rows the session hands to Python workers at a time, also for what a stage returns."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in none of the labelled languages, and those without a letter."""
    limit_batches(spark)
    return language_mix.drop_undetermined(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those whose texts differ in white space at most."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those that share most of their wording."""
    limit_batches(spark)
    return jaccard_join.drop_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and cuts sources to their target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    limit_batches(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return byte_bpe.encode_documents(docs, file.read())


STAGES = [
    ("languages", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
