"""A training corpus from raw documents: quality, near duplicates, benchmark passages, personal data, tokens.

Each stage is a function (spark, docs, data_dir) -> DataFrame that gets what the
one before has kept, written as Parquet.  All but the last return the columns
they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm import bpe, decontamination, quality, similarity_join, surrogates
from warnlens.llm.common import stage, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.good_documents(docs, quality.fit_quality(docs, table(spark, data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.clean_documents(docs, table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    hidden = surrogates.with_surrogates(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_passages", keep_unleaked),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
