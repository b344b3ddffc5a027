"""Inputs shared by the jobs: validated comments, merged lexicon, frozen topic assignment, analysis rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warnlens.operators.assignment import Centroids, assign_nearest
from warnlens.operators.migration import with_migration
from warnlens.operators.sentiment import lexicon_scores, merge_lexicon
from warnlens.sources.bundle import Bundle, load_bundle
from warnlens.sources.comments import validated_comments
from warnlens.sources.tables import read_table
from warnlens.sources.vectors import usable_vectors

DEFAULT_BUNDLE = 2


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated current comments of the log."""
    return validated_comments(read_table(spark, data_dir, "signal_comments"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))


def bundle(spark: SparkSession, data_dir: str, bundle_id: int | None = DEFAULT_BUNDLE) -> Bundle:
    return load_bundle(read_table(spark, data_dir, "topic_bundle"), bundle_id)


def topic_vectors(spark: SparkSession, data_dir: str, chosen: Bundle, validated: DataFrame | None = None) -> DataFrame:
    """(comment_id, embedding) of validated comments with a usable vector of the bundle's backend."""
    validated = validated if validated is not None else comments(spark, data_dir)
    return usable_vectors(validated, read_table(spark, data_dir, "comment_vectors"), chosen.embedding_backend)


def comment_topics(spark: SparkSession, data_dir: str, bundle_id: int = DEFAULT_BUNDLE,
                   validated: DataFrame | None = None, keep_vectors: bool = False) -> DataFrame:
    """Nearest frozen centroid of every validated comment with a usable vector."""
    chosen = bundle(spark, data_dir, bundle_id)
    vecs = topic_vectors(spark, data_dir, chosen, validated)
    assigned = assign_nearest(vecs, Centroids.from_bundle(chosen))
    if keep_vectors:
        assigned = assigned.join(vecs, "comment_id")
    return assigned


def sentiment(spark: SparkSession, data_dir: str, validated: DataFrame | None = None) -> DataFrame:
    validated = validated if validated is not None else comments(spark, data_dir)
    return lexicon_scores(validated, lexicon(spark, data_dir), "comment_id")


def analysis_rows(spark: SparkSession, data_dir: str, bundle_id: int = DEFAULT_BUNDLE,
                  with_sentiment: bool = True) -> DataFrame:
    """Frozen topic rows joined with their validated comment, grade migration and lexicon sentiment."""
    validated = comments(spark, data_dir)
    topics = comment_topics(spark, data_dir, bundle_id, validated)
    rows = with_migration(topics.join(validated, "comment_id"))
    if with_sentiment:
        rows = rows.join(sentiment(spark, data_dir, validated), "comment_id", "left")
    return rows


def comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated comments with grade migration."""
    return with_migration(comments(spark, data_dir))

