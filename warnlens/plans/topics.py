"""Jobs on frozen topic bundles: loading, assignment, similarity audit, context, drift and topic aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.operators import assignment as asg
from warnlens.operators import migration as mig
from warnlens.operators.alignment import aligned_topics, renamed_bundle, shared_counts
from warnlens.operators.scoring import REVIEW_THRESHOLD
from warnlens.plans import inputs
from warnlens.session import work_dir
from warnlens.sources.bundle import load_bundle, save_bundle
from warnlens.sources.tables import read_table

DISPLAY_KEYWORDS = 8


def load_latest_bundle(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """One row per topic of the chosen bundle (newest by default) with display keywords and centroid length."""
    return load_bundle(read_table(spark, data_dir, "topic_bundle"), bundle_id).to_frame(spark)


def comment_topics(spark: SparkSession, data_dir: str, bundle_id: int = inputs.DEFAULT_BUNDLE) -> DataFrame:
    return inputs.comment_topics(spark, data_dir, bundle_id)


def centroid_similarities(spark: SparkSession, data_dir: str, bundle_id: int = inputs.DEFAULT_BUNDLE) -> DataFrame:
    chosen = inputs.bundle(spark, data_dir, bundle_id)
    vecs = inputs.topic_vectors(spark, data_dir, chosen)
    return asg.similarity_table(vecs, asg.Centroids.from_bundle(chosen))


def score_with_topic_context(spark: SparkSession, data_dir: str, bundle_id: int = inputs.DEFAULT_BUNDLE) -> DataFrame:
    """Frozen topic of each cached comment with display keywords, review flag and the topic's history."""
    chosen = inputs.bundle(spark, data_dir, bundle_id)
    validated = inputs.comments(spark, data_dir)
    topics = inputs.comment_topics(spark, data_dir, bundle_id, validated)
    rows = mig.with_migration(topics.join(validated, "comment_id")).join(
        inputs.sentiment(spark, data_dir, validated), "comment_id", "left")
    history = mig.topic_migration_summary(rows).select("topic_id", "n", "downgrade_rate", "upgrade_rate",
                                                       "avg_grade_change")
    keywords = chosen.keyword_frame(spark).select(
        "topic_id", F.slice(F.col("keywords"), 1, DISPLAY_KEYWORDS).alias("keywords"))
    return (topics.join(keywords, "topic_id", "left")
                  .join(history, "topic_id", "left")
                  .select("comment_id", "topic_id", "topic_label", "topic_similarity", "keywords",
                          (F.col("topic_similarity") < REVIEW_THRESHOLD).alias("needs_review"),
                          "n", "downgrade_rate", "upgrade_rate", "avg_grade_change"))


def assignment_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.assignment_review_counts(inputs.comment_topics(spark, data_dir), REVIEW_THRESHOLD)


def topic_centroids(spark: SparkSession, data_dir: str, bundle_id: int = inputs.DEFAULT_BUNDLE) -> DataFrame:
    assigned = inputs.comment_topics(spark, data_dir, bundle_id, keep_vectors=True)
    return asg.topic_centroids(assigned)


def bundle_agreement(spark: SparkSession, data_dir: str, first: int = 1, second: int = 2) -> DataFrame:
    validated = inputs.comments(spark, data_dir)
    a = inputs.comment_topics(spark, data_dir, first, validated)
    b = inputs.comment_topics(spark, data_dir, second, validated)
    return mig.bundle_agreement(a, b)


def align_retrained_topics(spark: SparkSession, data_dir: str, old: int = 1, new: int = 2, out: str | None = None) -> DataFrame:
    """Each topic of the new bundle with the id of the old topic that it continues; writes the renamed bundle under out."""
    validated = inputs.comments(spark, data_dir)
    bundles = [inputs.bundle(spark, data_dir, b) for b in (old, new)]
    shared = shared_counts(*(inputs.comment_topics(spark, data_dir, b, validated) for b in (old, new)))
    rows = aligned_topics(*bundles, shared)
    save_bundle(spark, renamed_bundle(bundles[1], {r[0]: r[1] for r in rows}), out or work_dir(spark, "aligned_bundle"))
    return spark.createDataFrame(rows, "topic_id int, stable_topic_id int, matched boolean, topic_label string, "
                                       "old_topic_label string, comments long, shared_comments long")


def topic_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.topic_share_by_month(inputs.analysis_rows(spark, data_dir, with_sentiment=False))


def approx_distinct_borrowers_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.approx_borrowers_by_topic(inputs.analysis_rows(spark, data_dir, with_sentiment=False))


def grade_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.grade_change_quantiles(inputs.analysis_rows(spark, data_dir, with_sentiment=False))


def industry_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.industry_topic_migration(inputs.analysis_rows(spark, data_dir, with_sentiment=False))
