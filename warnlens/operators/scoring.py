"""Scoring new comments against a frozen bundle: topic, similarity, sentiment and grade migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnlens.operators.assignment import OUTLIER, Centroids
from warnlens.operators.migration import with_migration
from warnlens.operators.sentiment import lexicon_scores
from warnlens.functions.numeric import round_even
from warnlens.functions.text import is_blank
from warnlens.sources.incoming import require_columns, with_parsed_grades

#: A topic less similar than this to its comment needs a person's eye.
REVIEW_THRESHOLD = 0.15
SCORED_COLUMNS = ["event_id", "pd_id", "warning_signal_comment", "pd_grade_before", "pd_grade_after", "desk",
                  "topic_id", "topic_label", "topic_assignment", "topic_similarity", "sentiment", "sentiment_score",
                  "grade_change", "migration"]


def score_events(events: DataFrame, embeddings: DataFrame, centroids: Centroids, lexicon: DataFrame,
                 key: str = "event_id") -> DataFrame:
    """Scored rows, one per event: parsed grades, nearest topic, lexicon sentiment, migration.

    events hold one row per key with the text and the typed grades; embeddings
    hold (key, embedding) in the bundle's space.  Columns other than the
    scored ones pass through after them.
    """
    require_columns(events)
    parsed = with_parsed_grades(events).drop("before_rejected", "after_rejected")
    best = embeddings.select(key, centroids.nearest(F.col("embedding")).alias("_b"))
    topics = best.select(
        key, F.col("_b.topic_id").alias("topic_id"), centroids.label_at(F.col("_b.idx")).alias("topic_label"),
        F.when(centroids.is_direct(F.col("_b")), "direct").otherwise("nearest_centroid").alias("topic_assignment"),
        round_even(F.col("_b.similarity"), 4).alias("topic_similarity"))
    sentiment = lexicon_scores(parsed, lexicon, key)
    scored = with_migration(parsed.join(topics, key, "left").join(sentiment, key, "left"))
    passthrough = [c for c in scored.columns if c not in SCORED_COLUMNS]
    return scored.select(*SCORED_COLUMNS, *passthrough)


def direct_topics(embeddings: DataFrame, centroids: Centroids, key: str = "event_id") -> DataFrame:
    """(key, topic_id, topic_similarity): the topic that holds the vector within its direct limit, or -1.

    topic_similarity is that of the nearest centroid either way.
    """
    best = embeddings.select(key, centroids.nearest(F.col("embedding")).alias("_b"))
    return best.select(key, F.when(centroids.is_direct(F.col("_b")), F.col("_b.topic_id"))
                             .otherwise(F.lit(OUTLIER)).cast("int").alias("topic_id"),
                       round_even(F.col("_b.similarity"), 4).alias("topic_similarity"))


def review_queue(scored: DataFrame) -> DataFrame:
    """Scored rows whose topic a person should check: weak similarity, and a text that isn't blank."""
    weak = F.coalesce(F.col("topic_similarity"), F.lit(0.0)) < REVIEW_THRESHOLD
    return scored.filter(weak & ~is_blank(F.col("warning_signal_comment")))


def assignment_kinds(scored: DataFrame) -> DataFrame:
    """Report: direct and fallback assignment counts."""
    return scored.agg(F.count_if(F.col("topic_assignment") == "direct").alias("direct"),
                      F.count_if(F.col("topic_assignment") == "nearest_centroid").alias("fallback"))
