"""Frozen scoring: the keyword encoder, direct and fallback topics, the review queue, and batch against stream."""

import math

import pytest

from warnlens.operators.assignment import Centroids
from warnlens.operators.keyword_encoder import KeywordEncoder
from warnlens.operators.scoring import direct_topics, review_queue
from warnlens.sources.bundle import Bundle

BUNDLE = Bundle(bundle_id=7, embedding_backend="enc32", topic_ids=[0, 1], labels=["cash", "court"],
                keywords=[["liquidity strain", "cash", "late", ""], ["lawsuit", "late", "", ""]],
                centroids=[[2.0, 0.0], [0.0, 3.0]], train_sizes=[5, 4])


def test_encoder_places_text_by_its_keywords(spark):
    # Comments made up for the test.
    rows = [(1, "Cash is short, CASH is gone"), (2, "A lawsuit about cash"), (3, "liquidity under strain"),
            (4, "nothing known"), (5, None), (6, "late")]
    got = {r.event_id: list(r.embedding) for r in KeywordEncoder.from_bundle(spark, BUNDLE).encode(
        spark.createDataFrame(rows, "event_id long, warning_signal_comment string")).collect()}
    half = math.sqrt(0.5)
    want = {1: [1, 0], 2: [half, half], 3: [1, 0], 4: [0, 0], 5: [0, 0], 6: [half, half]}
    assert got.keys() == want.keys()
    for key, vector in want.items():
        assert got[key] == pytest.approx(vector), key


def test_direct_limit_is_half_the_angle_between_centroids(spark):
    centroids = Centroids.from_bundle(BUNDLE)
    assert centroids.direct_limits() == pytest.approx([math.cos(math.pi / 4)] * 2)
    angles = {1: 10, 2: 80, 3: 44, 4: -50, 5: 180}
    rows = [(k, [math.cos(math.radians(a)), math.sin(math.radians(a))]) for k, a in angles.items()]
    rows.append((6, [0.0, 0.0]))
    got = direct_topics(spark.createDataFrame(rows, "event_id long, embedding array<double>"), centroids)
    assert {r.event_id: r.topic_id for r in got.collect()} == {1: 0, 2: 1, 3: 0, 4: -1, 5: -1, 6: -1}


def test_one_topic_and_equal_centroids_have_defined_limits():
    assert Centroids([3], [[1.0, 0.0]]).direct_limits() == [0.0]
    assert Centroids([1, 2], [[1.0, 0.0], [2.0, 0.0]]).direct_limits() == [1.0, 1.0]


def test_review_queue_skips_blank_comments(spark):
    rows = [(1, "text", 0.1), (2, " \t", 0.0), (3, None, 0.0), (4, "text", 0.15), (5, "text", None)]
    scored = spark.createDataFrame(rows, "event_id long, warning_signal_comment string, topic_similarity double")
    assert {r.event_id for r in review_queue(scored).collect()} == {1, 5}
