"""Comments scored and assigned by the batch, in the task that reads them."""

import math

from warnlens.operators.assignment import Centroids, assign_nearest, topic_centroids
from warnlens.operators.sentiment import lexicon_scores


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lexicon_scores_need_no_shuffle(spark):
    # Comments made up for the test.
    rows = {"not bad": -0.74 * -2, "BAD\x0bnews": -2, "bad but good": -2 * 0.5 + 1.5, "but good": 1.5, "good, isn't it bad": 1 + 0.74 * 2,
            "no a b c bad": -2, "--- 'Σας'!\x1fgood ": 4, "": 0, None: 0}
    comments = spark.createDataFrame(list(enumerate(rows)), "event_id long, warning_signal_comment string").coalesce(1)
    lexicon = spark.createDataFrame([("bad", -2.0), ("good", 1.0), ("σας", 3.0)], "token string, valence double")
    scores = lexicon_scores(comments, lexicon, "event_id")
    assert "Exchange" not in plan(scores) and "Generate" not in plan(scores)
    got = {r.event_id: r.sentiment_score for r in scores.collect()}
    assert got == {i: round(s / math.sqrt(s * s + 15), 4) for i, s in enumerate(rows.values())}


def test_nearest_centroid_of_a_batch(spark):
    nan = float("nan")
    vectors = spark.createDataFrame([(1, [2.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [0.0, 0.0]), (5, [1.0]), (6, [0.0, 1.0]), (7, [nan, 1.0])],
                                    "comment_id long, embedding array<double>")
    centroids = Centroids([3, 4, 5, 6], [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 3.0]], list("abcd"))
    assigned = assign_nearest(vectors, centroids)
    assert "MapInArrow" in plan(assigned)
    got = {r.comment_id: (r.topic_id, r.topic_label, r.topic_similarity) for r in assigned.collect()}
    assert math.isnan(got.pop(7)[2])
    assert got == {1: (4, "b", 1.0), 2: (3, "a", None), 3: (3, "a", None), 4: (4, "b", 0.0), 5: (3, "a", None), 6: (6, "d", 1.0)}


def test_topic_centroids_make_no_row_per_value(spark):
    rows = [(0, [1.0, 2.0]), (0, [3.0, None]), (0, None), (1, [5.0, 6.0]), (2, None)]
    assigned = spark.createDataFrame(rows, "topic_id int, embedding array<double>")
    means = topic_centroids(assigned)
    assert "Generate" not in plan(means)
    assert {r.topic_id: (r.size, r.centroid) for r in means.collect()} == {0: (3, [2.0, 2.0]), 1: (1, [5.0, 6.0])}
