"""Outlier handling and renumbering checked against brute force on built vectors."""

import numpy as np

from warnlens.operators import assignment as asg

VECTORS = [
    (1, 0, [1.0, 0.0, 0.0]), (2, 0, [0.9, 0.1, 0.0]), (3, 1, [0.0, 1.0, 0.0]), (4, 1, [0.1, 0.9, 0.1]),
    (5, 1, [0.0, 0.8, 0.3]), (6, -1, [0.95, 0.05, 0.0]), (7, -1, [0.0, 0.7, 0.2]), (8, -1, [-1.0, -1.0, 0.0]),
    (9, 2, [0.0, 0.0, 1.0]),
]


def frame(spark):
    return spark.createDataFrame(VECTORS, "comment_id bigint, topic_id int, embedding array<double>")


def test_reassign_outliers_matches_brute_force(spark):
    moved = {r.comment_id: (r.topic_id, r.reassigned)
             for r in asg.reassign_outliers(frame(spark)).collect()}
    members = [(t, np.array(v)) for _, t, v in VECTORS if t != -1]
    cents = {t: np.mean([v for tt, v in members if tt == t], axis=0) for t in {t for t, _ in members}}
    for cid, t, v in VECTORS:
        if t != -1:
            assert moved[cid] == (t, False)
            continue
        v = np.array(v)
        sims = {k: float(v @ c / (np.linalg.norm(v) * np.linalg.norm(c))) for k, c in cents.items()}
        best = max(sorted(sims), key=lambda k: sims[k])
        assert moved[cid] == ((best, True) if sims[best] > 0 else (-1, False))


def test_renumber_by_size_and_counts(spark):
    df = frame(spark)
    ren = {r.topic_id: (r.size, r.new_topic_id) for r in asg.renumber_by_size(df).collect()}
    assert ren == {1: (3, 0), 0: (2, 1), 2: (1, 2), -1: (3, -1)}
    counts = asg.outlier_counts(df).first()
    assert (counts.outliers, counts.rows, counts.topics) == (3, 9, 3)
    ids = asg.topic_ids_in_use(df).collect()
    assert [r.topic_id for r in ids] == [-1, 0, 1, 2] and {r.real_topics for r in ids} == {3}
