"""Mined negatives against a plain search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from warnlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain_negatives(rows, every):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, v) in enumerate(rows):
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label)
                        for b, (i, other, w) in enumerate(rows) if b != a)
        for high, positive, _ in [s for s in scores if s[2]][:5]:
            fit = [s for s in scores if not s[2] and -80 * high <= -100 * s[0] <= -100 * high][:5]
            out += [(anchor, positive, k, i, -high, -score) for k, (score, i, _) in enumerate(fit, 1)]
    return sorted(out)


def vectors(seed, n, groups):
    """Vectors around a few centres, one of them held by a third of all rows, with exact copies among them."""
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((groups, 20))
    rows = []
    for i in range(n):
        group = 0 if i % 3 == 0 else int(pick.integers(groups))
        v = centres[group] + pick.choice([0, 0.05, 0.6]) * pick.standard_normal(20)
        rows.append((i, int(pick.integers(4)), (v / np.linalg.norm(v)).tolist()))
    return rows


def mined(spark, rows, every, parts=1):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_equal_a_search_over_all_pairs(spark, seed):
    rows = vectors(seed, 400, 12)
    assert mined(spark, rows, 10, 3) == plain_negatives(rows, 10) != []


def test_more_rows_than_a_batch_in_one_task(spark):
    rows = vectors(3, 2600, 40)
    assert mined(spark, rows, 200) == plain_negatives(rows, 200) != []


def test_odd_vectors(spark):
    rows = vectors(4, 60, 3)
    rows += [(100, None, rows[0][2]), (110, 1, None), (120, 1, [None] * 20), (130, 1, [math.nan] * 20),
             (140, 2, [math.inf] * 20), (150, 1, [0.0] * 20), (160, 9, rows[0][2]), (170, 1, rows[0][2][:7]), (180, 1, []),
             (10, rows[10][1], rows[10][2]), (190, 0, [-x for x in rows[0][2]])]
    assert mined(spark, rows, 10) == plain_negatives(rows, 10)


def test_anchors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rows = vectors(5, 200, 5)
    assert mined(spark, rows, 10) == plain_negatives(rows, 10)


def test_empty_table_and_clashing_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0
    rows = vectors(6, 40, 2)
    clash = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", row string, anchor int")
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(clash, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_negatives(rows, 10)
