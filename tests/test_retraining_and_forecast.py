"""Topic alignment, the forecast backtest, transitions and lexicon growth on rows worked out by hand or by plain loops."""

import math
import random
from datetime import date, datetime

import pytest

from warnlens.operators import alignment, emphasis
from warnlens.operators.forecast import backtest_downgrades
from warnlens.operators.lexicon_growth import lexicon_candidates
from warnlens.operators.transitions import yearly_transitions
from warnlens.plans import topics
from warnlens.sources.bundle import Bundle, load_bundle, read_saved_bundle
from warnlens.sources.tables import read_table


def bundle(labels):
    n = len(labels)
    return Bundle(1, "svd32", list(range(n)), labels, [["a"]] * n, [[1.0]] * n, [9] * n)


def test_topics_keep_the_ids_that_they_continue():
    shared = [(0, 1, 50), (0, 0, 50), (1, 1, 40), (2, 0, 7), (1, 3, 40)]
    rows = alignment.aligned_topics(bundle(["A", "B", "C"]), bundle(["w", "x", "y", "z"]), shared)
    assert rows == [(0, 0, True, "w", "A", 57, 50), (1, 1, True, "x", "B", 90, 40), (2, 3, False, "y", None, 0, 0),
                    (3, 4, False, "z", None, 40, 0)]


def test_a_bundle_aligned_with_itself_keeps_its_ids(spark, sf001, tmp_path):
    rows = topics.align_retrained_topics(spark, sf001, 2, 2).collect()
    assert all(r["stable_topic_id"] == r["topic_id"] for r in rows if r["comments"])
    out = str(tmp_path / "aligned")
    rows = topics.align_retrained_topics(spark, sf001, out=out).collect()
    saved, new = read_saved_bundle(spark, out), load_bundle(read_table(spark, sf001, "topic_bundle"), 2)
    stable = {r["topic_id"]: r["stable_topic_id"] for r in rows}
    assert len(set(stable.values())) == len(stable) == len(new.topic_ids)
    assert dict(zip(saved.topic_ids, saved.centroids)) == {stable[t]: c for t, c in zip(new.topic_ids, new.centroids)}


BACKTEST_ROWS = "comment_date date, logged_at timestamp, topic_id int, sentiment string, migration string"


def plain_backtest(rows):
    out = {}
    for month in sorted({r[0].replace(day=1) for r in rows}):
        known = [r for r in rows if r[1] < datetime(month.year, month.month, 1)]
        if not known:
            continue
        pairs, base = [], sum(r[4] == "Downgrade" for r in known) / len(known)
        for r in (r for r in rows if r[0].replace(day=1) == month):
            same = ([k for k in known if k[2:4] == r[2:4]] or [k for k in known if k[2] == r[2]] or known)
            pairs.append((sum(k[4] == "Downgrade" for k in same) / len(same), r[4] == "Downgrade"))
        n = len(pairs)
        out[month] = (n, sum(p for p, _ in pairs) / n, sum(o for _, o in pairs) / n, sum((p - o) ** 2 for p, o in pairs) / n,
                      sum((base - o) ** 2 for _, o in pairs) / n)
    return out


def test_backtest_equals_a_loop_over_months(spark):
    pick, rows = random.Random(2), []
    for _ in range(300):
        day = date(2024, pick.randint(1, 12), pick.randint(1, 28))
        late = pick.choice([0, 0, 0, 45, 200])  # logged days after it was written
        logged = datetime.fromordinal(day.toordinal() + late)
        rows.append((day, logged, pick.randint(0, 5), pick.choice(["negative", "neutral", "positive"]),
                     pick.choice(["Downgrade", "Upgrade", "No Change"])))
    rows += [(date(2026, 1, 5), datetime(2026, 1, 1), 99, "neutral", "Downgrade")]
    df = spark.createDataFrame(rows, BACKTEST_ROWS)
    got = {r["month"]: tuple(r)[1:] for r in backtest_downgrades(df).collect()}
    want = plain_backtest(rows)
    assert got.keys() == want.keys() and date(2024, 1, 1) not in got
    for month in want:
        assert got[month] == pytest.approx(want[month], abs=5.1e-5), month


def test_backtest_reads_its_rows_once(spark):
    df = spark.createDataFrame([(date(2024, 1, 5), datetime(2024, 1, 5), 1, "neutral", "Downgrade")], BACKTEST_ROWS)
    assert backtest_downgrades(df)._jdf.queryExecution().executedPlan().toString().count("ExistingRDD") == 1


def test_backtest_of_incomplete_and_repeated_rows(spark):
    jan, feb, mar = datetime(2024, 1, 9), datetime(2024, 2, 9), datetime(2024, 3, 9)
    known = [(jan, jan, 1, "neutral", "Downgrade"), (jan, jan, 1, "neutral", "Downgrade"), (jan, None, 2, "neutral", "Upgrade"),
             (None, jan, 1, "negative", "Upgrade"), (jan, jan, None, "neutral", None)]
    asked = [(feb, mar, 1, "neutral", "Downgrade"), (feb, mar, 1, "positive", None), (feb, mar, 3, "neutral", "Upgrade"),
             (feb, mar, None, "neutral", "Downgrade"), (feb, mar, 1, None, "Downgrade")]
    df = spark.createDataFrame([(w and w.date(), *rest) for w, *rest in known + asked], BACKTEST_ROWS)
    # Rows without a topic or sentiment are known but get no forecast; rows without a logging time are known from the start.
    forecasts, outcomes = [1, 2 / 3, 2 / 5], [1, 0, 0]
    got = {r["month"]: tuple(r)[1:] for r in backtest_downgrades(df).collect()}
    assert got[date(2024, 2, 1)] == pytest.approx((
        3, sum(forecasts) / 3, 1 / 3, sum((p - o) ** 2 for p, o in zip(forecasts, outcomes)) / 3,
        sum((2 / 5 - o) ** 2 for o in outcomes) / 3), abs=5.1e-5)
    assert got[date(2024, 1, 1)] == (3, 0.0, 0.6667, 0.6667, 0.6667)
    assert backtest_downgrades(df.limit(0)).count() == 0


def test_transitions(spark):
    rows = [("a", date(2023, 5, 1), 3), ("a", date(2023, 12, 31), 4), ("a", date(2025, 1, 1), 9), ("b", date(2023, 2, 1), 4),
            ("b", date(2024, 6, 1), 6), ("c", date(2024, 3, 1), 5), ("c", None, 1), ("d", date(2023, 1, 1), None)]
    df = spark.createDataFrame([(i, p, d, datetime(2026, 1, 1), g) for i, (p, d, g) in enumerate(rows)],
                               "comment_id long, pd_id string, comment_date date, logged_at timestamp, pd_grade_after int")
    assert sorted(tuple(r) for r in yearly_transitions(df).collect()) == [
        (2024, 4, 4, 1, 0.5), (2024, 4, 6, 1, 0.5), (2025, 4, 9, 1, 1.0), (2025, 5, 5, 1, 1.0), (2025, 6, 6, 1, 1.0)]


def test_lexicon_candidates_by_hand(spark):
    tokens = spark.createDataFrame([(1, ["fraud", "fraud", "cash"]), (2, ["fraud"]), (3, ["cash"]), (4, []), (5, ["fraud"])],
                                   "comment_id long, tokens array<string>")
    outcomes = spark.createDataFrame([(1, True), (2, True), (3, False), (4, False)], "comment_id long, downgrade boolean")
    lexicon = spark.createDataFrame([("cash",)], "token string")
    odds = math.log((2.5 / 0.5) / (0.5 / 2.5))
    assert [tuple(r) for r in lexicon_candidates(tokens, outcomes, lexicon).collect()] == [("fraud", 2, 2, round(odds, 4))]


# Valence 2 for good, -1.5 for weak; each sum is worked out by the published rules.
EMPHASIS = [
    ("Results are good", 2), ("Results are GOOD", 2.733), ("RESULTS ARE GOOD", 2), ("very good", 2.293), ("VERY good", 3.026),
    ("really, the good", 2 + 0.293 * 0.95), ("so a b good", 2 + 0.293 * 0.9), ("slightly weak", -1.5 + 0.293),
    ("extremely weak!", -1.793 - 0.292), ("good!!!!!!", 2 + 4 * 0.292), ("good??", 2.36), ("good????", 2.96), ("good?", 2),
    ("not good", 2 * -0.74), ("least good", 2 * -0.74), ("at least good", 2), ("very least good", 2 + 0.293 * 0.95),
    ("without doubt good", 2), ("without any good", 2 * -0.74), ("never so good", 2.293 * 1.25), ("never this good", 2.5),
    ("never good", 2 * -0.74), ("weak but good", -0.75 + 3), ("", 0), (None, 0), ("nothing known!", 0), ("good weak", 0.5),
]


def test_emphasis_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EMPHASIS)], "comment_id long, warning_signal_comment string")
    lexicon = spark.createDataFrame([("good", 2.0), ("weak", -1.5)], "token string, valence double")
    got = {r["comment_id"]: r for r in emphasis.emphasis_scores(df, lexicon, "comment_id").collect()}
    for i, (text, total) in enumerate(EMPHASIS):
        score = total / math.sqrt(total * total + 15)
        assert got[i]["sentiment_score"] == pytest.approx(score, abs=5.1e-5), text
        assert got[i]["sentiment"] == ("negative" if score <= -0.15 else "positive" if score >= 0.15 else "neutral")
