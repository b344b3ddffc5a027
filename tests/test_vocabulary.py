"""Counts of terms within and over comments, and how often Spark makes the terms for them."""

import datetime as dt

from warnlens.operators import vocabulary as voc
from warnlens.sources.comments import validated_comments
from warnlens.sources.tables import SIGNAL_COMMENTS

TERMS = [(1, ["b", "a", "b", "b"]), (2, []), (3, ["a"]), (4, None)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_within_and_over_comments(spark):
    terms = spark.createDataFrame(TERMS, "comment_id long, terms array<string>")
    assert sorted(map(tuple, voc.term_frequencies(terms).collect())) == [(1, "a", 1), (1, "b", 3), (3, "a", 1)]
    assert sorted(map(tuple, voc.occurrence_counts(terms, "token").collect())) == [("a", 2, 2), ("b", 3, 1)]
    assert sorted(map(tuple, voc.document_frequencies(terms).collect())) == [("a", 2), ("b", 1)]


def test_tokens_are_made_once_for_counting(spark):
    texts = spark.createDataFrame([(1, "debt debt rises")], "comment_id long, warning_signal_comment string")
    tokens = voc.keyword_tokens(texts, ["the"]).withColumnRenamed("tokens", "terms")
    assert plan(voc.term_frequencies(tokens)).count("UDF(") == 1


def test_terms_of_validated_comments_stay_where_the_comments_are(spark):
    row = (1, "p", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1), "retail", "debt debt rises", 3, 4, None)
    comments = validated_comments(spark.createDataFrame([row], SIGNAL_COMMENTS))
    vocabulary = spark.createDataFrame([("debt", 1), ("rises", 1)], "term string, df long").hint("broadcast")
    weights = voc.tfidf_weights(voc.term_frequencies(voc.embedding_terms(comments, [])), vocabulary, 1)
    assert plan(weights).count("Exchange hashpartitioning") == 1
    assert [r.term for r in weights.orderBy("term").collect()] == ["debt", "rises"]
