"""Terms counted by the batch are those of the single comments."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from warnlens.operators import vocabulary as voc
from warnlens.operators.term_batches import TermMaker, term_counts, term_weights

# Made up for the test: odd white space, symbols, digits, other scripts and special capitals.
TEXTS = ["Debt rises; debt-service rises again", "the cash\tflow\nof the cash\r\nflow", None, "", "!?", "é é", "İstanbul K9 Kelvin",
         "co_op ab1 x yz", "Größe debt über-debt", "a b c", "debt", "no break emptydoc", "no the no"]
STOP = ["the", "no"]


def comments(spark):
    rows = [(i, i % 3 or None, t) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "comment_id long, topic_id int, warning_signal_comment string").repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counts_of_batches_are_those_of_single_comments(spark):
    texts = comments(spark)
    tokens = voc.keyword_tokens(texts, STOP)
    got = term_counts(texts, TermMaker(tuple(STOP), cleaned=True, bigrams=False))
    assert rows(got) == rows(voc.occurrence_counts(tokens.withColumnRenamed("tokens", "terms"), "term"))
    got = term_counts(texts, TermMaker(tuple(STOP), cleaned=True, words=False))
    assert rows(got) == rows(voc.occurrence_counts(voc.term_arrays(tokens, with_unigrams=False), "term"))
    got = term_counts(texts, TermMaker(tuple(STOP), cleaned=False))
    assert rows(got) == rows(voc.occurrence_counts(voc.embedding_terms(texts, STOP), "term"))


def test_a_batch_hands_on_each_term_once(spark):
    texts = spark.range(1000).select(F.lit("debt rises").alias("warning_signal_comment")).coalesce(1)
    counted = term_counts(texts, TermMaker((), cleaned=True))
    assert rows(counted) == [("debt rises", 1000, 1000), ("debt", 1000, 1000), ("rises", 1000, 1000)]
    assert term_counts(texts.limit(0), TermMaker((), cleaned=True)).count() == 0


def test_weights_by_term_need_no_shuffle(spark):
    # Comments made up for the test.
    comments = spark.createDataFrame([(7, "cash cash short"), (8, "short"), (9, None), (10, "unknown words")],
                                     "comment_id long, warning_signal_comment string")
    vocabulary = pa.table({"term": ["cash", "short"], "df": [1, 2]})
    weights = term_weights(comments, TermMaker((), cleaned=False), vocabulary, 4)
    assert "Exchange" not in weights._jdf.queryExecution().executedPlan().toString()
    cash, short = (1 + math.log(2)) * (math.log(5 / 2) + 1), math.log(5 / 3) + 1
    got = {(r.comment_id, r.term): r.weight for r in weights.collect()}
    assert got == pytest.approx({(7, "cash"): cash / math.hypot(cash, short), (7, "short"): short / math.hypot(cash, short), (8, "short"): 1.0})
