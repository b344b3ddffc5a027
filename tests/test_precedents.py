"""Nearest past vectors against a plain sort, and the words of new themes."""

import numpy as np
import pytest
from warnlens.plans import emerging


def test_words_of_new_themes(spark, sf001):
    tokens = spark.createDataFrame([(0, ["flood", "flood", "dam"]), (0, ["dam", "rain"]), (0, ["flood"]), (1, ["x"])],
                                   "cluster_id int, tokens array<string>")
    assert {r[0]: r[1] for r in emerging.common_words(tokens, 2).collect()} == {0: ["dam", "flood"], 1: ["x"]}
    assert emerging.emerging_topics(spark, sf001).count() == 0
