"""Text encoder of a frozen topic bundle, made from its keywords and centroids alone.

A keyword points towards the centroids of the topics it describes, and counts
for more the fewer they are.  A comment is the sum of its keywords' vectors, so
new text lands in the bundle's own vector space without any training data and
without fitting a model.  The keyword table has a few rows for each topic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.functions.text import word_tokens
from warnlens.functions.vectors import unit
from warnlens.operators.projection import TextProjection
from warnlens.operators.vocabulary import exploded, term_arrays
from warnlens.sources.bundle import Bundle


def keyword_vectors(bundle: Bundle) -> dict[str, np.ndarray]:
    """Per keyword the mean direction of its topics' centroids, times ln(1 + topics / topics with the keyword)."""
    directions: dict[str, list[np.ndarray]] = {}
    for keywords, centroid in zip(bundle.keywords, bundle.centroids, strict=True):
        c = np.asarray(centroid, float)
        length = np.linalg.norm(c)
        for word in {k for k in keywords if k}:
            directions.setdefault(word, []).append(c / length if length else c)
    topics = len(bundle.centroids)
    return {word: np.mean(d, axis=0) * np.log1p(topics / len(d)) for word, d in directions.items()}


@dataclass
class KeywordEncoder:
    """Keyword vectors as a text projection, and the single words that keywords consist of."""

    projection: TextProjection
    words: list[str]

    @classmethod
    def from_bundle(cls, spark: SparkSession, bundle: Bundle) -> "KeywordEncoder":
        vectors = keyword_vectors(bundle)
        axes = spark.createDataFrame([(term, 1, v.tolist()) for term, v in sorted(vectors.items())],
                                     "term string, df bigint, axis array<double>")
        projection = TextProjection(axes, len(bundle.centroids), len(bundle.centroids[0]), [])
        return cls(projection, sorted({w for term in vectors for w in term.split()}))

    def encode(self, texts: DataFrame, key: str = "event_id", text_col: str = "warning_signal_comment") -> DataFrame:
        """(key, embedding): unit vector of each text; text without any keyword gets zeros.

        Words that no keyword holds are dropped first, so a two-word keyword is
        found across the stop words between its parts.
        """
        kept = F.filter(word_tokens(F.col(text_col)), lambda w: w.isin(self.words))
        terms = term_arrays(texts.select(key, kept.alias("tokens")))
        vectors = self.projection.axes.select("term", array_to_vector("axis").alias("_v"))
        summed = exploded(terms, F.col("terms"), "term", key).join(vectors, "term").groupBy(key).agg(
            Summarizer.sum(F.col("_v")).alias("_s")).select(key, unit(vector_to_array("_s")).alias("_u"))
        return texts.select(key).join(summed, key, "left").select(
            key, F.coalesce("_u", F.array_repeat(F.lit(0.0), self.projection.k)).alias("embedding"))
