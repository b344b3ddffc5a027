"""Text quality scores learned from preferences between pairs of documents.

Under the Bradley-Terry model the better document of a pair wins with
probability sigmoid(score difference), so the scores are learned by logistic
loss on feature differences between a good and a bad document.  Every labelled
document meets all of the other kind in its group, so the pairs grow with the
documents and not with their square.  The threshold is the quantile of all
training scores that matches the share of bad documents.

Defined results: a null text is scored as an empty one; without both kinds of
labels every text gets 0.5; a document whose labels disagree isn't learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnlens.functions.vectors import dot
from warnlens.llm.common import stage, table
from warnlens.llm.language_model import fold

#: Documents of the more frequent kind in a group whose good and bad documents are all compared.
RIVALS = 64
#: Parts of each kind that are numbered side by side.
BUCKETS = 64
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
PENALTY = 1e-3

CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
SYMBOLS = b"!#$%&*|<>{}[]=_~^\\@/+"
STOPS = b".,;:?"
BLANKS = b" \t\n\x0b\x0c\r"


def features(text: str | None) -> list[float]:
    """Square roots of shares, which tell a little from nothing; each covers the whole text."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)

    def share(characters: bytes) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / size

    letters = share(LETTERS)
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    values = [share(CAPITALS) / max(letters, 1e-9), 1 - letters - share(BLANKS), share(SYMBOLS), share(DIGITS),
              share(STOPS), repeated, distinct, (raw.count(b"\n") + 1) / n, sum(map(len, words)) / n / 100]
    return [*np.sqrt(np.clip(values, 0, 1)).tolist(), np.log1p(len(words)) / 10]


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float

    def score(self, texts: pd.Series) -> pd.Series:
        """0 to 1; the learned threshold lies at THRESHOLD."""
        if texts.empty or not self.weights.any():
            return pd.Series(np.full(len(texts), 0.5))
        raw = np.array([features(t) for t in texts]) @ self.weights - self.threshold
        return pd.Series(1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30))))


def rival_groups(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """(good, bad): the features of all documents in groups of both kinds.

    Each kind is numbered by a hash of its keys and dealt round the groups.  If there
    are fewer documents of a kind than groups, each of them joins several.
    """
    groups = -(-max(n_good, n_bad) // RIVALS)
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    sizes = bucketed.groupBy("quality", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("quality").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("quality", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("quality", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    place = F.col("start") + F.row_number().over(order) - 1
    size = F.when(F.col("quality") == 1, n_good).otherwise(n_bad).cast("long")
    own = F.when(size < groups, F.sequence("place", F.lit(groups - 1).cast("long"), size)).otherwise(F.array(F.col("place") % groups))
    dealt = bucketed.join(F.broadcast(starts), ["quality", "bucket"]).withColumn("place", place)
    return dealt.select("quality", "x", F.explode(own).alias("group")).groupBy("group").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("quality") == kind, F.col("x")))).alias(name)
        for name, kind in (("good", 1), ("bad", 0))]).select("good", "bad")


def slopes(groups: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean slope and curvature of the log-likelihood over all pairs of a good and a bad document of one group."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, curve = 0, np.zeros(len(w)), np.zeros((len(w), len(w)))
        for batch in batches:
            for good, bad in zip(batch.column("good").to_pylist(), batch.column("bad").to_pylist(), strict=True):
                good, bad = np.array(good), np.array(bad)
                lost = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - bad @ w, -30, 30)))
                weight = lost * (1 - lost)
                pairs += lost.size
                slope += lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad
                mixed = good.T @ weight @ bad
                curve += (good.T * weight.sum(axis=1)) @ good + (bad.T * weight.sum(axis=0)) @ bad - mixed - mixed.T
        yield pa.record_batch([pa.array([[float(pairs), *slope, *curve.ravel()]])], ["sums"])

    total = np.sum([r.sums for r in groups.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
    return total[1:len(w) + 1] / total[0], total[len(w) + 1:].reshape(len(w), -1) / total[0]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents by Newton's method; ``labels`` has doc_id and quality (1 good, 0 bad)."""
    agreed = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
                    .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
                    .filter("quality = most").select("doc_id", "quality"))
    measure = F.pandas_udf(lambda t: pd.Series([features(x) for x in t]), "array<double>")
    # Measured where the texts are read, so that the join moves ten numbers of a document and not its text.
    measured = docs.filter("doc_id IS NOT NULL").select("doc_id", measure("text").alias("x"))
    rows = stage(measured.join(agreed, "doc_id").select("doc_id", "quality", "x"), "quality_features")
    n = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(n) < 2:
        return QualityModel(np.zeros(1), 0.0)
    groups = stage(rival_groups(rows, n[1], n[0]), "quality_groups")
    w = np.zeros(len(features("")))
    for _ in range(30):
        slope, curve = slopes(groups, w)
        step = np.linalg.solve(curve + PENALTY * np.eye(len(w)), slope - PENALTY * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    # The quantile lies between two neighbours in the order of all scores.
    at = (n[0] + n[1] - 1) * n[0] / (n[0] + n[1])
    ordered = rows.select(dot(F.col("x"), F.lit(w.tolist())).alias("s")).orderBy("s").rdd.zipWithIndex()
    ends = ordered.filter(lambda r: r[1] in (math.floor(at), math.ceil(at))).map(lambda r: r[0].s).collect()
    return QualityModel(w, float(np.mean(ends)))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    return docs.withColumn(column, F.pandas_udf(model.score, "double")("text"))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """docs at or above the threshold."""
    return docs.filter(F.pandas_udf(model.score, "double")("text") >= THRESHOLD)


def held_out(column: str = "doc_id"):
    return fold(F.col(column), HELD_OUT_FOLDS) == 0


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, data_dir, "labels").filter(~held_out()))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
