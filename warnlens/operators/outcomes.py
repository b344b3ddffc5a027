"""Probability of a downgrade from a comment's words and the grade before it, by logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnlens.functions.text import word_tokens

WORD_FEATURES = 1 << 12
REGULARISATION = 0.002
MAX_STEPS = 60
#: Stands for a missing grade; a feature of its own tells that it was missing.
MIDDLE_GRADE = 7.0


def with_features(rows: DataFrame, text_col: str = "warning_signal_comment") -> DataFrame:
    """Add what the model reads: distinct words and the grade before.  The grade after is the outcome and isn't read."""
    before = F.col("pd_grade_before")
    return rows.withColumn("words", F.array_distinct(word_tokens(F.col(text_col)))).withColumn(
        "grade", F.coalesce(before.cast("double"), F.lit(MIDDLE_GRADE))).withColumn("no_grade", before.isNull().cast("double"))


def fit_outcomes(rows: DataFrame) -> PipelineModel:
    """Fit on comments with their text, the grade before, and ``downgrade``."""
    stages = [HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES),
              VectorAssembler(inputCols=["word_counts", "grade", "no_grade"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="outcome", regParam=REGULARISATION, maxIter=MAX_STEPS)]
    return Pipeline(stages=stages).fit(with_features(rows).select(
        "words", "grade", "no_grade", F.col("downgrade").cast("double").alias("outcome")))


def downgrade_probability(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    """(key, downgrade_probability) for every row, also without text or grade."""
    scored = model.transform(with_features(rows).select(key, "words", "grade", "no_grade"))
    return scored.select(key, F.get(vector_to_array("probability"), F.lit(1)).alias("downgrade_probability"))
