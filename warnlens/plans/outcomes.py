"""Forecast of downgrades for new comments, learnt from past comments and their grades."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.operators import outcomes
from warnlens.plans import inputs
from warnlens.plans.incoming import events as first_events
from warnlens.session import staged, work_dir
from warnlens.sources.incoming import with_parsed_grades


def train_outcome_model(spark: SparkSession, data_dir: str, out: str) -> PipelineModel:
    """Fit on all comments whose grades tell the outcome, and save the model under ``out``."""
    graded = inputs.comment_rows(spark, data_dir).filter(F.col("grade_change").isNotNull())
    model = outcomes.fit_outcomes(staged(graded.select(
        "comment_id", "warning_signal_comment", "pd_grade_before", (F.col("migration") == "Downgrade").alias("downgrade")
    ).orderBy("comment_id"), "graded_comments"))
    model.write().save(out)
    return model


def forecast_downgrades(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """(event_id, downgrade_probability) for every new comment; a saved model scores without being fitted again."""
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = train_outcome_model(spark, data_dir, work_dir(spark, "outcome_model"))
    return outcomes.downgrade_probability(model, with_parsed_grades(first_events(spark, data_dir)), "event_id")
