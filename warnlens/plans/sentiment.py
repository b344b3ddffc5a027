"""Sentiment jobs: merged lexicon, lexicon scores, the sentiment stage table, curation and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warnlens.operators import migration as mig
from warnlens.operators import sentiment as sent
from warnlens.operators.emphasis import emphasis_scores
from warnlens.operators.lexicon_growth import LEXICON_CANDIDATES_SQL
from warnlens.operators.lexicon_growth import lexicon_candidates as candidates_of
from warnlens.plans import inputs
from warnlens.plans.text import keyword_tokens
from warnlens.session import work_dir
from warnlens.sources.comments import VALIDATED_COMMENTS_SQL
from warnlens.sources.csv_io import read_csv, write_csv
from warnlens.sources.tables import read_table


def merge_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.lexicon(spark, data_dir)


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.sentiment(spark, data_dir)


def emphasis_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every validated comment with all intensity rules."""
    return emphasis_scores(inputs.comments(spark, data_dir), inputs.lexicon(spark, data_dir), "comment_id")


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words for curators of the lexicon to look at, from comments whose grades tell whether a downgrade followed."""
    graded = inputs.comment_rows(spark, data_dir).filter(F.col("grade_change").isNotNull())
    return candidates_of(keyword_tokens(spark, data_dir, graded), graded.select(
        "comment_id", (F.col("migration") == "Downgrade").alias("downgrade")), inputs.lexicon(spark, data_dir))


def comment_sentiment_stage(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the sentiment stage table (one row per comment) and return it as written."""
    out = out or work_dir(spark, "sentiment_stage")
    inputs.sentiment(spark, data_dir).write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    sentiment_class_counts(written).write.mode("overwrite").parquet(f"{out}_class_counts")
    return written


def sentiment_class_counts(stage: DataFrame) -> DataFrame:
    """The stage's report: rows per sentiment class, largest first."""
    return mig.value_counts(stage, "sentiment")


def sentiment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.value_counts(inputs.sentiment(spark, data_dir), "sentiment")


def lexicon_token_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sent.token_hits(inputs.comments(spark, data_dir), inputs.lexicon(spark, data_dir))


EXPORT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("pd_id", T.StringType()),
    T.StructField("warning_signal_comment", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
])


def export_scored_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write lexicon-scored comments as headed CSV and read the files back with the same types."""
    out = out or work_dir(spark, "scored_csv")
    validated = inputs.comments(spark, data_dir)
    scored = validated.join(inputs.sentiment(spark, data_dir, validated), "comment_id")
    write_csv(scored.select(*[f.name for f in EXPORT_SCHEMA.fields]), out)
    return read_csv(spark, out, EXPORT_SCHEMA)


def lexicon_label_agreement(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Confusion counts of lexicon sentiment against the consensus human label; overall accuracy is written beside."""
    from warnlens.operators.labels import label_consensus

    consensus = label_consensus(read_table(spark, data_dir, "sentiment_labels"))
    joined = consensus.select("comment_id", "label").join(inputs.sentiment(spark, data_dir), "comment_id")
    out = out or work_dir(spark, "lexicon_agreement")
    joined.groupBy("label", "sentiment").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
        f"{out}/confusion")
    confusion = spark.read.parquet(f"{out}/confusion")
    lexicon_accuracy(confusion).write.mode("overwrite").parquet(f"{out}/accuracy")
    return confusion


def lexicon_accuracy(confusion: DataFrame) -> DataFrame:
    """Side result: share of joined comments whose label equals the lexicon class, 4 digits."""
    return confusion.agg(F.bround(F.sum(F.when(F.col("label") == F.col("sentiment"), F.col("n")).otherwise(0))
                                  / F.sum("n"), 4).alias("accuracy"))


#: The result of lexicon_candidates over views of the tables signal_comments, stop_words and sentiment_lexicon.
MISSING_WORDS_SQL = (f"WITH comments AS ({VALIDATED_COMMENTS_SQL}), lexicon AS ({sent.MERGE_LEXICON_SQL}) "
                     f"SELECT * FROM ({LEXICON_CANDIDATES_SQL})")
