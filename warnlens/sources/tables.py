"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (no inference) keeps types stable across files
and lets Catalyst push filters and column pruning into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SIGNAL_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("pd_id", T.StringType()),
    T.StructField("comment_date", T.DateType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("industry", T.StringType()),
    T.StructField("warning_signal_comment", T.StringType()),
    T.StructField("pd_grade_before", T.IntegerType()),
    T.StructField("pd_grade_after", T.IntegerType()),
    T.StructField("true_theme", T.StringType()),
])

COMMENT_VECTORS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("backend", T.StringType()),
    T.StructField("text_sha256", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("embedded_at", T.TimestampType()),
])

INCOMING_COMMENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("pd_id", T.StringType()),
    T.StructField("warning_signal_comment", T.StringType()),
    T.StructField("pd_grade_before", T.StringType()),
    T.StructField("pd_grade_after", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("desk", T.StringType()),
])

SENTIMENT_LABELS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("labeler", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

TOPIC_BUNDLE = T.StructType([
    T.StructField("bundle_id", T.LongType()),
    T.StructField("embedding_backend", T.StringType()),
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("topic_label", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("centroid", T.ArrayType(T.FloatType())),
    T.StructField("train_size", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

ENCODER_TOKENS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "signal_comments": SIGNAL_COMMENTS,
    "comment_vectors": COMMENT_VECTORS,
    "incoming_comments": INCOMING_COMMENTS,
    "sentiment_labels": SENTIMENT_LABELS,
    "topic_bundle": TOPIC_BUNDLE,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
    "encoder_tokens": ENCODER_TOKENS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def delivered_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with the schema of its own files, to see which columns were delivered."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
