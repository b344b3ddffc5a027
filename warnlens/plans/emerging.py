"""Risk themes that the frozen topic model doesn't know yet: dense groups of comments that fit none of its topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnlens.functions.numeric import rate, round_even
from warnlens.functions.vectors import is_all_zero, unit
from warnlens.operators.assignment import OUTLIER, Centroids, assign_nearest
from warnlens.operators.density import density_clusters
from warnlens.plans import inputs
from warnlens.plans.context import newest_encoder_bundle
from warnlens.plans.text import keyword_tokens
from warnlens.session import staged

#: Comments less similar than this to every topic fit none.
FITS = 0.5
KEYWORDS = 10


def common_words(tokens: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """(cluster_id, keywords): the words that most members hold, from (cluster_id, tokens); ties go by the alphabet."""
    counts = tokens.select("cluster_id", F.explode(F.array_distinct("tokens")).alias("word")).groupBy("cluster_id", "word").count()
    order = Window.partitionBy("cluster_id").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    listed = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return top.groupBy("cluster_id").agg(F.transform(listed, lambda w: w["word"]).alias("keywords"))


def emerging_topics(spark: SparkSession, data_dir: str, fits: float = FITS) -> DataFrame:
    """One row per new theme: size, borrowers, dates, downgrade rate and its commonest words; no theme gives no rows."""
    bundle = newest_encoder_bundle(spark, data_dir)
    comments = inputs.comment_rows(spark, data_dir)
    vectors = inputs.topic_vectors(spark, data_dir, bundle, comments)
    unfit = assign_nearest(vectors, Centroids.from_bundle(bundle)).filter(F.col("topic_similarity") < fits)
    chosen = vectors.join(unfit.select("comment_id"), "comment_id").filter(~is_all_zero(F.col("embedding")))
    clusters = density_clusters(chosen.select(F.col("comment_id").alias("id"), unit(F.col("embedding")).alias("unit")))
    members = staged(comments.join(clusters.filter(F.col("topic_id") != OUTLIER).select(
        F.col("id").alias("comment_id"), F.col("topic_id").alias("cluster_id")), "comment_id"), "new_themes")
    figures = members.groupBy("cluster_id").agg(
        F.count("*").alias("comments"), F.count_distinct("pd_id").alias("borrowers"),
        F.min("comment_date").alias("first_date"), F.max("comment_date").alias("last_date"),
        round_even(rate(F.col("migration"), "Downgrade"), 3).alias("downgrade_rate"))
    tokens = keyword_tokens(spark, data_dir, members).join(members.select("comment_id", "cluster_id"), "comment_id")
    return figures.join(common_words(tokens), "cluster_id", "left").withColumn(
        "keywords", F.coalesce("keywords", F.array().cast("array<string>")))
