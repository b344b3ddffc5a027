"""Grade migration and the analysis aggregates built on it.

Every aggregate is one ``groupBy().agg()`` (partial aggregation before the
shuffle, so a hot borrower or topic is pre-combined per task) and crosstabs use
``pivot`` with the fixed list of values, which avoids a separate distinct job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warnlens.functions.grades import grade_change, migration
from warnlens.functions.numeric import count_where, rate, round_even
from warnlens.functions.text import short_label

MIGRATIONS = ["Downgrade", "No Change", "Upgrade"]
SENTIMENTS = ["negative", "neutral", "positive"]

# Ground-truth theme names of the labelled comments, in name order.
THEMES = ["audit_issues", "covenant_pressure", "debt_reduction", "key_client_loss", "leadership_change",
          "legal_exposure", "liquidity_strain", "operational_recovery", "refinancing_wall", "revenue_softness",
          "sector_weakness"]


def with_migration(df: DataFrame) -> DataFrame:
    """Add grade_change (after - before) and migration."""
    return (df.withColumn("grade_change", grade_change(F.col("pd_grade_before"), F.col("pd_grade_after")))
              .withColumn("migration", migration(F.col("grade_change"))))


def derive_migration(df: DataFrame, overwrite: bool = True) -> DataFrame:
    """Derive the two columns always, or only where they are absent."""
    if overwrite:
        return with_migration(df)
    if "grade_change" not in df.columns:
        df = df.withColumn("grade_change", grade_change(F.col("pd_grade_before"), F.col("pd_grade_after")))
    if "migration" not in df.columns:
        df = df.withColumn("migration", migration(F.col("grade_change")))
    return df


def topic_migration_summary(rows: DataFrame) -> DataFrame:
    """Per (topic_id, topic_label): size, migration rates, mean grades and share of negative sentiment."""
    agg = rows.groupBy("topic_id", "topic_label").agg(
        F.count(F.lit(1)).alias("n"),
        rate(F.col("migration"), "Downgrade").alias("downgrade_rate"),
        rate(F.col("migration"), "Upgrade").alias("upgrade_rate"),
        F.avg("grade_change").alias("avg_grade_change"),
        F.avg("pd_grade_before").alias("avg_grade_before"),
        F.avg("pd_grade_after").alias("avg_grade_after"),
        rate(F.col("sentiment"), "negative").alias("pct_negative_sentiment"),
    )
    metrics = ["downgrade_rate", "upgrade_rate", "avg_grade_change", "avg_grade_before", "avg_grade_after",
               "pct_negative_sentiment"]
    ordered = agg.orderBy(F.col("avg_grade_change").desc_nulls_last(), F.col("topic_id"))
    return ordered.select("topic_id", "topic_label", "n", *[round_even(F.col(m), 3).alias(m) for m in metrics])


def sentiment_migration_share(rows: DataFrame) -> DataFrame:
    """Per sentiment: share of its rows in each migration class (row shares, 3 digits)."""
    counts = (rows.filter(F.col("sentiment").isNotNull() & F.col("migration").isNotNull())
                  .groupBy("sentiment").pivot("migration", MIGRATIONS).count().na.fill(0, MIGRATIONS))
    total = sum((F.col(f"`{m}`") for m in MIGRATIONS), F.lit(0))
    return counts.select("sentiment", *[round_even(F.col(f"`{m}`") / total, 3).alias(m) for m in MIGRATIONS])


def sentiment_migration_counts(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("sentiment").isNotNull() & F.col("migration").isNotNull())
                .groupBy("sentiment").pivot("migration", MIGRATIONS).count().na.fill(0, MIGRATIONS))


def topic_sentiment_matrix(rows: DataFrame) -> DataFrame:
    """Mean grade change per topic label and sentiment class, 2 digits; null where absent."""
    pivoted = rows.groupBy("topic_label").pivot("sentiment", SENTIMENTS).agg(F.avg("grade_change"))
    return pivoted.select("topic_label", *[round_even(F.col(s), 2).alias(s) for s in SENTIMENTS])


def topic_theme_counts(rows: DataFrame) -> DataFrame:
    """Counts of each ground-truth theme per topic label; 0 where absent, fixed theme columns."""
    labelled = rows.filter(F.col("true_theme").isNotNull())
    pivoted = labelled.groupBy("topic_label").pivot("true_theme", THEMES).count().na.fill(0, THEMES)
    return pivoted.select("topic_label", *[F.col(t).cast("long").alias(t) for t in THEMES])


def theme_purity(theme_counts: DataFrame) -> DataFrame:
    """Plain mean over labels of the largest theme share, and the row-weighted purity."""
    cols = [F.col(t) for t in THEMES]
    per_label = theme_counts.select(F.greatest(*cols).alias("top"), sum(cols, F.lit(0)).alias("total"))
    return per_label.agg(
        F.count(F.lit(1)).alias("topics"),
        F.avg(F.col("top") / F.nullif(F.col("total"), F.lit(0))).alias("purity"),
        (F.sum("top") / F.nullif(F.sum("total"), F.lit(0))).alias("weighted_purity"))


def chart_tables(summary: DataFrame) -> DataFrame:
    """Per topic: short label, mean change with its direction band, downgrade percent, size and ranks.

    Ranks are windows over the per-topic summary, one row per topic.
    """
    band = F.when(F.col("avg_grade_change") < 0, F.lit("improving")).otherwise(F.lit("worsening"))
    by_change = Window.orderBy(F.col("avg_grade_change").asc_nulls_last(), F.col("topic_id"))
    by_size = Window.orderBy(F.col("n").desc(), F.col("topic_id"))
    return summary.select(
        "topic_id", short_label(F.col("topic_label")).alias("label_short"), "avg_grade_change",
        band.alias("band"), round_even(F.col("downgrade_rate") * 100, 1).alias("downgrade_pct"), "n",
        F.row_number().over(by_change).cast("int").alias("change_rank"),
        F.row_number().over(by_size).cast("int").alias("size_rank"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.col(name).desc(), F.col(col)))


def assignment_review_counts(assigned: DataFrame, threshold: float = 0.15) -> DataFrame:
    return assigned.groupBy("topic_assignment").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("topic_similarity") < threshold).alias("needs_review"))


def borrower_summary(rows: DataFrame) -> DataFrame:
    """Per borrower: comments, downgrades, upgrades, mean change, first/last date and latest grade."""
    latest_key = F.struct(F.col("comment_date").isNotNull().alias("_has_date"), F.col("comment_date"),
                          F.col("logged_at"), F.col("comment_id"))
    return rows.groupBy("pd_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("migration") == "Downgrade").alias("downgrades"),
        F.count_if(F.col("migration") == "Upgrade").alias("upgrades"),
        round_even(F.avg("grade_change"), 3).alias("avg_grade_change"),
        F.min("comment_date").alias("first_date"),
        F.max("comment_date").alias("last_date"),
        F.max_by(F.struct("pd_grade_after"), latest_key)["pd_grade_after"].alias("latest_grade"))


def migration_by_industry_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy("industry", F.trunc(F.col("comment_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        round_even(rate(F.col("migration"), "Downgrade"), 3).alias("downgrade_rate"),
        round_even(rate(F.col("migration"), "Upgrade"), 3).alias("upgrade_rate"),
        round_even(F.avg("grade_change"), 3).alias("avg_grade_change"))


def industry_topic_migration(rows: DataFrame) -> DataFrame:
    return rows.groupBy("industry", "topic_id").agg(
        F.first("topic_label").alias("topic_label"),
        F.count(F.lit(1)).alias("n"),
        round_even(rate(F.col("migration"), "Downgrade"), 3).alias("downgrade_rate"),
        round_even(F.avg("grade_change"), 3).alias("avg_grade_change"))


def topic_share_by_month(rows: DataFrame) -> DataFrame:
    """Each topic's share of the comments written in a month; the window runs over (month, topic) counts."""
    counts = (rows.filter(F.col("comment_date").isNotNull())
                  .groupBy(F.trunc(F.col("comment_date"), "month").alias("month"), "topic_id")
                  .agg(F.first("topic_label").alias("topic_label"), F.count(F.lit(1)).alias("n")))
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return counts.select("month", "topic_id", "topic_label", "n", round_even(F.col("n") / month_total, 4).alias("share"))


def approx_borrowers_by_topic(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact comment count and an HLL++ estimate of distinct borrowers per topic, clamped to [1, n]."""
    agg = rows.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.approx_count_distinct("pd_id", rsd).alias("_est"))
    return agg.select("topic_id", "n", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n"))
                      .cast("long").alias("borrowers"))


def grade_change_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of grade change per topic (mergeable sketch)."""
    agg = rows.groupBy("topic_id").agg(
        F.count("grade_change").alias("n"),
        F.percentile_approx("grade_change", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return agg.select("topic_id", "n", *[F.col("_q")[i].cast("int").alias(name)
                                         for i, name in enumerate(["p10", "p50", "p90"])])


def bundle_agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """Crosstab of two assignments of the same comments."""
    a = first.select("comment_id", F.col("topic_id").alias("topic_id_1"), F.col("topic_label").alias("topic_label_1"))
    b = second.select("comment_id", F.col("topic_id").alias("topic_id_2"),
                      F.col("topic_label").alias("topic_label_2"))
    return (a.join(b, "comment_id").groupBy("topic_id_1", "topic_id_2")
             .agg(F.first("topic_label_1").alias("topic_label_1"), F.first("topic_label_2").alias("topic_label_2"),
                  F.count(F.lit(1)).alias("n")))
