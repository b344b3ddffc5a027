"""Would earlier comments have foretold the downgrades that followed?  A backtest over two time axes.

A comment belongs to the month in which it was written, but is known only from
the month after it was logged.  Rows are read once and counted by both months,
topic and sentiment, so all that follows works on a few rows for each of these
cells, however many comments a topic has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even


def known_before(cells: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add to cells the share of downgrades among all that was logged in earlier months with the same values of by."""
    month = F.months_between("month", F.lit("1970-01-01").cast("date")).cast("int")
    earlier = Window.partitionBy(*by).orderBy(month).rangeBetween(Window.unboundedPreceding, -1)
    share = F.sum("known_downgrades").over(earlier) / F.nullif(F.sum("known").over(earlier), F.lit(0))
    return cells.withColumn(name, share)


def backtest_downgrades(rows: DataFrame) -> DataFrame:
    """One row per month: comments, mean forecast, actual share of downgrades, and the forecast's error.

    rows: comment_date, logged_at, topic_id, sentiment and migration.  A comment's
    forecast is the share of downgrades among the known comments of its topic and
    sentiment, else of its topic, else of all.  Months of which nothing was known
    before have no row.  ``base_brier`` is the error of forecasting the share of
    all known comments for each.
    """
    cell = ["topic_id", "sentiment"]
    months = [F.trunc("comment_date", "month").alias("written"), F.trunc(F.to_date("logged_at"), "month").alias("logged")]
    counted = rows.groupBy(*months, *cell).agg(
        F.count("*").alias("n"), F.count_if(F.col("migration") == "Downgrade").alias("downgrades"))

    def total(count: str, axis: str) -> Column:
        return F.sum(F.when(F.col("axis") == axis, F.col(count)).otherwise(0))

    # Each count stands in two months: where its comments were written, and where they were logged.
    cells = counted.unpivot([*cell, "n", "downgrades"], ["written", "logged"], "axis", "month").groupBy("month", *cell).agg(
        total("n", "written").alias("n"), total("downgrades", "written").alias("downgrades"),
        total("n", "logged").alias("known"), total("downgrades", "logged").alias("known_downgrades"))
    shares = known_before(known_before(known_before(cells, ["topic_id"], "topic"), cell, "cell"), [], "base")
    asked = shares.filter("n > 0 AND base IS NOT NULL").dropna(subset=["month", *cell]).withColumn(
        "forecast", F.coalesce("cell", "topic", "base"))

    def error(forecast: str) -> Column:
        p = F.col(forecast)
        return F.sum(F.col("downgrades") * (p - 1) * (p - 1) + (F.col("n") - F.col("downgrades")) * p * p) / F.sum("n")

    return asked.groupBy("month").agg(
        F.sum("n").alias("comments"), round_even(F.sum(F.col("forecast") * F.col("n")) / F.sum("n"), 4).alias("forecast_rate"),
        round_even(F.sum("downgrades") / F.sum("n"), 4).alias("actual_rate"), round_even(error("forecast"), 4).alias("brier"),
        round_even(error("base"), 4).alias("base_brier"))
