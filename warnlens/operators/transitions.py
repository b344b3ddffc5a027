"""One-year rating transitions: where the borrowers of each grade stood a year later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even


def yearly_transitions(rows: DataFrame) -> DataFrame:
    """(year, grade_from, grade_to, borrowers, share) from comments with their date and grade.

    A borrower's grade on a day is that of its last comment dated before it.  Each
    year's cohort is everyone with a grade on 1 January, also those without any
    comment in that year.  Comments shrink to one grade per borrower and year
    first, so a borrower with very many costs no more than others.
    """
    graded = rows.filter(F.col("comment_date").isNotNull() & F.col("pd_grade_after").isNotNull()).withColumn(
        "year", F.year("comment_date"))
    order = F.struct("comment_date", "logged_at", "comment_id")
    last = graded.groupBy("pd_id", "year").agg(F.max_by("pd_grade_after", order).alias("grade"))
    years = last.select(F.collect_set("year")).scalar()
    history = last.groupBy("pd_id").agg(F.array_sort(F.collect_list(F.struct("year", "grade"))).alias("grades"))
    asked = history.select("grades", F.explode(years).alias("year"))
    before = F.filter("grades", lambda g: g["year"] < F.col("year"))
    until = F.filter("grades", lambda g: g["year"] <= F.col("year"))
    moves = asked.filter(F.size(before) > 0).select(
        "year", F.element_at(before, -1)["grade"].alias("grade_from"), F.element_at(until, -1)["grade"].alias("grade_to"))
    counts = moves.groupBy("year", "grade_from", "grade_to").agg(F.count("*").alias("borrowers"))
    cohort = F.sum("borrowers").over(Window.partitionBy("year", "grade_from"))
    return counts.withColumn("share", round_even(F.col("borrowers") / cohort, 4))


#: The same over a view ``comments`` of validated comments.
YEARLY_TRANSITIONS_SQL = """
WITH graded AS (SELECT *, year(comment_date) AS y FROM comments
                WHERE comment_date IS NOT NULL AND pd_grade_after IS NOT NULL),
years AS (SELECT DISTINCT y FROM graded),
standing AS (
    SELECT years.y AS year, pd_id,
           arg_max(pd_grade_after, (comment_date, logged_at, comment_id)) FILTER (graded.y < years.y) AS grade_from,
           arg_max(pd_grade_after, (comment_date, logged_at, comment_id)) AS grade_to
    FROM years JOIN graded ON graded.y <= years.y GROUP BY ALL
)
SELECT *, round_even(borrowers / sum(borrowers) OVER (PARTITION BY year, grade_from), 4) AS share
FROM (SELECT year, grade_from, grade_to, count(*) AS borrowers FROM standing WHERE grade_from IS NOT NULL GROUP BY ALL)
"""
