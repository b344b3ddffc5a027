"""Grade columns: change, three-way migration class and parsing of typed grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warnlens.functions.text import strip_edges

MIN_GRADE = 1
MAX_GRADE = 14


def grade_change(before: Column, after: Column) -> Column:
    """after - before; a higher grade is worse, so positive means downgrade."""
    return (after - before).cast("int")


def migration(change: Column) -> Column:
    """Downgrade / Upgrade / No Change; a null change is No Change."""
    return (F.when(change > 0, F.lit("Downgrade"))
            .when(change < 0, F.lit("Upgrade"))
            .otherwise(F.lit("No Change")))


def grade_in_range(g: Column) -> Column:
    return g.between(MIN_GRADE, MAX_GRADE)


def parse_grade(text: Column) -> tuple[Column, Column]:
    """(grade, rejected) from a grade typed as text.

    Trimmed; null or empty gives null and is not rejected; only digits with a
    value in 1..14 give an integer; anything else gives null and is rejected.
    """
    t = strip_edges(text)
    absent = text.isNull() | (t == "")
    significant = F.regexp_replace(t, "^0+(?=.)", "")
    numeric = t.rlike("^[0-9]+$") & (F.length(significant) <= 2)
    value = F.when(numeric, significant.cast("int"))
    grade = F.when(~absent & grade_in_range(value), value).cast("int")
    rejected = ~absent & grade.isNull()
    return grade, rejected
