"""Column functions on small built rows, odd values included."""

from pyspark.sql import functions as F

from warnlens.functions.grades import grade_change, migration, parse_grade
from warnlens.functions.text import clean_for_keywords, is_blank


def test_parse_grade_accepts_only_digits_in_range(spark):
    typed = [("7",), (" 7 ",), ("07",), ("14",), ("1",), (None,), ("",), ("   ",), ("x",), ("n/a",), ("15",),
             ("0",), ("7.5",), ("-3",), ("B+",), ("007",), ("99",)]
    df = spark.createDataFrame(typed, "g string")
    grade, rejected = parse_grade(F.col("g"))
    got = {r.g: (r.grade, r.rejected) for r in df.select("g", grade.alias("grade"), rejected.alias("rejected")).collect()}
    assert got["7"] == (7, False) and got[" 7 "] == (7, False) and got["07"] == (7, False)
    assert got["14"] == (14, False) and got["1"] == (1, False) and got["007"] == (7, False)
    assert got[None] == (None, False) and got[""] == (None, False) and got["   "] == (None, False)
    for junk in ["x", "n/a", "15", "0", "7.5", "-3", "B+", "99"]:
        assert got[junk] == (None, True), junk


def test_migration_classes(spark):
    df = spark.createDataFrame([(3, 5), (5, 3), (4, 4), (None, 4), (4, None)], "b int, a int")
    rows = df.select(grade_change(F.col("b"), F.col("a")).alias("c")).select(
        "c", migration(F.col("c")).alias("m")).collect()
    assert [(r.c, r.m) for r in rows] == [(2, "Downgrade"), (-2, "Upgrade"), (0, "No Change"),
                                          (None, "No Change"), (None, "No Change")]


def test_keyword_cleaning_and_blank_check(spark):
    texts = [("Cash\tflow – “weak”,\nsee Q3!",), ("",), (None,), ("  \t ",), ("éé",)]
    df = spark.createDataFrame(texts, "t string")
    rows = df.select(clean_for_keywords(F.col("t")).alias("c"), is_blank(F.col("t")).alias("b")).collect()
    assert rows[0].c == "Cash flow  weak see Q3"
    assert [r.c for r in rows[1:]] == ["emptydoc", "emptydoc", "    ", "emptydoc"]
    assert [r.b for r in rows] == [False, True, True, True, False]
