"""The comment log: current versions, validation, quarantine, audit and incremental merge.

The log re-delivers whole rows and logs corrections under the same comment_id
with a later ``logged_at``.  The current version of a comment is its row with
the latest ``logged_at``; it is picked with one aggregation (partial
aggregation collapses repeats before the shuffle), which also leaves the result
hash-partitioned by ``comment_id`` for every later per-comment step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnlens.functions.grades import grade_in_range
from warnlens.functions.text import EDGE_WHITESPACE, is_blank
from warnlens.sources.tables import SIGNAL_COMMENTS

COMMENT_COLUMNS = [f.name for f in SIGNAL_COMMENTS.fields]


def latest_per_key(df: DataFrame, key: str, order_col: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest order_col (ties are copies).

    The key is the one that was grouped by, not that of the chosen row, so that Spark knows how the rows are dealt.
    """
    cols = columns or df.columns
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_row"))
              .select(*[F.col(c if c == key else f"_row.{c}") for c in cols]))


def current_versions(log: DataFrame) -> DataFrame:
    """Latest version of every comment_id; whole-row repeats collapse."""
    return latest_per_key(log, "comment_id", "logged_at", COMMENT_COLUMNS)


def rejection_reason(df: DataFrame) -> Column:
    """'blank_comment', else 'grade_out_of_range', else null (accepted)."""
    text = F.col("warning_signal_comment")
    out_of_range = ((F.col("pd_grade_before").isNotNull() & ~grade_in_range(F.col("pd_grade_before")))
                    | (F.col("pd_grade_after").isNotNull() & ~grade_in_range(F.col("pd_grade_after"))))
    return (F.when(is_blank(text), F.lit("blank_comment"))
            .when(out_of_range, F.lit("grade_out_of_range")))


def tag_versions(current: DataFrame) -> DataFrame:
    """Current versions with a ``reason`` column (null when accepted)."""
    return current.withColumn("reason", rejection_reason(current))


def accepted_rows(tagged: DataFrame) -> DataFrame:
    """Accepted current versions with industry trimmed and lower-cased."""
    return (tagged.filter(F.col("reason").isNull())
                  .withColumn("industry", F.lower(F.btrim(F.col("industry"), F.lit(EDGE_WHITESPACE))))
                  .select(*COMMENT_COLUMNS))


QUARANTINE_COLUMNS = ["comment_id", "pd_id", "logged_at", "warning_signal_comment",
                      "pd_grade_before", "pd_grade_after", "reason"]


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Rejected current versions as stored, with the reason."""
    return tagged.filter(F.col("reason").isNotNull()).select(*COMMENT_COLUMNS, "reason")


def validated_comments(log: DataFrame) -> DataFrame:
    """Current, accepted comments: the input of every analysis."""
    return accepted_rows(tag_versions(current_versions(log)))


def quarantine(log: DataFrame) -> DataFrame:
    """Current versions rejected by validation, with the reason."""
    return quarantined_rows(tag_versions(current_versions(log)))


def version_audit(log: DataFrame) -> DataFrame:
    """Per comment_id: deliveries, versions, first/last logged_at and whether the text or grades changed."""
    tracked = F.struct("warning_signal_comment", "pd_grade_before", "pd_grade_after")
    agg = log.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("logged_at").alias("versions"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.min_by(tracked, F.col("logged_at")).alias("_first"),
        F.max_by(tracked, F.col("logged_at")).alias("_last"),
    )
    same = None
    for c in ["warning_signal_comment", "pd_grade_before", "pd_grade_after"]:
        eq = F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))
        same = eq if same is None else same & eq
    return agg.select("comment_id", "rows", "versions", "first_logged_at", "last_logged_at",
                      (~same).alias("changed"))


def merge_versions(stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into stored current versions: a later logged_at replaces the stored row.

    Keeping the latest of (stored, delivered) per comment_id is the merge rule,
    so merging a delivery twice, or in another order, gives the same state.
    """
    incoming = delivery.select(*COMMENT_COLUMNS)
    if stored is not None:
        incoming = stored.select(*COMMENT_COLUMNS).unionByName(incoming)
    return current_versions(incoming)


def restated_months(log: DataFrame, since: str = "2025-07-01 00:00:00") -> DataFrame:
    """Months of comment_date touched by rows logged at or after ``since`` (UTC)."""
    recent = log.filter(F.col("logged_at") >= F.to_timestamp(F.lit(since)))
    lag = F.datediff(F.to_date(F.col("logged_at")), F.col("comment_date"))
    return (recent.groupBy(F.trunc(F.col("comment_date"), "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("comment_id").alias("comments"),
                       F.max(lag).cast("int").alias("max_lag_days")))


#: Rows of validated_comments over a view named signal_comments, industry as delivered.
VALIDATED_COMMENTS_SQL = """
SELECT * FROM (SELECT DISTINCT ON (comment_id) * FROM signal_comments ORDER BY comment_id, logged_at DESC)
WHERE trim(coalesce(warning_signal_comment, ''), ' ' || chr(9) || chr(13) || chr(10)) <> ''
  AND coalesce(pd_grade_before BETWEEN 1 AND 14, true) AND coalesce(pd_grade_after BETWEEN 1 AND 14, true)
"""

# Reference SQL for version_audit over a view named signal_comments, used to check the Spark plan.
COMMENT_VERSIONS_SQL = """
WITH per_id AS (
    SELECT comment_id, count(*) AS rows, count(DISTINCT logged_at) AS versions,
           min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM signal_comments GROUP BY comment_id
),
first_row AS (
    SELECT DISTINCT s.comment_id, s.warning_signal_comment, s.pd_grade_before, s.pd_grade_after
    FROM signal_comments s JOIN per_id p ON s.comment_id = p.comment_id AND s.logged_at = p.first_logged_at
),
last_row AS (
    SELECT DISTINCT s.comment_id, s.warning_signal_comment, s.pd_grade_before, s.pd_grade_after
    FROM signal_comments s JOIN per_id p ON s.comment_id = p.comment_id AND s.logged_at = p.last_logged_at
)
SELECT p.comment_id, p.rows, p.versions, p.first_logged_at, p.last_logged_at,
       NOT (f.warning_signal_comment IS NOT DISTINCT FROM l.warning_signal_comment
            AND f.pd_grade_before IS NOT DISTINCT FROM l.pd_grade_before
            AND f.pd_grade_after IS NOT DISTINCT FROM l.pd_grade_after) AS changed
FROM per_id p JOIN first_row f ON p.comment_id = f.comment_id JOIN last_row l ON p.comment_id = l.comment_id
"""
