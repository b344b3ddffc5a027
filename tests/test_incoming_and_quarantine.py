"""Required columns of deliveries, the quarantine's columns, and blank text in the classifier."""

import pytest
from warnlens.sources import comments


def deliver(spark, folder, columns):
    row = {"event_id": 1, "pd_id": "PD000000001", "warning_signal_comment": "late payment", "desk": "a"}
    frame = spark.createDataFrame([tuple(row[c] for c in columns)], columns)
    frame.write.parquet(f"{folder}/incoming_comments.parquet")
    return str(folder)


def test_quarantine_keeps_all_columns(spark):
    rows = spark.createDataFrame([(1, "blank_comment"), (2, None)], "comment_id long, reason string")
    for column in comments.COMMENT_COLUMNS[1:]:
        rows = rows.selectExpr("*", f"'x' AS {column}")
    kept = comments.quarantined_rows(rows)
    assert kept.columns == [*comments.COMMENT_COLUMNS, "reason"] and kept.count() == 1
