"""Weighted rendezvous sharding of records, with a gapless slot for each record in its shard.

Every (key, shard) pair gets a pseudo-random score scaled by the shard's
weight, and a record goes to the shard of its highest score.  A new shard only
ever wins records for itself, so all others stay where they were.  Only
built-in expressions are used.

Defined results: a null key is a key like any other; a null text counts no
bytes; repeated rows keep one slot each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnlens.llm.common import stage, table

SHARDS = 40
RECORD_BYTES = 16


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard 0..len(weights)-1 whose score -weight / ln(u) is highest, u being a hash of key and shard in (0, 1)."""
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        return F.struct((F.lit(-float(weight)) / F.log((bits + 0.5) / float(1 << 53))).alias("score"),
                        F.lit(-shard).alias("shard"))

    return (-F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]).cast("int")


def with_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without gathering a shard in one task.

    Rows are numbered inside (shard, part), where a part is one task's rows,
    and the parts' counts give each part its first slot.
    """
    parts = stage(placed.withColumn("_row", F.monotonically_increasing_id()), "shard_rows")
    part = F.shiftright("_row", 33)
    rows = parts.withColumn("_part", part)
    first = (rows.groupBy(shard, "_part").count()
                 .withColumn("_first", F.sum("count").over(Window.partitionBy(shard).orderBy("_part")) - F.col("count"))
                 .drop("count"))
    inside = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row")) - 1
    return (rows.withColumn("_inside", inside).join(first, [shard, "_part"])
                .withColumn("slot", (F.col("_first") + F.col("_inside")).cast("long"))
                .drop("_row", "_part", "_first", "_inside"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Each document's size, text checksum, shard, slot, and the shard it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    placed = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
