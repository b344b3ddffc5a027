"""Mixing sources to target weights by fitting whole documents into a budget of words.

All sources share a budget by weight.  A source's target stops at MOST times its
size, and what it leaves over goes to the others.  The target is met by reading
the source a whole number of times and then once more in part.  For that part,
documents are counted by exact length.  Every length gives its share, so the
part is as long-winded as the source; the last POOL words are found by
bounded-knapsack dynamic programming over the lengths still left.  Then as many
documents of each length as the plan says are chosen by a seeded hash.

Only counts by source and length meet in one task, so its size follows the
variety of lengths, not the number of documents.

Defined results: a null text has no words; null is a source like any other and
comes last; documents without words are never taken; repeated rows are documents
of their own; an empty table gives no rows.  Texts are counted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import stage, table
from warnlens.llm.sharding import with_slots

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2
#: Words of a source's budget that the exact search fits.
POOL = 1 << 15
SEED = 42


def with_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Add place and target to sources (source, source_size): their share by weight, at most MOST times their size.

    Weights are dealt in the order of the sources' names and repeat.
    """
    named = with_slots(sizes.orderBy(F.asc_nulls_last("source")).withColumn("all", F.lit(0)), "all")
    weight = F.get(F.lit([float(w) for w in weights]), (F.col("slot") % len(weights)).cast("int"))
    rows = stage(named.select("source", "source_size", F.col("slot").alias("place"), weight.alias("weight")),
                 "weighted_sources")
    most = F.col("source_size") * float(MOST)
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        # The level only rises, as full sources leave words over, so each round fills more of them or is the last.
        over = F.col("weight") * level >= most
        left = rows.agg(F.count_if(over).alias("full"), F.sum(F.when(over, most).otherwise(0.0)).alias("words"),
                        F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if left["full"] == full or not left["weight"]:
            return rows.withColumn("target", F.least(F.col("weight") * level, most)).drop("weight")
        full, level = left["full"], (total - left["words"]) / left["weight"]


def fill(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take so that their words come near the budget."""
    words = float(lengths @ counts)
    taken = np.zeros(len(lengths), np.int64)
    if not words or budget <= 0:
        return taken
    share, carried = max(0.0, budget - POOL) / words, 0.0
    for i in np.argsort(-lengths):
        # What a length can't take is left to the next shorter one.
        wanted = carried + share * counts[i] * lengths[i]
        taken[i] = min(counts[i], wanted // lengths[i])
        carried = wanted - taken[i] * lengths[i]
    return taken + nearest_sum(lengths, counts - taken, budget - float(lengths @ taken))


def nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """Bounded knapsack: how many of each length make the sum that is nearest to the budget."""
    goal = round(budget)
    parts = []  # counts as sums of powers of two, so that a common length costs few steps
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, power = min(count, 2 * goal // length), 1
        while count > 0:
            parts.append((i, min(power, count)))
            count -= power
            power *= 2
    np.random.default_rng(SEED).shuffle(parts)
    reached = np.zeros(2 * goal + 1, bool)
    reached[0] = True
    last = np.zeros(2 * goal + 1, np.int32)  # the part that reached a sum first
    for k, (i, many) in enumerate(parts):
        step = int(lengths[i] * many)
        if reached[goal]:
            break
        if step <= 2 * goal:
            new = reached[:-step] & ~reached[step:]
            last[step:][new] = k
            reached[step:] |= new
    sums = np.flatnonzero(reached)
    total, taken = int(sums[np.abs(sums - budget).argmin()]), np.zeros(len(lengths), np.int64)
    while total:
        i, many = parts[last[total]]
        taken[i] += many
        total -= int(lengths[i] * many)
    return taken


def plan_source(group: pd.DataFrame) -> pd.DataFrame:
    """For each length of one source, how often all its documents are read and how many are read once more."""
    target, size = group["target"].iloc[0], group["source_size"].iloc[0]
    times = min(MOST, int(target // size))
    more = fill(group["size"].to_numpy(), group["count"].to_numpy(), target - times * size if times < MOST else 0.0)
    return pd.DataFrame({"place": group["place"], "size": group["size"], "times": times, "more": more})


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for documents (doc_id, source, text).

    ``taken`` counts the words that the mix takes of a document: its size times how often it is read.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = stage(documents.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")),
                  "document_sizes")
    sources = stage(with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share),
                    "source_targets")
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "place")
    lengths = placed.filter("size > 0").groupBy("place", "source_size", "target", "size").count()
    plan = stage(lengths.groupBy("place").applyInPandas(plan_source, "place long, size long, times int, more long"),
                 "length_plan")
    planned = placed.join(plan, ["place", "size"], "left").withColumn("length", F.struct("place", "size"))
    # Within a length, slots follow the order of the hash over all tasks.
    ranked = with_slots(planned.orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id"), "length")
    taken = F.col("size") * (F.col("times") + (F.col("slot") < F.col("more")).cast("int"))
    return ranked.select("doc_id", "source", "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a weighted mix of their sources takes of them."""
    return mix_sources(table(spark, data_dir, "documents"))
