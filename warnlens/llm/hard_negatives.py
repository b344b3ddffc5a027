"""Hard negatives of anchor vectors, found by threshold joins with norm bounds.

Anchors are searched against all rows in blocks of bounded size.  A search has
windows: the best few rows of an anchor whose score lies between two limits.  It
starts with high thresholds.  In each task, rows are indexed by dimension, the
dimensions with the greatest sums of squares first.  A row's last dimensions
stay out of the index if the norms of what is left prove that they add little.
Partial scores from the index, plus the greatest score that the rest allows,
drop nearly all pairs; only the others are scored in full.  Windows that found
too few rows are searched again with a lower threshold until they are full or
their lower limit is reached, so nothing is missed.

The same search first finds an anchor's positives, the best rows of its own
label, and then for each positive the best rows of other labels that score
slightly less.

Defined results: rows with a null label, a null vector or a null or non-finite
component take no part; where vectors differ in length, the shorter one counts
as filled up with zeros; equal scores go by the smaller vec_id; repeated rows are
rows of their own; an empty table gives no rows.  Scores are exact up to 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnlens.llm.common import per_batch, stage
from warnlens.llm.sharding import with_slots

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Negatives score at least this many hundredths of their positive.
LEAST = 80
#: Anchors searched at once; so many vectors pass through the Spark driver together.
BLOCK = 20_000
#: Anchors that one batch of rows is compared with at once.
SLICE = 512
CHUNK = 8
#: Dimensions stay out of the index once they can add no more than this share of a threshold.
SLACK = 0.25
#: Thresholds of the search's rounds, as shares of the greatest score that is expected.
LEVELS = (0.9, 0.7, 0.5, 0.35, 0.2, 0.0, -math.inf)


def usable_rows(vectors: DataFrame, scale: float) -> DataFrame:
    """(row, vec_id, label, vector) of rows that take part, with components as whole numbers."""
    v = F.col("embedding")
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.filter(F.col("label").isNotNull() & v.isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label",
        whole.alias("vector"), "anchor")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def rest_norms(x: np.ndarray) -> np.ndarray:
    """Norms of what follows each chunk of dimensions: column k without the first k chunks, the last one zero."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], CHUNK), axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([rest, np.zeros((len(x), 1))]))


def scored_pairs(x: np.ndarray, anchors: np.ndarray, least: np.ndarray,
                 allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all allowed pairs whose inner product reaches the anchor's least score."""
    chunks = [slice(k, k + CHUNK) for k in range(0, x.shape[1], CHUNK)]
    rows_rest, anchors_rest = rest_norms(x), rest_norms(anchors)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(least[:, None] > 0, anchors_rest / (SLACK * least[:, None]), math.inf).max(axis=0)
    reach[-1] = 0
    # A row is indexed up to the first chunk after which the rest adds too little to any anchor.
    indexed = (np.where(rows_rest > 0, rows_rest, 1e-300) * reach < 1).argmax(axis=1)
    order = np.argsort(-indexed, kind="stable")
    partial = np.zeros((len(anchors), len(x)))
    for k, chunk in enumerate(chunks):
        posting = order[:np.count_nonzero(indexed > k)]
        if not len(posting):
            break
        partial[:, :len(posting)] += anchors[:, chunk] @ x[posting, chunk].T
    rest = anchors_rest[:, indexed[order]] * rows_rest[order, indexed[order]]
    # Bounds carry rounding errors, scores don't.
    near = (partial + rest * (1 + 1e-9) >= least[:, None]) & allowed[:, order]
    anchor, place = np.nonzero(near)
    score, row = partial[anchor, place], order[place]
    for k, chunk in enumerate(chunks):
        open_pairs = np.flatnonzero(indexed[row] <= k)
        for part in np.array_split(open_pairs, len(open_pairs) // 100_000 + 1):
            score[part] += np.einsum("ij,ij->i", anchors[anchor[part], chunk], x[row[part], chunk])
        # Pairs that what is left can't lift to the threshold go at once.
        kept = score + anchors_rest[anchor, np.maximum(k + 1, indexed[row])] * rows_rest[
            row, np.maximum(k + 1, indexed[row])] * (1 + 1e-9) >= least[anchor]
        anchor, row, score = anchor[kept], row[kept], score[kept]
    return anchor, row, score


def fill_windows(rows: DataFrame, anchors: pd.DataFrame, windows: pd.DataFrame, same: bool, size: int) -> list[DataFrame]:
    """(window, rank, vec_id, score): the best ``size`` rows of each window, in parts by round.

    anchors: row, label, vector.  windows: anchor (its place there), top, low and high; scores lie between low and
    high, and top is the greatest score expected.  ``same`` asks for rows of the anchor's label, else of all others.
    """
    vectors = np.stack(anchors["vector"].to_list())
    width = vectors.shape[1]
    dims = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
    own, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
    found = []
    for level in LEVELS:
        if windows.empty:
            break
        least = np.maximum(windows["low"], windows["top"] * level if level > -math.inf else level)
        now = windows.assign(least=least).sort_values("anchor")
        asked, first, many = np.unique(now["anchor"].to_numpy(), return_index=True, return_counts=True)
        lowest = np.minimum.reduceat(now["least"].to_numpy(), first)
        search = (asked, first, many, lowest, now.index.to_numpy(), now["least"].to_numpy(), now["high"].to_numpy(),
                  now["low"].to_numpy())

        def compare(batch: pa.RecordBatch, search: tuple = search) -> pa.RecordBatch:
            asked, first, many, lowest, names, least, high, low = search
            x = matrix(batch.column("vector"), width)[:, dims]
            ids, row, label = (batch.column(c).to_numpy() for c in ("vec_id", "row", "label"))
            out = []
            for a in range(0, len(asked), SLICE):
                some = asked[a:a + SLICE]
                allowed = ((labels[some][:, None] == label) == same) & (own[some][:, None] != row)
                anchor, near, score = scored_pairs(x, vectors[some][:, dims], lowest[a:a + SLICE], allowed)
                times = many[a:a + SLICE][anchor]
                start = np.repeat(first[a:a + SLICE][anchor] - np.cumsum(times) + times, times)
                window, near, score = start + np.arange(len(start)), np.repeat(near, times), np.repeat(score, times)
                inside = (score >= least[window]) & (score <= high[window])
                window, near, score = window[inside], near[inside], score[inside]
                order = np.lexsort((ids[near], -score, window))
                window, near, score = window[order], near[order], score[order]
                best = np.arange(len(window)) - np.searchsorted(window, window) < size
                out.append((names[window[best]], ids[near[best]], score[best], (least <= low)[window[best]]))
            names_, ids_, scores, last = map(np.concatenate, zip(*out))
            return pa.record_batch([pa.array(names_), pa.array(ids_), pa.array(scores.astype(np.int64)), pa.array(last)],
                                   ["window", "vec_id", "score", "last"])

        hits = rows.mapInArrow(per_batch(compare), "window long, vec_id long, score long, last boolean")
        ranked = hits.withColumn("rank", F.row_number().over(
            Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))).filter(F.col("rank") <= size)
        best = stage(ranked.withColumn("found", F.count("*").over(Window.partitionBy("window"))), "window_rows")
        full = best.filter(F.col("found") == size).select("window").distinct().toPandas()["window"]
        found.append(best.filter((F.col("found") == size) | F.col("last")).select("window", "rank", "vec_id", "score"))
        windows = windows[~windows.index.isin(full) & (least > windows["low"])]
    return found


def mine_block(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, least: int) -> list[DataFrame]:
    """The negatives of one block of anchors."""
    squares = np.array([float(v @ v) for v in anchors["vector"]])
    own = pd.DataFrame({"anchor": np.arange(len(anchors)), "top": squares, "low": -math.inf, "high": math.inf})
    near = pd.concat([part.toPandas() for part in fill_windows(rows, anchors, own, True, positives)], ignore_index=True)
    near = near[near["score"] >= 0].reset_index(drop=True)  # below zero, no score is both lower and near
    if near.empty:
        return []
    score = near["score"].astype(float)
    windows = pd.DataFrame({"anchor": near["window"].astype(np.int64), "top": score, "high": score,
                            "low": (-(-near["score"] * least // 100)).astype(float)})
    names = rows.sparkSession.createDataFrame(pd.DataFrame({
        "window": np.arange(len(near)), "anchor_id": anchors["vec_id"].to_numpy()[near["window"]],
        "positive_id": near["vec_id"], "positive_score": near["score"]}))
    return [part.join(names, "window").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score"))
            for part in fill_windows(rows, anchors, windows, False, negatives)]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, scale: float = SCALE) -> DataFrame:
    """Negatives for each anchor and each of its best positives.

    vectors: vec_id, label and embedding.  The score of two rows is the inner
    product of their components times ``scale``, rounded down.  Negatives have
    another label than the anchor and score from ``least`` hundredths of the
    positive's score up to all of it.
    """
    rows = stage(usable_rows(vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias(
        "anchor")), scale), "scaled_vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = stage(with_slots(rows.filter("anchor").withColumn("all", F.lit(0)), "all"), "anchors")
    parts = []
    for start in range(0, anchors.count() if width else 0, BLOCK):
        block = anchors.filter(F.col("slot").between(start, start + BLOCK - 1)).select(
            "row", "vec_id", "label", "vector").toPandas()
        block["vector"] = [np.pad(np.asarray(v, float), (0, width - len(v))) for v in block["vector"]]
        parts += mine_block(rows.select("row", "vec_id", "label", "vector"), block, positives, negatives, least)
    found = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in parts:
        found = found.union(part)
    return found
