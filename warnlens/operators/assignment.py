"""Topic assignment against centroids: nearest centroid, similarity table, centroids, outliers, renumbering.

Centroids come from a model (a frozen bundle or the centroids of a trained
assignment); they are bounded by the number of topics and travel to tasks as
literals, so every similarity is a per-row JVM expression over the comment's
vector, computed once per (comment, topic) inside one projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even
from warnlens.functions.vectors import NORM_FLOOR, dot, norm, repeated
from warnlens.operators.term_batches import slices

OUTLIER = -1


class Centroids:
    """Topic ids (ascending), centroid vectors and labels held as plan literals."""

    def __init__(self, topic_ids: list[int], vectors: list[list[float]], labels: list[str] | None = None):
        order = sorted(range(len(topic_ids)), key=lambda i: topic_ids[i])
        self.topic_ids = [int(topic_ids[i]) for i in order]
        self.vectors = [[float(x) for x in vectors[i]] for i in order]
        self.labels = [labels[i] for i in order] if labels is not None else None
        self.norms = [math.sqrt(sum(x * x for x in v)) for v in self.vectors]

    @classmethod
    def from_bundle(cls, bundle) -> "Centroids":
        return cls(bundle.topic_ids, bundle.centroids, bundle.labels)

    @classmethod
    def from_frame(cls, df: DataFrame, topic_col: str = "topic_id", vec_col: str = "centroid") -> "Centroids":
        rows = df.select(topic_col, vec_col).collect()
        return cls([r[0] for r in rows], [list(r[1]) for r in rows])

    def similarity_structs(self, emb: Column) -> Column:
        """array<struct<sim, neg_id, idx>> of cosines of emb to every centroid (null for a zero centroid)."""
        e_norm = F.greatest(norm(emb), F.lit(NORM_FLOOR))
        vecs = F.lit(self.vectors)
        norms = F.lit(self.norms)
        ids = F.lit(self.topic_ids)
        return F.transform(repeated(e_norm, F.lit(len(self.topic_ids))), lambda en, i: F.struct(
            (dot(emb, F.get(vecs, i)) / (en * F.nullif(F.get(norms, i), F.lit(0.0)))).alias("sim"),
            (-F.get(ids, i)).alias("neg_id"),
            i.alias("idx")))

    def nearest(self, emb: Column) -> Column:
        """struct(topic_id, similarity, idx): highest cosine, lowest topic id on ties."""
        best = F.array_max(self.similarity_structs(emb))
        return F.struct((-best["neg_id"]).alias("topic_id"), best["sim"].alias("similarity"),
                        best["idx"].alias("idx"))

    def nearest_rows(self, embeddings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """(idx, similarity) as ``nearest`` finds them, for a whole batch of vectors.

        A vector without a cosine gets the first topic and no similarity.
        """
        centroids, lengths = np.array(self.vectors), np.array(self.norms)
        width = centroids.shape[1]
        whole = pc.equal(pc.fill_null(pc.list_value_length(embeddings), -1), width).to_numpy(zero_copy_only=False)
        flat = embeddings.filter(pa.array(whole)).flatten()
        x = pc.fill_null(flat, 0).to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
        valid = flat.is_valid().to_numpy(zero_copy_only=False).reshape(-1, width).all(axis=1)
        # Summed value by value, so that equal centroids have equal cosines and the lowest id wins.
        dots, squares = np.zeros((len(x), len(centroids))), np.zeros(len(x))
        for i in range(width):
            dots += x[:, i, None] * centroids[:, i]
            squares += x[:, i] * x[:, i]
        scale = np.maximum(np.sqrt(squares), NORM_FLOOR)[:, None] * np.where(lengths > 0, lengths, 1.0)
        cosines = np.where(lengths > 0, dots / scale, -np.inf)
        best = cosines.argmax(axis=1)
        top = cosines[np.arange(len(x)), best]
        idx, similarity, known = np.zeros(len(embeddings), np.int32), np.zeros(len(embeddings)), np.zeros(len(embeddings), bool)
        idx[whole], similarity[whole], known[whole] = np.where(valid, best, 0), top, valid & (top != -np.inf)
        return idx, pa.array(similarity, mask=~known)

    def direct_limits(self) -> list[float]:
        """Per topic the least cosine of a direct member: that of half the angle to the nearest other centroid.

        Within it no other centroid can be nearer, so a vector is a direct member of one topic or of none.
        """
        units = [[x / n for x in v] if n else v for v, n in zip(self.vectors, self.norms, strict=True)]
        nearest = [max((sum(x * y for x, y in zip(a, b, strict=True)) for j, b in enumerate(units) if j != i),
                       default=-1.0) for i, a in enumerate(units)]
        return [math.sqrt(min(max((1 + c) / 2, 0.0), 1.0)) for c in nearest]

    def is_direct(self, best: Column) -> Column:
        """Whether a ``nearest`` result lies within its topic's direct limit."""
        return F.coalesce(best["similarity"] >= F.get(F.lit(self.direct_limits()), best["idx"]), F.lit(False))

    def label_at(self, idx: Column) -> Column:
        return F.get(F.lit(self.labels), idx)


def assign_nearest(vectors: DataFrame, centroids: Centroids, vec_col: str = "embedding",
                   assignment: str = "nearest_centroid") -> DataFrame:
    """comment_id, topic_id, topic_label, topic_assignment, topic_similarity (4 digits)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            idx, similarity = centroids.nearest_rows(batch.column(vec_col))
            yield pa.record_batch([batch.column("comment_id"), pa.array(idx), similarity], ["comment_id", "idx", "similarity"])

    best = vectors.select("comment_id", vec_col).mapInArrow(assign, "comment_id long, idx int, similarity double")
    label = centroids.label_at(F.col("idx")) if centroids.labels is not None else F.lit(None).cast("string")
    return best.select("comment_id", F.get(F.lit(centroids.topic_ids), F.col("idx")).alias("topic_id"),
                       label.alias("topic_label"), F.lit(assignment).alias("topic_assignment"),
                       round_even(F.col("similarity"), 4).alias("topic_similarity"))


def similarity_table(vectors: DataFrame, centroids: Centroids, vec_col: str = "embedding") -> DataFrame:
    """One row per (comment, topic) with the cosine rounded to 4 digits; null for a zero centroid."""
    sims = vectors.select("comment_id", F.explode(centroids.similarity_structs(F.col(vec_col))).alias("_s"))
    return sims.select("comment_id", (-F.col("_s.neg_id")).cast("int").alias("topic_id"),
                       round_even(F.col("_s.sim"), 4).alias("similarity"))


def topic_centroids(assigned: DataFrame, vec_col: str = "embedding", topic_col: str = "topic_id") -> DataFrame:
    """Per topic: member count and the element-wise mean of members' vectors (double)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            topics = batch.column(topic_col).dictionary_encode(null_encoding="encode")
            topic, n = topics.indices.to_numpy(), len(topics.dictionary)
            lengths = pc.fill_null(pc.list_value_length(batch.column(vec_col)), 0).to_numpy()
            x, width = batch.column(vec_col).flatten(), int(lengths.max(initial=0))
            pos = np.arange(len(x)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            cell, valid = np.repeat(topic, lengths) * width + pos, x.is_valid().to_numpy(zero_copy_only=False)
            total = np.bincount(cell[valid], x.drop_null().to_numpy(zero_copy_only=False), n * width)
            found = np.bincount(cell[valid], minlength=n * width)
            of, at = np.divmod(np.unique(cell), max(width, 1))
            used = of * width + at
            # Position -1 holds the number of members.
            yield pa.record_batch(
                [topics.dictionary.take(pa.array(np.concatenate([np.arange(n), of]))),
                 pa.array(np.concatenate([np.full(n, -1), at]), pa.int32()), pa.array(np.concatenate([np.zeros(n), total[used]])),
                 pa.array(np.concatenate([np.bincount(topic, minlength=n), found[used]]))], [topic_col, "pos", "total", "n"])

    kind = assigned.schema[topic_col].dataType.simpleString()
    cells = (assigned.select(topic_col, vec_col).mapInArrow(add_up, f"{topic_col} {kind}, pos int, total double, n long")
                     .groupBy(topic_col, "pos").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    value = F.when(F.col("pos") >= 0, F.struct("pos", F.try_divide("total", "n").alias("mean")))
    return (cells.groupBy(topic_col)
                 .agg(F.max(F.when(F.col("pos") < 0, F.col("n"))).alias("size"), F.array_sort(F.collect_list(value)).alias("_c"))
                 .filter(F.size("_c") > 0)
                 .select(topic_col, "size", F.transform(F.col("_c"), lambda s: s["mean"]).alias("centroid")))


def mark_outliers(assigned: DataFrame, condition: Column) -> DataFrame:
    return assigned.withColumn("topic_id", F.when(condition, F.lit(OUTLIER)).otherwise(F.col("topic_id")))


def reassign_outliers(assigned: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Outliers (-1) move to the most similar centroid of the non-outlier members; best cosine <= 0 stays -1.

    Centroids are those of the assignment before any move.
    """
    members = assigned.filter(F.col("topic_id") != OUTLIER)
    cents = Centroids.from_frame(topic_centroids(members, vec_col))
    if not cents.topic_ids:
        return assigned.withColumn("reassigned", F.lit(False))
    best = F.when(F.col("topic_id") == OUTLIER, cents.nearest(F.col(vec_col)))
    return (assigned.withColumn("_best", best)
                    .withColumn("reassigned", F.coalesce(F.col("_best.similarity") > 0, F.lit(False)))
                    .withColumn("topic_id", F.when(F.col("reassigned"), F.col("_best.topic_id"))
                                             .otherwise(F.col("topic_id")))
                    .drop("_best"))


def outlier_counts(assigned: DataFrame) -> DataFrame:
    return assigned.agg(
        F.count_if(F.col("topic_id") == OUTLIER).alias("outliers"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("topic_id") != OUTLIER, F.col("topic_id"))).alias("topics"))


def renumber_by_size(assigned: DataFrame) -> DataFrame:
    """Per old topic id: size and new id 0.. by falling size (ties by old id); -1 stays -1.

    The window runs over the per-topic counts, one row per topic.
    """
    sizes = assigned.groupBy("topic_id").agg(F.count(F.lit(1)).alias("size"))
    order = Window.partitionBy((F.col("topic_id") == OUTLIER).alias("_noise")).orderBy(
        F.col("size").desc(), F.col("topic_id"))
    return sizes.select("topic_id", "size",
                        F.when(F.col("topic_id") == OUTLIER, F.lit(OUTLIER))
                         .otherwise(F.row_number().over(order) - 1).cast("int").alias("new_topic_id"))


def topic_ids_in_use(assigned: DataFrame) -> DataFrame:
    ids = assigned.select("topic_id").distinct()
    real = assigned.filter(F.col("topic_id") != OUTLIER).select(F.count_distinct("topic_id")).scalar()
    return ids.select("topic_id", real.alias("real_topics")).orderBy("topic_id")
