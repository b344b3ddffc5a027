"""The embedding cache: picking a comment's usable vector, cache health, refresh list and merges.

A cached vector is usable for a comment when it is the comment's latest row
for the backend, has exactly ``EMBEDDING_DIM`` values and was made from the
comment's current text (its ``text_sha256`` equals the SHA-256 of that text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnlens.functions.text import sha256_hex
from warnlens.functions.vectors import is_all_zero

EMBEDDING_DIM = 32


def latest_vectors(vectors: DataFrame, backend: str) -> DataFrame:
    """(comment_id, text_sha256, embedding, embedded_at): latest row per comment for one backend."""
    return (vectors.filter(F.col("backend") == backend)
                   .groupBy("comment_id")
                   .agg(F.max_by(F.struct("text_sha256", "embedding", "embedded_at"), F.col("embedded_at"))
                        .alias("_v"))
                   .select("comment_id", "_v.text_sha256", "_v.embedding", "_v.embedded_at"))


def vector_status(found: Column, embedding: Column, cached_hash: Column, text: Column) -> Column:
    """missing / corrupt / stale / usable, checked in that order on the latest row."""
    return (F.when(~found, F.lit("missing"))
            .when(embedding.isNull() | (F.size(embedding) != EMBEDDING_DIM), F.lit("corrupt"))
            .when(cached_hash != sha256_hex(text), F.lit("stale"))
            .otherwise(F.lit("usable")))


def classify_cache(comments: DataFrame, vectors: DataFrame, backend: str) -> DataFrame:
    """Every validated comment with its cache status for the backend and the cached embedding."""
    latest = latest_vectors(vectors, backend).withColumn("_found", F.lit(True))
    joined = comments.select("comment_id", "warning_signal_comment").join(latest, "comment_id", "left")
    status = vector_status(F.col("_found").isNotNull(), F.col("embedding"), F.col("text_sha256"),
                           F.col("warning_signal_comment"))
    return joined.select("comment_id", status.alias("status"), "embedding", "embedded_at")


def usable_vectors(comments: DataFrame, vectors: DataFrame, backend: str,
                   drop_zero: bool = False) -> DataFrame:
    """(comment_id, embedding) for comments with a usable vector; optionally without all-zero ones."""
    latest = latest_vectors(vectors, backend)
    joined = comments.select("comment_id", "warning_signal_comment").join(latest, "comment_id", "inner")
    ok = (F.col("embedding").isNotNull() & (F.size(F.col("embedding")) == EMBEDDING_DIM)
          & (F.col("text_sha256") == sha256_hex(F.col("warning_signal_comment"))))
    if drop_zero:
        ok = ok & ~is_all_zero(F.col("embedding"))
    return joined.filter(ok).select("comment_id", "embedding")


def refresh_list(comments: DataFrame, vectors: DataFrame, backend: str = "svd32",
                 force: bool = False) -> DataFrame:
    """Validated comments an incremental embedding run must embed, with the reason."""
    if force:
        return comments.select("comment_id", F.lit("forced").alias("reason"))
    classified = classify_cache(comments, vectors, backend)
    return classified.filter(F.col("status") != "usable").select("comment_id", F.col("status").alias("reason"))


def cache_health(comments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per backend: usable / missing / corrupt / stale counts over validated comments, zero vectors,
    orphan rows and repeated rows."""
    ids = comments.select("comment_id", "warning_signal_comment")
    validated = ids.select(F.count(F.lit(1))).scalar()
    latest = (vectors.groupBy("backend", "comment_id")
                     .agg(F.max_by(F.struct("text_sha256", "embedding"), F.col("embedded_at")).alias("_v"))
                     .select("backend", "comment_id", "_v.text_sha256", "_v.embedding"))
    status = vector_status(F.lit(True), F.col("embedding"), F.col("text_sha256"), F.col("warning_signal_comment"))
    found = (latest.join(ids, "comment_id", "inner")
                   .select("backend", status.alias("status"), "embedding")
                   .groupBy("backend")
                   .agg(F.count_if(F.col("status") == "usable").alias("usable"),
                        F.count_if(F.col("status") == "corrupt").alias("corrupt"),
                        F.count_if(F.col("status") == "stale").alias("stale"),
                        F.count_if((F.col("status") == "usable") & is_all_zero(F.col("embedding")))
                         .alias("zero_vectors")))
    orphans = (vectors.join(ids.select("comment_id"), "comment_id", "left_anti")
                      .groupBy("backend").agg(F.count(F.lit(1)).alias("orphan_rows")))
    totals = vectors.groupBy("backend").agg(F.count(F.lit(1)).alias("_rows"))
    distinct_rows = vectors.dropDuplicates().groupBy("backend").agg(F.count(F.lit(1)).alias("_distinct"))
    out = (totals.join(distinct_rows, "backend", "left")
                 .join(found, "backend", "left")
                 .join(orphans, "backend", "left"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    found_total = z("usable") + z("corrupt") + z("stale")
    return out.select(
        "backend", validated.cast("long").alias("validated"), z("usable").alias("usable"),
        (validated - found_total).cast("long").alias("missing"), z("corrupt").alias("corrupt"),
        z("stale").alias("stale"), z("zero_vectors").alias("zero_vectors"), z("orphan_rows").alias("orphan_rows"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("repeat_rows"))


CACHE_COLUMNS = ["backend", "text_sha256", "embedding", "embedded_at", "comment_id"]


def well_formed_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("embedding").isNotNull() & (F.size(F.col("embedding")) == EMBEDDING_DIM))


def merge_cache(stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge a vector delivery into the cache keyed by (backend, text_sha256).

    The delivery's best row per key (latest embedded_at, then lowest comment_id)
    replaces the stored entry only when it is strictly later.
    """
    best = (well_formed_vectors(delivery)
            .groupBy("backend", "text_sha256")
            .agg(F.max_by(F.struct("embedding", "embedded_at", "comment_id"),
                          F.struct(F.col("embedded_at"), (-F.col("comment_id")).alias("_c"))).alias("_v"))
            .select("backend", "text_sha256", "_v.embedding", "_v.embedded_at", "_v.comment_id")
            .withColumn("_stored", F.lit(False)))
    if stored is not None:
        best = stored.select(*CACHE_COLUMNS).withColumn("_stored", F.lit(True)).unionByName(best)
    return (best.groupBy("backend", "text_sha256")
                .agg(F.max_by(F.struct("embedding", "embedded_at", "comment_id"),
                              F.struct("embedded_at", "_stored")).alias("_v"))
                .select("backend", "text_sha256", "_v.embedding", "_v.embedded_at", "_v.comment_id"))
