"""Frozen topic bundles: load one for scoring, save a trained one.

A bundle is a model, bounded by its number of topics, not by the data.  It is
read once per job on the driver and shipped to every task
as a literal inside the plan, so scoring a comment against all centroids is a
per-row expression with no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.sources.tables import TOPIC_BUNDLE


@dataclass
class Bundle:
    bundle_id: int
    embedding_backend: str
    topic_ids: list[int]
    labels: list[str]
    keywords: list[list[str]]
    centroids: list[list[float]]
    train_sizes: list[int]
    created_at: object = None
    seed: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def norms(self) -> list[float]:
        return [math.sqrt(sum(float(x) * float(x) for x in c)) for c in self.centroids]

    def centroid_literal(self) -> Column:
        return F.lit([[float(x) for x in c] for c in self.centroids])

    def topic_id_literal(self) -> Column:
        return F.lit([int(t) for t in self.topic_ids])

    def norm_literal(self) -> Column:
        return F.lit(self.norms)

    def label_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.topic_ids, self.labels))
        return spark.createDataFrame(rows, "topic_id int, topic_label string")

    def keyword_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, [k for k in kws if k]) for t, kws in zip(self.topic_ids, self.keywords)]
        return spark.createDataFrame(rows, "topic_id int, keywords array<string>")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per topic: ids, label, non-empty keywords, centroid, its length, train size."""
        rows = [(self.bundle_id, self.embedding_backend, t, lab, [k for k in kws if k], [float(x) for x in c],
                 n, size)
                for t, lab, kws, c, n, size in zip(self.topic_ids, self.labels, self.keywords, self.centroids,
                                                   self.norms, self.train_sizes)]
        return spark.createDataFrame(
            rows, "bundle_id bigint, embedding_backend string, topic_id int, topic_label string, "
                  "keywords array<string>, centroid array<float>, centroid_norm double, train_size bigint")


def choose_bundle_id(bundles: DataFrame, bundle_id: int | None = None) -> int:
    """The requested bundle (failing if absent) or the newest by created_at, ties to the higher id."""
    ids = bundles.groupBy("bundle_id").agg(F.max("created_at").alias("created_at"))
    known = {r.bundle_id: r.created_at for r in ids.collect()}
    if bundle_id is not None:
        if bundle_id not in known:
            raise ValueError(f"bundle_id {bundle_id} does not exist")
        return bundle_id
    if not known:
        raise ValueError("topic_bundle holds no bundle")
    return max(known, key=lambda b: (known[b], b))


def load_bundle(bundles: DataFrame, bundle_id: int | None = None) -> Bundle:
    """Read one bundle to the driver once; topics sorted by id."""
    chosen = choose_bundle_id(bundles, bundle_id)
    topics = bundles.filter(F.col("bundle_id") == chosen).dropDuplicates(["bundle_id", "topic_id"])
    rows = sorted(topics.collect(), key=lambda r: r.topic_id)
    return Bundle(
        bundle_id=int(chosen),
        embedding_backend=rows[0].embedding_backend,
        topic_ids=[r.topic_id for r in rows],
        labels=[r.topic_label for r in rows],
        keywords=[list(r.keywords or []) for r in rows],
        centroids=[list(r.centroid) for r in rows],
        train_sizes=[r.train_size for r in rows],
        created_at=rows[0].created_at,
    )


def bundle_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Bundle as rows in the topic_bundle layout, for writing."""
    rows = [(bundle.bundle_id, bundle.embedding_backend, t, lab, kws, [float(x) for x in c], size,
             bundle.created_at)
            for t, lab, kws, c, size in zip(bundle.topic_ids, bundle.labels, bundle.keywords, bundle.centroids,
                                            bundle.train_sizes)]
    return spark.createDataFrame(rows, TOPIC_BUNDLE)


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write the bundle as parquet tables: topics (topic_bundle layout) and a one-row config."""
    bundle_table(spark, bundle).coalesce(1).write.mode("overwrite").parquet(f"{path}/topics")
    config = [(bundle.bundle_id, bundle.embedding_backend, bundle.seed, list(bundle.topic_ids))]
    (spark.createDataFrame(config, "bundle_id bigint, embedding_backend string, seed int, topic_ids array<int>")
          .write.mode("overwrite").parquet(f"{path}/config"))


def read_saved_bundle(spark: SparkSession, path: str) -> Bundle:
    topics = spark.read.schema(TOPIC_BUNDLE).parquet(f"{path}/topics")
    bundle = load_bundle(topics)
    config = spark.read.parquet(f"{path}/config").collect()
    if config:
        bundle.seed = config[0].seed
    return bundle
