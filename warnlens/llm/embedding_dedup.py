"""Near-duplicate embeddings through an approximate neighbour graph refined by NN-descent.

Equal vectors form one weighted class.  Each class starts with its nearest
neighbours from cells of random hyperplanes, and near-duplicates join into
components.  Then every class looks at the neighbours of its neighbours and at
new cells.

A list of fixed length would fill up with near-duplicates that are already
known and hide others.  So lists have room for the nearest classes inside the
own component and as many outside it.  Rounds go on until no list holds a
near-duplicate outside.  Then all pairs of each component are compared, part
against part, and samples of vectors are compared with all others to measure which
share of a vector's links was found.  Each order of size of a vector's links is
judged by itself, so a large group doesn't hide losses in small ones; below the
wanted recall further rounds follow.

Defined results: a null, zero or non-finite vector links with nothing; vectors
only link with others of their length; repeated rows are vectors of their own,
and so are repeated keys; an empty table gives no rows.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import components, per_batch, stage, table

SIMILARITY = 0.95
NEIGHBOURS = 6
TABLES = 8
#: Share of pairs at the least similarity that may have no cell in common in one round.
APART = 0.01
CELL = 200
PART = 500
RECALL = 0.98
#: Vectors, for each order of size of their links, that the audit compares with all others.
AUDITED = 300

#: A pair of classes with the component of each.
LINK = "row long, component long, other long, home long, similarity double"


def usable(vectors: DataFrame) -> list[DataFrame]:
    """(row, unit) for each length of vector: rows whose vector has a direction, with it as packed doubles."""
    v = F.col("embedding")
    finite = vectors.filter(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                            & F.exists(v, lambda x: x != 0))
    sizes = sorted(r[0] for r in finite.select(F.size(v)).distinct().collect())

    def unit(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column("embedding").flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)  # else the squares of very large or small values are lost
        x = x / np.linalg.norm(x, axis=1, keepdims=True) + 0.0  # no -0.0, so that equal vectors have equal bytes
        return pa.record_batch([batch.column("row"), pa.array([r.tobytes() for r in x], pa.binary())], ["row", "unit"])

    return [stage(finite.filter(F.size(v) == size).select("row", "embedding").mapInArrow(
        per_batch(unit), "row long, unit binary"), "unit_vectors") for size in sizes]


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(values)).reshape(len(values), -1)


def best(links: DataFrame, k: int) -> DataFrame:
    """Each row's k most similar partners inside its component and k outside it, taking links both ways."""
    both = links.union(links.select("other", "home", "row", "component", "similarity"))
    # A vector that is near to very many keeps, before lists are gathered, one partner for each of a few hash values.
    spread = both.groupBy("row", "component", (F.col("component") == F.col("home")).alias("inside"),
                          F.pmod(F.xxhash64("other"), F.lit(8 * k)).alias("bin")).agg(
        F.max(F.struct("similarity", "other", "home")).alias("near"))
    ordered = F.slice(F.sort_array(F.collect_list("near"), asc=False), 1, k)
    return spread.groupBy("row", "component", "inside").agg(ordered.alias("others")).select(
        "row", "component", F.explode("others").alias("near")).select(
        "row", "component", "near.other", "near.home", "near.similarity")


def tables_for(bits: int) -> int:
    """So many tables that all but a few pairs at the least similarity share a cell."""
    same = (1 - math.acos(SIMILARITY) / math.pi) ** bits
    return TABLES if same == 1 else max(TABLES, math.ceil(math.log(APART) / math.log(1 - same)))


def cell_links(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Nearest neighbours of other components within cells of random hyperplanes; a crowded cell is split at random."""
    bits = max(0, math.ceil(math.log2(max(1, count / CELL))))
    tables = tables_for(bits)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(batch.column("unit"))
        planes = np.random.default_rng(seed).standard_normal((x.shape[1], tables * bits))
        signs = (x @ planes > 0).reshape(len(x), tables, bits)
        cells = signs @ (1 << np.arange(bits)) * tables + np.arange(tables)
        every = pa.array(np.repeat(np.arange(len(x)), tables))
        return pa.record_batch([pa.array(cells.ravel().astype(np.int64)),
                                *(batch.column(c).take(every) for c in ("row", "component", "unit"))],
                               ["cell", "row", "component", "unit"])

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        x, rows, homes = matrix(cell["unit"]), cell["row"].to_numpy(), cell["component"].to_numpy()
        similarity = np.where(homes[:, None] == homes[None, :], -2, x @ x.T)
        k = min(NEIGHBOURS, len(rows))
        top = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        out = pd.DataFrame({"row": np.repeat(rows, k), "component": np.repeat(homes, k), "other": rows[top].ravel(),
                            "home": homes[top].ravel(),
                            "similarity": np.take_along_axis(similarity, top, axis=1).ravel()})
        return out[out["similarity"] > -2]

    placed = vectors.mapInArrow(per_batch(place), "cell long, row long, component long, unit binary")
    sizes = stage(placed.groupBy("cell").count(), "cell_sizes")
    placed = vectors.mapInArrow(per_batch(place), "cell long, row long, component long, unit binary")
    part = F.pmod(F.xxhash64("row", "cell", F.lit(seed)), F.ceil(F.col("count") / (2 * CELL)))
    return placed.join(sizes, "cell").groupBy("cell", part).applyInPandas(compare, LINK)


def refine(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round of NN-descent: compare each vector with its neighbours and their neighbours."""
    pairs = lists.select("row", "other")
    far = vectors.select(F.col("row").alias("other"), F.col("component").alias("home"), "unit")
    packed = stage(pairs.union(vectors.select("row", "row")).join(far, "other").groupBy("row").agg(
        F.collect_list(F.struct("other", "home", "unit")).alias("far")).withColumnRenamed("row", "other"),
        "neighbour_vectors")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        far = batch.column("far")
        near = pa.array(np.repeat(np.arange(batch.num_rows), far.value_lengths().to_numpy()))
        other, home, unit = far.flatten().flatten()
        row, component = batch.column("row").take(near), batch.column("component").take(near)
        similarity = np.einsum("ij,ij->i", matrix(batch.column("unit"))[near.to_numpy()], matrix(unit))
        out = pa.record_batch([row, component, other, home, pa.array(similarity)],
                              ["row", "component", "other", "home", "similarity"])
        return out.filter(pa.array(row.to_numpy() != other.to_numpy()))

    return pairs.join(vectors, "row").join(packed, "other").select("row", "component", "unit", "far").mapInArrow(
        per_batch(compare), LINK)


def count_links(vectors: DataFrame) -> DataFrame:
    """(row, n_links) of each class: its other copies and, within its component, all copies of similar classes."""
    sizes = stage(vectors.groupBy("component").agg(F.count("*").alias("size")).filter("size > 1").select(
        "component", F.ceil(F.col("size") / PART).alias("parts")), "component_parts")
    parts = vectors.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    # Every part meets every other.
    pairs = parts.withColumn("other", other).select(
        "component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "row",
        "weight", "unit")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        x, rows, part = matrix(cell["unit"]), cell["row"].to_numpy(), cell["part"].to_numpy()
        linked = x @ x.T >= SIMILARITY
        np.fill_diagonal(linked, False)
        if cell["a"].iloc[0] != cell["b"].iloc[0]:
            linked &= part[:, None] != part[None, :]
        return pd.DataFrame({"row": rows, "n_links": linked @ cell["weight"].to_numpy()})

    near = pairs.groupBy("component", "a", "b").applyInPandas(compare, "row long, n_links long")
    return near.union(vectors.select("row", F.col("weight") - 1)).groupBy("row").agg(F.sum("n_links").alias("n_links"))


def order_of_size(n: Column) -> Column:
    """0 for none, 1 for up to 9, 2 for up to 99, ..."""
    return F.when(n > 0, F.length(n.cast("string"))).otherwise(0)


def audit(vectors: DataFrame, counted: DataFrame, seed: int) -> float:
    """Mean share of a vector's links that was found, for the order of size of links where it is lowest."""
    known = stage(vectors.join(counted, "row").select("row", "unit", "n_links", order_of_size(F.col("n_links")).alias(
        "size")), "audited_vectors")
    shares = {r["size"]: min(1.0, AUDITED / r["count"]) for r in known.groupBy("size").count().collect()}
    sample = known.sampleBy("size", shares, seed).toPandas()
    if sample.empty:
        return 1.0
    queries, rows = matrix(sample["unit"]), sample["row"].to_numpy()

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        # A similarity within rounding of the limit may count here and not there.
        linked = queries @ matrix(batch.column("unit")).T >= SIMILARITY + 1e-9
        weight = batch.column("weight").to_numpy()
        own = rows[:, None] == batch.column("row").to_numpy()[None, :]
        return pa.record_batch([pa.array(rows), pa.array(linked @ weight - own.sum(axis=1))], ["row", "n"])

    true = vectors.mapInArrow(per_batch(compare), "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()
    both = sample.merge(true[true["n"] > 0], on="row")
    # A sampled vector stands for all that its sample was drawn from.
    both["weight"] = 1 / both["size"].map(shares)
    both["found"] = both["weight"] * np.minimum(1, both["n_links"] / both["n"])
    sums = both.groupby(both["n"].astype(str).str.len())[["found", "weight"]].sum()
    return float((sums["found"] / sums["weight"]).min()) if len(sums) else 1.0


def connect(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classes with the component of each, their link counts) from classes (row, weight, unit)."""
    vectors, count, lists = classes.withColumn("component", F.col("row")), classes.count(), None
    for number in itertools.count(1):
        links = cell_links(vectors, count, number)
        lists = stage(best(links.union(refine(lists, vectors)) if lists else links, NEIGHBOURS), "neighbour_lists")
        joined = stage(lists.filter((F.col("similarity") >= SIMILARITY - 1e-9) & (F.col("component") != F.col("home")))
                       .select(F.col("component").alias("a"), F.col("home").alias("b")).distinct(), "joined_components")
        if joined.limit(1).count():
            label = F.coalesce("component_id", "component").alias("component")
            vectors = stage(vectors.join(components(joined), F.col("component") == F.col("id"), "left").select(
                "row", "weight", "unit", label), "connected_vectors")
            continue
        counted = stage(count_links(vectors), "link_counts")
        recall = audit(vectors, counted, number)
        logging.getLogger(__name__).info("round %d found %.4f of a vector's links", number, recall)
        if recall >= RECALL:
            return vectors, counted


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of embeddings (vec_id, embedding)."""
    rows = stage(embeddings.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()),
                 "vector_rows")
    known = rows.sparkSession.createDataFrame([], "row long, n_links long, component long")
    for units in usable(rows):
        vectors, counted = connect(stage(units.groupBy("unit").agg(F.min("row").alias("row"), F.count("*").alias("weight")),
                                         "vector_classes"))
        found = stage(vectors.join(counted, "row").select("unit", "n_links", "component"), "counted_vectors")
        known = known.union(stage(units.join(found, "unit").select("row", "n_links", "component"), "known_rows"))
    named = rows.select("vec_id", "row").join(known, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component")
    linked = stage(named.withColumn("component", F.when(F.col("n_links") > 0, F.col("component"))), "linked_vectors")
    first = linked.filter("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("first"))
    return linked.join(stage(first, "first_vectors"), "component", "left").withColumn(
        "component_id", F.coalesce("first", "vec_id")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(table(spark, data_dir, "embeddings"))
