"""Helpers shared by the text operators: word lists, stable hashes, written stages and link components."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.session import work_dir

BASE = 0x9E3779B97F4A7C15
GOLDEN = np.uint64(BASE)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared work folder and read it back.

    Later passes then read one fixed result: nothing upstream runs twice, and a
    lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column; null is the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than space and 0x09-0x0D, which is what bytes.split() separates."""
    return text.split()


BLANK = re.compile(rb"[ \t-\r]")
IN_WORD = np.array([not BLANK.match(bytes([b])) for b in range(256)])
#: A random number for each byte, and the same with A-Z read as a-z.
LETTERS = np.random.default_rng(2024).integers(1, 1 << 63, 256).astype(np.uint64)
LOWER_LETTERS = LETTERS[list(bytes(range(256)).lower())]
#: Bytes of text hashed at once, which bounds the memory that a very long text takes.
PIECE = 1 << 20
ROWS = 2000


@lru_cache(4)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(docs: list[bytes], lower: bool = False) -> list[np.ndarray]:
    """A 64-bit hash for each word of each text; ``lower`` reads A-Z as a-z.  Equal words have equal hashes anywhere.

    A word's hash is a polynomial of its bytes, taken from running sums over the
    whole text, so no word becomes a Python object.
    """
    joined = b"\n".join(docs) + b"\n"
    hashes, starts, at = [], [], 0
    while at < len(joined):
        blank = BLANK.search(joined, at + PIECE)
        text = np.frombuffer(joined, np.uint8, (blank.end() if blank else len(joined)) - at, at)
        in_word = np.concatenate([[False], IN_WORD[text]])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        start, end = edges[::2], edges[1::2]
        room = -(-len(text) // PIECE) * PIECE + PIECE
        sums = np.zeros(len(text) + 1, np.uint64)
        with np.errstate(over="ignore"):
            letters = (LOWER_LETTERS if lower else LETTERS)[text]
            np.cumsum(letters * powers(BASE, room)[:len(text)], out=sums[1:])
            hashes.append((sums[end] - sums[start]) * powers(pow(BASE, -1, 1 << 64), room)[start])
        starts.append(start + at)
        at += len(text)
    limits = np.searchsorted(np.concatenate(starts), np.cumsum([0, *(len(d) + 1 for d in docs)])).tolist()
    all_hashes = mix(np.concatenate(hashes))
    return [all_hashes[a:b] for a, b in zip(limits, limits[1:])]


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, mixed so that their order is random."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # The hash of a run twice as long comes from two shorter ones, so a run of 50 takes eight steps, not 50.
    out, length, power = None, 0, hashes
    span, factor = 1, GOLDEN
    with np.errstate(over="ignore"):
        while size:
            if size & 1:
                out = power[:n] if out is None else out * factor + power[length:length + n]
                length += span
            size >>= 1
            if size:
                power = power[:-span] * factor + power[span:]
                span, factor = span * 2, factor * factor
        return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    if 0 < len(hashes) < size:
        return rolling(hashes, len(hashes))
    return np.unique(rolling(hashes, size))


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """A list<long> column of unsigned arrays."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), signed(flat.astype(np.uint64)))


def per_batch(f: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator], Iterator]:
    """A function for mapInArrow that treats a few rows at a time, which bounds the memory that long texts take."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (f(b.slice(i, ROWS)) for b in batches for i in range(0, b.num_rows, ROWS))

    return run


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for each id in ``links`` (a, b): the smallest id it reaches.

    Each round takes the least label among an id's neighbours, then the label of
    that label, so long chains shrink quickly.  Every round is written, and both
    joins read written tables, which lets the runtime split a much-linked id.
    """
    spark = links.sparkSession
    ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    loops = ends.select("a", F.col("a").alias("b"))
    edges = stage(ends.union(loops).distinct(), "component_edges")
    labels = stage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")), "component_labels")
    while True:
        seen = edges.join(labels, edges["b"] == labels["id"]).select(
            edges["a"].alias("id"), "label", F.when(F.col("a") == F.col("b"), F.col("label")).alias("old"))
        least = stage(seen.groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")),
                      "component_labels")
        if not least.filter("label < old").limit(1).count():
            return least.select("id", F.col("label").alias("component_id"))
        up = least.select(F.col("id").alias("root"), F.col("label").alias("next"))
        labels = stage(least.join(up, F.col("label") == F.col("root")).select("id", F.col("next").alias("label")),
                       "component_labels")


def ship_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Hand a file of bounded size to every executor; open it there at ``SparkFiles.get`` of the returned name.

    It is written to the shared work folder first, so executors that join later fetch it as well.
    """
    folder = work_dir(spark, name)
    file_name = f"{os.path.basename(folder)}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return file_name
