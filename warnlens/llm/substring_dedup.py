"""Long passages that repeat across documents, removed from all but the first.

A window is a run of 50 words.  Its minimiser is the lowest hash among the
20-word runs inside it, so equal windows have equal minimisers.  Consecutive
windows that share one travel as one packed string (a super-k-mer) to the bucket
of that minimiser, and sorting the bucket's windows shows which occur in an
earlier document.  Only minimisers that two documents hold get a bucket.

A minimiser of very many strings has no bucket of its own.  Its strings are
compared with that of the first document, which settles the shared passage.
What is left differs from copy to copy and is aggregated window by window.

Defined results: a null text has no words; a text under 50 words is kept whole;
repeated keys are one document to each other; rows with a null key are kept
whole and don't count as earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import per_batch, rolling, signed, stage, table, texts, word_hashes, words

WINDOW = 50
RUN = 20
#: Strings of one minimiser that are sorted in one bucket.
BUCKET = 250
STRINGS = "mini long, doc_id long, row long, start long, packed binary"


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of each window."""
    runs = rolling(hashes, RUN)
    if len(hashes) < WINDOW:
        return runs[:0]
    return np.lib.stride_tricks.sliding_window_view(runs, WINDOW - RUN + 1).min(axis=1)


def stretches(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)
    return edges[:-1], edges[1:]


def repeated_minimisers(docs: DataFrame) -> DataFrame:
    """(doc_id, minis): each document's minimisers that another one holds too, with their numbers of documents."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        minis = [np.unique(minimisers(h)) for h in word_hashes(texts(batch))]
        ids = batch.column("doc_id").to_numpy()
        return pa.record_batch([signed(np.concatenate(minis)), pa.array(np.repeat(ids, list(map(len, minis))))],
                               ["mini", "doc_id"])

    held = stage(docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        per_batch(find), "mini long, doc_id long"), "minimisers")
    shared = stage(held.groupBy("mini").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                                            F.max("doc_id").alias("high"))
                       .filter("low < high").select("mini", "n"), "shared_minimisers")
    return stage(held.join(shared, "mini").groupBy("doc_id").agg(F.collect_set(F.struct("mini", "n")).alias("minis")),
                 "repeated_minimisers")


def pack(rows: DataFrame) -> DataFrame:
    """The strings of windows that share a repeated minimiser, from rows of doc_id, row, text and minis."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        every = texts(batch)
        for hashes, text, doc_id, row, minis in zip(
                word_hashes(every), every, batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(),
                batch.column("minis").to_pylist(), strict=True):
            repeated = {m["mini"] for m in minis}
            values = minimisers(hashes).view(np.int64)
            parts = words(text)
            for a, b in zip(*stretches(values), strict=True):
                if values[a] in repeated:
                    out.append((values[a], doc_id, row, a, b" ".join(parts[a:b + WINDOW - 1])))
        columns = list(zip(*out)) or [[]] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)],
                               ["mini", "doc_id", "row", "start", "packed"])

    return rows.mapInArrow(per_batch(cut), STRINGS)


def spans(row: int, start: int, seen: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, first word, end) of each stretch of words that seen windows cover."""
    for a, b in zip(*stretches(seen), strict=True):
        if seen[a]:
            yield row, start + int(a), start + int(b) + WINDOW - 1


def as_spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["row", "first", "end"])


def sorted_buckets(strings: DataFrame) -> DataFrame:
    """Spans whose windows an earlier document of the same bucket holds."""

    def settle(bucket: list[tuple]) -> Iterator[tuple[int, int, int]]:
        windows = [rolling(h, WINDOW) for h in word_hashes([b[3] for b in bucket])]
        sizes = list(map(len, windows))
        every = np.concatenate(windows)
        docs = np.repeat([b[0] for b in bucket], sizes)
        order = np.lexsort((docs, every))
        first = np.flatnonzero(np.concatenate([[True], every[order][1:] != every[order][:-1]]))
        earliest = np.empty(len(every), np.int64)
        earliest[order] = np.repeat(docs[order][first], np.diff(np.append(first, len(every))))
        for (_, row, start, _), seen in zip(bucket, np.split(earliest < docs, np.cumsum(sizes)[:-1]), strict=True):
            yield from spans(row, start, seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bucket = None, []
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("mini", "doc_id", "row", "start", "packed")]
            for mini, *string in zip(*columns, strict=True):
                if mini != current:
                    found += settle(bucket) if bucket else ()
                    current, bucket = mini, []
                bucket.append(string)
            yield as_spans(found)
        if bucket:
            yield as_spans(list(settle(bucket)))

    return strings.repartition("mini").sortWithinPartitions("mini").mapInArrow(run, "row long, first long, end long")


def crowded_buckets(strings: DataFrame) -> DataFrame:
    """The same for minimisers of very many strings, without gathering any of them."""
    first = stage(strings.groupBy("mini").agg(F.min_by(F.struct("doc_id", "packed"), F.struct("doc_id", "start")).alias(
        "first")).select("mini", F.col("first.doc_id").alias("first_doc"), F.col("first.packed").alias("first_packed")),
        "first_strings")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, leading = (word_hashes(texts(batch, c)) for c in ("packed", "first_packed"))
        out: dict[str, list] = {"first": [], "end": [], "doc_id": [], "row": [], "window": []}

        def add(first, end, doc, row, window):
            for column, value in zip(out.values(), (first, end, doc, row, window), strict=True):
                column.append(value)

        columns = [batch.column(c).to_pylist() for c in ("doc_id", "row", "start", "first_doc")]
        for a, b, doc, row, start, first_doc in zip(own, leading, *columns, strict=True):
            windows = rolling(a, WINDOW)
            seen = np.isin(windows, rolling(b, WINDOW))
            if first_doc < doc:
                for _, first, end in spans(row, start, seen):
                    add(first, end, doc, row, None)
            else:
                seen = np.zeros(len(windows), bool)
            for i in np.flatnonzero(~seen).tolist():
                add(start + i, start + i + WINDOW, doc, row, int(windows[i].view(np.int64)))
        return pa.record_batch([pa.array(c, pa.int64()) for c in out.values()], list(out))

    compared = stage(strings.join(first, "mini").repartition("row", "start").mapInArrow(
        per_batch(compare), "first long, end long, doc_id long, row long, window long"), "compared")
    left = compared.filter("window IS NOT NULL")
    again = stage(left.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                      .filter("low < high").select("window", "low"), "repeated_windows")
    return compared.filter("window IS NULL").select("row", "first", "end").union(
        left.join(again, "window").filter("doc_id > low").select("row", "first", "end"))


def kept(text: bytes, covered: list[dict]) -> tuple[int, int, str]:
    """Number of words, number of covered ones, and the digest of the rest."""
    parts = words(text)
    total = len(parts)
    if covered:
        keep = np.ones(total, bool)
        for s in covered:
            keep[s["first"]:s["end"]] = False
        parts = [parts[i] for i in np.flatnonzero(keep)]
    return total, total - len(parts), hashlib.sha256(b" ".join(parts)).hexdigest()


def with_digests(rows: DataFrame, keep_text: bool) -> DataFrame:
    """Results of rows of doc_id, text, minis and spans; with keep_text, those that have minis keep their text."""

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        every = batch.column("text")
        found = [kept(t, s) for t, s in zip(texts(batch), batch.column("spans").to_pylist(), strict=True)]
        columns = list(zip(*found, strict=True))
        no_text = pa.nulls(len(every), every.type)
        kept_texts = pc.if_else(batch.column("minis").is_valid(), every, no_text) if keep_text else no_text
        return pa.record_batch([batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                                pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), kept_texts,
                                batch.column("minis")],
                               ["doc_id", "n_words", "n_removed", "kept_sha256", "text", "minis"])

    return rows.select("doc_id", "text", "minis", "spans").mapInArrow(
        per_batch(digest), "doc_id long, n_words long, n_removed long, kept_sha256 string, text string, "
                           "minis array<struct<mini:long,n:long>>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs' doc_id with n_words, n_removed and the digest of the kept words."""
    minis = repeated_minimisers(docs)
    # Texts move once; those without a repeated minimiser are done and go no further.
    held = docs.select("doc_id", "text").join(minis, "doc_id", "left").withColumn(
        "spans", F.array().cast("array<struct<first:long,end:long>>"))
    first = stage(with_digests(held, keep_text=True).withColumn("row", F.monotonically_increasing_id()), "first_digests")
    some = first.filter("minis IS NOT NULL")
    strings = stage(pack(some.select("doc_id", "row", "text", "minis")), "packed_strings")
    crowded = stage(minis.select(F.explode("minis").alias("m")).filter(F.col("m.n") > BUCKET).select(
        "m.mini").distinct(), "crowded_minimisers")
    found = sorted_buckets(strings.join(crowded, "mini", "left_anti")).union(
        crowded_buckets(stage(strings.join(crowded, "mini"), "crowded_strings")))
    covered = stage(found.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans")), "covered")
    cut = with_digests(some.drop("n_words").join(covered, "row"), keep_text=False)
    result = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    return first.join(covered.select("row"), "row", "left_anti").select(result).union(cut.select(result))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeats(table(spark, data_dir, "documents"))
