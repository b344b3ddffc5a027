"""Benchmark passages found in documents by SimHash fingerprints of word windows.

Windows sized from the items slide over both sides, and each gets a 64-bit
SimHash.  Two fingerprints within the radius agree in at least one of their
four blocks, so a lookup by block finds all of them.  Each hit is then checked
exactly: the item and the passage at its place must reach the least weighted
similarity of their five-word shingles.  A shingle that many items hold weighs
less.

A window is at most half an item long, and no longer than the run of words that
stays whole in every similar passage, however its changes are spread.  All
windows of an item are looked up, so that run is found wherever it lies.

Items are taken in blocks of a fixed number, each block against all documents,
so what is broadcast does not grow with the benchmark.

Defined results: null and blank texts match nothing; an item under five words is
one shingle; repeated documents are each reported; an item that occurs twice in
a document is reported once, with its best similarity.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import rolling, table, word_hashes

SIMILARITY = 0.75
RADIUS = 3
SHINGLE = 5
ITEMS_PER_BLOCK = 5_000
#: Window lengths in words; an item uses the longest that leaves room for every step in the run that stays whole.
WINDOWS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)
#: Texts are fingerprinted together until they have this many bytes.
BYTES_AT_ONCE = 1 << 20

PUNCTUATION = string.punctuation.encode()
LANES = np.uint64(0x0101010101010101)
BLOCKS = [np.uint64(16 * i) for i in range(RADIUS + 1)]


def plain(text: str | None) -> bytes:
    """The text in lower case without ASCII punctuation."""
    return (text or "").lower().encode().translate(None, PUNCTUATION)


def step(window: int) -> int:
    return max(1, window // 4)


def whole_run(words: int) -> int:
    """Length of the longest unchanged run that every passage similar to an item of so many words has at least.

    With c words gone in j places, c + 4j shingles are lost and 4j are new, so
    c is at most a quarter of all shingles less 7j.  Other changes cost more.
    """
    spare = (1 - SIMILARITY) * max(1, words - SHINGLE + 1)
    place = (SHINGLE - 1) * (1 + SIMILARITY)
    places = int(spare / place)
    return math.ceil((words - spare + place * places) / (places + 1))


def window_for(words: int) -> int:
    return max(w for w in WINDOWS if w + step(w) - 1 <= max(1, min(words // 2, whole_run(words))))


class Fingerprints:
    """SimHash of any window of a word sequence, from running sums.

    Each sum holds eight counters of eight bits.  The difference of two sums is
    the window's counters; a window has under 256 words, so none overflows.
    """

    def __init__(self, hashes: np.ndarray):
        self.sums = []
        for i in range(8):
            s = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum((hashes >> np.uint64(i)) & LANES, out=s[1:])
            self.sums.append(s)

    def of(self, window: int, every: int) -> np.ndarray:
        """Fingerprints of the windows that start at 0, every, 2 * every, ...: the bits that most words have."""
        above_half = LANES * np.uint64(127 - window // 2)
        out = np.uint64(0)
        with np.errstate(over="ignore"):
            for i, s in enumerate(self.sums):
                counts = s[window::every] - s[:len(s) - window:every]
                out = out | (((counts + above_half) >> np.uint64(7)) & LANES) << np.uint64(i)
        return out


class ItemIndex:
    """Fingerprints of a block of items by window length, and what an exact comparison needs."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = word_hashes([plain(text) for _, text in items])
        self.items = [(i, h) for (i, _), h in zip(items, hashes, strict=True) if len(h)]
        self.shingles = [self.count(h) for _, h in self.items]
        self.spread = Counter(s for c in self.shingles for s in c)
        by_window = defaultdict(list)
        for n, (_, h) in enumerate(self.items):
            w = window_for(len(h))
            by_window[w].append((n, Fingerprints(h).of(w, 1)))
        self.windows = {}
        for w, rows in by_window.items():
            prints = np.concatenate([p for _, p in rows])
            places = np.concatenate([np.column_stack([np.full(len(p), n), np.arange(len(p))]) for n, p in rows])
            blocks = []
            for shift in BLOCKS:
                keys = (prints >> shift).astype(np.uint16)
                order = np.argsort(keys, kind="stable")
                blocks.append((order, np.searchsorted(keys[order], np.arange(65537))))
            self.windows[w] = prints, places, blocks

    @staticmethod
    def count(hashes: np.ndarray) -> Counter:
        return Counter(rolling(hashes, min(SHINGLE, len(hashes))).tolist())

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingle counts; a shingle weighs one over the number of items with it."""
        a, b = self.shingles[item], self.count(passage)
        shared = total = 0.0
        for s in a.keys() | b.keys():
            weight = 1 / max(1, self.spread[s])
            shared += weight * min(a[s], b[s])
            total += weight * max(a[s], b[s])
        return shared / total

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, start) of each passage with a window within the radius of one of the item's."""
        sums = Fingerprints(hashes)
        for w, (prints, places, blocks) in self.windows.items():
            if len(hashes) < w:
                continue
            every = step(w)
            seen = sums.of(w, every)
            for shift, (order, first) in zip(BLOCKS, blocks, strict=True):
                keys = (seen >> shift).astype(np.uint16)
                n = first[keys.astype(np.int64) + 1] - first[keys]
                at = np.flatnonzero(n)
                n = n[at]
                # All entries of each window's block, one after the other.
                entry = order[np.repeat(first[keys[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                at = np.repeat(at, n)
                near = np.bitwise_count(seen[at] ^ prints[entry]) <= RADIUS
                found = places[entry[near]]
                yield from zip(found[:, 0].tolist(), (at[near] * every - found[:, 1]).tolist())

    def search(self, texts: pd.Series) -> pd.Series:
        """For each text the items it holds: [{item_id, similarity}, ...]."""
        out: list[dict[int, float]] = [{} for _ in texts]
        docs, waiting = [], 0
        for i, text in enumerate(texts):
            docs.append((i, plain(text)))
            waiting += len(docs[-1][1])
            if waiting >= BYTES_AT_ONCE or i == len(out) - 1:
                self.search_together(docs, out)
                docs, waiting = [], 0
        return pd.Series([[{"item_id": k, "similarity": v} for k, v in sorted(x.items())] for x in out])

    def search_together(self, docs: list[tuple[int, bytes]], out: list[dict[int, float]]) -> None:
        hashes = word_hashes([text for _, text in docs])
        starts = np.cumsum([0, *map(len, hashes)])
        joined = np.concatenate(hashes)
        for item, at in set(self.hits(joined)):
            item_id, own = self.items[item]
            middle = min(max(at + len(own) // 2, 0), len(joined) - 1)
            d = int(np.searchsorted(starts, middle, "right")) - 1
            passage = joined[max(at, starts[d]):min(at + len(own), starts[d + 1])]
            similarity = self.similarity(item, passage) if len(passage) else 0.0
            if similarity >= SIMILARITY:
                found = out[docs[d][0]]
                found[item_id] = max(similarity, found.get(item_id, 0.0))


def item_blocks(benchmark: DataFrame, size: int = ITEMS_PER_BLOCK) -> Iterator[ItemIndex]:
    """Indexes of all items (item_id, text), ``size`` at a time, in order of id."""
    block = []
    for row in benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").distinct().orderBy(
            "item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == size:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def leaks_in_text(benchmark: DataFrame) -> Column:
    """An array of the benchmark items in column text: item_id, similarity."""
    # Called nondeterministic so that a filter on the result doesn't search every text twice.
    found = [F.pandas_udf(block.search, "array<struct<item_id:long,similarity:double>>").asNondeterministic()("text")
             for block in item_blocks(benchmark)]
    nothing = F.array().cast("array<struct<item_id:long,similarity:double>>")
    return F.concat(nothing, *found)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs that hold no benchmark item."""
    return docs.filter(F.size(leaks_in_text(benchmark)) == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item it holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    leak = F.explode(leaks_in_text(table(spark, data_dir, "benchmark"))).alias("leak")
    return docs.select("doc_id", leak).select("doc_id", "leak.*")
