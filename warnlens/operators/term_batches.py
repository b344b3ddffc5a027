"""Terms of whole batches of comments: what ``vocabulary`` makes comment by comment, made and counted at once.

A batch's distinct words are found first.  Its comments are then rows of
numbers, so stop words are looked up and phrases written only once per batch,
and a batch hands on one row per distinct term instead of one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments whose terms are in memory at once.
ROWS = 10_000


@dataclass
class BatchTerms:
    """Distinct terms of a batch, and for each occurrence its term and its comment's place in the batch."""

    names: pa.Array
    terms: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class TermMaker:
    """Which terms a text has.

    ``cleaned`` deletes all but ASCII letters, digits and spaces first, as topic
    keywords need it; otherwise other characters separate words.
    """

    stop_words: tuple[str, ...]
    cleaned: bool
    words: bool = True
    bigrams: bool = True

    def text(self, column: str = "warning_signal_comment"):
        """The column that ``terms`` takes; Spark lower-cases what isn't cleaned, as it does everywhere else."""
        return (F.col(column) if self.cleaned else F.lower(column)).alias("text")

    def _spaced(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        if not self.cleaned:
            return pc.replace_substring_regex(texts, r"[^\p{L}\p{N}_]+", " ")
        kept = pc.replace_substring_regex(pc.replace_substring_regex(texts, r"[\n\t]", " "), "[^A-Za-z0-9 ]+", "")
        return pc.ascii_lower(pc.if_else(pc.equal(kept, ""), "emptydoc", kept))

    def terms(self, texts: pa.Array) -> BatchTerms:
        pieces = pc.split_pattern(self._spaced(texts), " ")
        found = pieces.flatten().dictionary_encode()
        kept = pc.and_not(pc.match_substring_regex(found.dictionary, "^[a-z]{2,}$"),
                          pc.is_in(found.dictionary, pa.array(self.stop_words, pa.string())))
        words, kept = found.dictionary.filter(kept), kept.to_numpy(zero_copy_only=False)
        places = found.indices.to_numpy()
        chosen = kept[places]
        word = (np.cumsum(kept) - 1)[places[chosen]]
        row = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())[chosen]
        n = len(words)
        codes, rows = [word] if self.words else [], [row] if self.words else []
        if self.bigrams:
            same = row[1:] == row[:-1]
            codes.append(((word[:-1] + 1) * n + word[1:])[same])
            rows.append(row[1:][same])
        distinct, terms = np.unique(np.concatenate(codes), return_inverse=True)
        single = distinct[:np.searchsorted(distinct, n)]
        first, second = np.divmod(distinct[len(single):], max(n, 1))
        phrases = pc.binary_join_element_wise(words.take(pa.array(first - 1)), words.take(pa.array(second)), " ")
        return BatchTerms(pa.concat_arrays([words.take(pa.array(single)), phrases]), terms, np.concatenate(rows))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS))


def term_counts(comments: DataFrame, maker: TermMaker) -> DataFrame:
    """(term, n_occurrences, n_comments): how often each term occurs, and in how many comments."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = maker.terms(batch.column("text"))
            n = len(found.names)
            held = np.unique(found.rows * n + found.terms) % max(n, 1)
            yield pa.record_batch([found.names, pa.array(np.bincount(found.terms, minlength=n)),
                                   pa.array(np.bincount(held, minlength=n))], ["term", "occurs", "holds"])

    return (comments.select(maker.text()).mapInArrow(count, "term string, occurs long, holds long").groupBy("term")
            .agg(F.sum("occurs").alias("n_occurrences"), F.sum("holds").alias("n_comments")))


def topic_term_counts(comments: DataFrame, maker: TermMaker) -> DataFrame:
    """(topic_id, term, n): occurrences of each term in each topic's comments."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = maker.terms(batch.column("text"))
            topics = batch.column("topic_id").dictionary_encode(null_encoding="encode")
            n = max(len(found.names), 1)
            pairs, counts = np.unique(topics.indices.to_numpy()[found.rows].astype(np.int64) * n + found.terms,
                                      return_counts=True)
            yield pa.record_batch([topics.dictionary.take(pa.array(pairs // n)), found.names.take(pa.array(pairs % n)),
                                   pa.array(counts)], ["topic_id", "term", "n"])

    kind = comments.schema["topic_id"].dataType.simpleString()
    return (comments.select("topic_id", maker.text()).mapInArrow(count, f"topic_id {kind}, term string, n long")
            .groupBy("topic_id", "term").agg(F.sum("n").alias("n")))


def comment_weights(batch: pa.RecordBatch, maker: TermMaker, vocabulary: pa.Table, n_docs: int):
    """(rows, idx, weight): sublinear TF-IDF of the vocabulary's terms by comment and term, each comment of unit length.

    idx is the place of a term in ``vocabulary`` (term, df).
    """
    found = maker.terms(batch.column("text"))
    place = pc.fill_null(pc.index_in(found.names, vocabulary["term"]), -1).to_numpy().astype(np.int64)[found.terms]
    size = max(len(vocabulary), 1)
    cells, tf = np.unique((found.rows * size + place)[place >= 0], return_counts=True)
    rows, idx = np.divmod(cells, size)
    weight = (1 + np.log(tf)) * (np.log((1 + n_docs) / (1 + vocabulary["df"].to_numpy()[idx])) + 1)
    return rows, idx, weight / np.sqrt(np.bincount(rows, weight ** 2, batch.num_rows))[rows]


def weight_rows(comments: DataFrame, maker: TermMaker, vocabulary: pa.Table, n_docs: int) -> DataFrame:
    """(e): for each comment its (idx, weight) pairs by idx; a comment without terms of the vocabulary has none."""
    shared = comments.sparkSession.sparkContext.broadcast(vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, idx, weight = comment_weights(batch, maker, shared.value, n_docs)
            pairs = pa.StructArray.from_arrays([pa.array(idx, pa.int32()), pa.array(weight)], ["idx", "weight"])
            offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, pairs)], ["e"])

    return comments.select(maker.text()).mapInArrow(weigh, "e array<struct<idx: int, weight: double>>")


def term_weights(comments: DataFrame, maker: TermMaker, vocabulary: pa.Table, n_docs: int, key: str = "comment_id") -> DataFrame:
    """(key, term, weight): the same weights with one row per term, made without a shuffle."""
    shared = comments.sparkSession.sparkContext.broadcast(vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value["term"].combine_chunks()
        for batch in slices(batches):
            rows, idx, weight = comment_weights(batch, maker, shared.value, n_docs)
            yield pa.record_batch([batch.column(key).take(pa.array(rows)), terms.take(pa.array(idx)), pa.array(weight)],
                                  [key, "term", "weight"])

    kind = comments.schema[key].dataType.simpleString()
    return comments.select(key, maker.text()).mapInArrow(weigh, f"{key} {kind}, term string, weight double")
