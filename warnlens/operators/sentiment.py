"""Lexicon sentiment: merged lexicon, per-comment polarity with negation and contrast rules.

Comments are scored by the batch in the task that reads them, so nothing is
shuffled.  Each distinct word of a batch is cleaned and looked up once; the
comments are then rows of numbers.  The lexicon is bounded by the language and
goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even
from warnlens.functions.text import EDGE_WHITESPACE, NEGATORS, SPLIT_WHITESPACE, is_negator, lexicon_words
from warnlens.functions.vectors import repeated
from warnlens.operators.term_batches import slices

NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
NORMALISATION_ALPHA = 15.0
NEGATIVE_LIMIT = -0.15
POSITIVE_LIMIT = 0.15
NEGATION_WINDOW = 3


def merge_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per cleaned token: domain entries override base ones; latest, then lowest valence wins."""
    cleaned = lexicon.withColumn("token", F.lower(F.btrim(F.col("token"), F.lit(EDGE_WHITESPACE))))
    priority = F.struct((F.col("source") == "domain").alias("is_domain"), F.col("updated_at"),
                        (-F.col("valence")).alias("neg_valence"))
    return (cleaned.groupBy("token")
                   .agg(F.max_by(F.struct("valence", "source"), priority).alias("_e"))
                   .select("token", "_e.valence", "_e.source"))


def sentiment_class(score: Column) -> Column:
    return (F.when(score <= NEGATIVE_LIMIT, F.lit("negative"))
            .when(score >= POSITIVE_LIMIT, F.lit("positive"))
            .otherwise(F.lit("neutral")))


def scored_words(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, pos, word, negated, factor) for every word of every text; texts without words give one null word."""
    with_words = df.select(F.col(key), lexicon_words(F.col(text_col)).alias("_w"))
    n = F.size(F.col("_w"))
    negated = F.transform(
        F.col("_w"),
        lambda w, i: F.exists(F.slice(F.col("_w"), F.greatest(i - (NEGATION_WINDOW - 1), F.lit(1)),
                                      i - F.greatest(i - NEGATION_WINDOW, F.lit(0))), is_negator))
    factor = F.transform(
        repeated(F.array_position(F.col("_w"), "but"), n),
        lambda b, i: F.when(b == 0, F.lit(1.0))
                      .when(i + 1 < b, F.lit(BEFORE_BUT_FACTOR))
                      .when(i + 1 > b, F.lit(AFTER_BUT_FACTOR))
                      .otherwise(F.lit(1.0)))
    flagged = F.arrays_zip(F.col("_w").alias("word"), F.sequence(F.lit(0), n - 1).alias("pos"),
                           negated.alias("negated"), factor.alias("factor"))
    words = F.when(n > 0, flagged)
    return (with_words.select(F.col(key), F.explode_outer(words).alias("_x"))
                      .select(key, F.col("_x.word").alias("word"), F.col("_x.pos").alias("pos"),
                              F.col("_x.negated").alias("negated"), F.col("_x.factor").alias("factor")))


def batch_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct ``lexicon_words`` of a batch, and for each occurrence its word and its text's place in the batch."""
    # In Java's notation \s is ASCII white space with the vertical tab, which Arrow's leaves out.
    spaces = SPLIT_WHITESPACE.replace(r"\s", r"\t-\r ")
    pieces = pc.split_pattern(pc.replace_substring_regex(pc.fill_null(texts, ""), spaces, " "), " ")
    found = pieces.flatten().dictionary_encode()
    stripped = found.dictionary
    for edge in (r"^[^\p{L}\p{N}]+", r"[^\p{L}\p{N}]+$"):
        stripped = pc.replace_substring_regex(stripped, edge, "")
    words = [w.lower() for w in stripped.to_pylist()]
    places = found.indices.to_numpy()
    kept = np.array([w != "" for w in words], bool)[places]
    rows = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
    return words, places[kept], rows[kept]


def valence_sums(texts: pa.Array, valences: dict[str, float]) -> np.ndarray:
    """Per text the valences of its words, turned by a negator among the three words before and weighed around 'but'."""
    words, places, rows = batch_words(texts)
    value = np.array([valences.get(w, 0.0) for w in words], float)[places]
    negator = np.array([w in NEGATORS or w.endswith("n't") for w in words], bool)[places]
    negated = np.zeros(len(rows), bool)
    for back in range(1, NEGATION_WINDOW + 1):
        negated[back:] |= negator[:-back] & (rows[back:] == rows[:-back])
    at = np.arange(len(rows))
    buts = at[np.array([w == "but" for w in words], bool)[places]]
    first_but = np.full(len(texts), -1)
    first_but[rows[buts[::-1]]] = buts[::-1]
    but = first_but[rows]
    factor = np.select([(but < 0) | (at == but), at < but], [1.0, BEFORE_BUT_FACTOR], AFTER_BUT_FACTOR)
    return np.bincount(rows, value * np.where(negated, NEGATION_FACTOR, 1.0) * factor, len(texts)).astype(float)


def lexicon_scores(df: DataFrame, lexicon: DataFrame, key: str, text_col: str = "warning_signal_comment") -> DataFrame:
    """(key, sentiment, sentiment_score) for each row of df; df must be unique in key.

    lexicon is the merged lexicon (token, valence, ...).
    """
    valences = {r.token: r.valence for r in lexicon.select("token", "valence").collect() if r.valence is not None}
    shared = df.sparkSession.sparkContext.broadcast(valences)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(key), pa.array(valence_sums(batch.column("text"), shared.value))], [key, "_s"])

    kind = df.schema[key].dataType.simpleString()
    summed = df.select(key, F.col(text_col).cast("string").alias("text")).mapInArrow(add_up, f"{key} {kind}, _s double")
    s = F.col("_s")
    score = round_even(s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA)), 4)
    return summed.select(F.col(key), score.alias("sentiment_score")).select(
        key, sentiment_class(F.col("sentiment_score")).alias("sentiment"), "sentiment_score")


def token_hits(df: DataFrame, lexicon: DataFrame, key: str = "comment_id",
               text_col: str = "warning_signal_comment") -> DataFrame:
    """Per lexicon token found: hits, comments holding it, and hits under negation."""
    lex = lexicon.select(F.col("token").alias("word"), "valence", "source")
    words = scored_words(df, key, text_col).filter(F.col("word").isNotNull())
    per_comment = (words.join(lex, "word", "inner")
                        .groupBy(key, "word")
                        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("negated")).alias("negated_hits")))
    return (per_comment.groupBy("word")
                       .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("comments"),
                            F.sum("negated_hits").alias("negated_hits"))
                       .join(lex, "word")
                       .select(F.col("word").alias("token"), "valence", "source", "hits", "comments",
                               "negated_hits"))


# Reference SQL for merge_lexicon over a view named sentiment_lexicon.
MERGE_LEXICON_SQL = """
WITH cleaned AS (
    SELECT lower(trim(token, ' ' || chr(9) || chr(13) || chr(10))) AS token, valence, source, updated_at
    FROM sentiment_lexicon
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY token
                                 ORDER BY source = 'domain' DESC, updated_at DESC, valence ASC) AS rn
    FROM cleaned
)
SELECT token, valence, source FROM ranked WHERE rn = 1
"""
