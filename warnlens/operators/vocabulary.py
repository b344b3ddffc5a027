"""Text features: stop words, keyword tokens, n-grams, counts, pruned vocabulary and sublinear TF-IDF.

Tokenising, stop-word removal (``StopWordsRemover``, a hash-set lookup) and
bigrams (``NGram``) are per-row JVM work with no shuffle.  So is counting the
terms of one comment, which happens inside its array; only counts per term are
aggregated, and their partial step pre-combines frequent terms in every task.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnlens.functions.text import clean_for_keywords, word_tokens

MIN_DF = 3
MAX_DF_SHARE = 0.9


def stop_word_union(stop_words: DataFrame, lists=("english", "domain")) -> DataFrame:
    """Distinct words of the chosen lists with flags for the lists that hold them."""
    flags = stop_words.groupBy("word").agg(
        F.max(F.col("list_name") == "english").alias("in_english"),
        F.max(F.col("list_name") == "domain").alias("in_domain"),
        F.max(F.col("list_name").isin(list(lists))).alias("_chosen"))
    return flags.filter(F.col("_chosen")).select("word", "in_english", "in_domain")


def stop_word_list(stop_words: DataFrame, lists=("english", "domain")) -> list[str]:
    """The chosen stop words as a driver list for ``StopWordsRemover`` (a model parameter)."""
    chosen = stop_words.filter(F.col("list_name").isin(list(lists))).select("word").distinct()
    return sorted(r.word for r in chosen.collect())


def remove_stop_words(df: DataFrame, input_col: str, output_col: str, words: list[str]) -> DataFrame:
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words, caseSensitive=True)
    return remover.transform(df)


def with_bigrams(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return NGram(n=2, inputCol=input_col, outputCol=output_col).transform(df)


def keyword_clean_text(comments: DataFrame) -> DataFrame:
    return comments.select("comment_id", clean_for_keywords(F.col("warning_signal_comment")).alias("clean_text"))


def keyword_tokens(comments: DataFrame, stop_words: list[str], keys=("comment_id",)) -> DataFrame:
    """Tokens of the cleaned text without stop words, order and repeats kept, beside the key columns."""
    raw = comments.select(*keys, word_tokens(clean_for_keywords(F.col("warning_signal_comment"))).alias("_raw"))
    return remove_stop_words(raw, "_raw", "tokens", stop_words).select(*keys, "tokens")


def term_arrays(tokens: DataFrame, token_col: str = "tokens", with_unigrams: bool = True) -> DataFrame:
    """(key columns..., terms): the kept tokens followed by their bigrams."""
    keys = [c for c in tokens.columns if c != token_col]
    grams = with_bigrams(tokens, token_col, "_bigrams")
    terms = F.concat(F.col(token_col), F.col("_bigrams")) if with_unigrams else F.col("_bigrams")
    return grams.select(*keys, terms.alias("terms"))


def exploded(df: DataFrame, items: Column, name: str, *keys: str) -> DataFrame:
    """One row per item of an array, without rows for empty arrays.

    A plain ``explode`` tests the array's size first, for which Spark makes the array again.
    """
    return df.select(*keys, F.explode_outer(items).alias(name)).filter(F.col(name).isNotNull())


def term_frequencies(terms: DataFrame, key: str = "comment_id", term_col: str = "terms") -> DataFrame:
    """(key, term, tf) for every term occurring in a row; terms has one row per key.

    In a sorted array equal terms stand together, so a term's count is the
    distance between the last places of two neighbouring terms.
    """
    ordered = terms.select(key, F.sort_array(term_col).alias("_s"))
    ends = ordered.select(key, F.filter(
        F.transform("_s", lambda t, i: F.when(
            ~t.eqNullSafe(F.get("_s", i + 1)), F.struct(t.alias("term"), (i + 1).cast("long").alias("end")))),
        lambda e: e.isNotNull()).alias("_e"))
    counted = F.transform("_e", lambda e, i: F.struct(
        e["term"].alias("term"), (e["end"] - F.coalesce(F.get("_e", i - 1)["end"], F.lit(0))).alias("tf")))
    return exploded(ends, counted, "_t", key).select(key, "_t.term", "_t.tf")


def occurrence_counts(terms: DataFrame, term_name: str, term_col: str = "terms") -> DataFrame:
    """Per term: total occurrences and rows holding it, from one array of terms per row."""
    marked = F.array(F.struct(F.col(term_col).alias("terms"), F.lit(1).alias("occurs"), F.lit(0).alias("holds")),
                     F.struct(F.array_distinct(term_col).alias("terms"), F.lit(0).alias("occurs"), F.lit(1).alias("holds")))
    lists = terms.select(F.explode(marked).alias("_m")).select("_m.*")
    return (exploded(lists, F.col("terms"), term_name, "occurs", "holds").groupBy(term_name)
            .agg(F.sum("occurs").alias("n_occurrences"), F.sum("holds").alias("n_comments")))


def embedding_terms(comments: DataFrame, english_stop_words: list[str]) -> DataFrame:
    """(comment_id, terms) of the text embedding: raw-text tokens without English stop words, plus bigrams."""
    raw = comments.select("comment_id", word_tokens(F.col("warning_signal_comment")).alias("_raw"))
    kept = remove_stop_words(raw, "_raw", "tokens", english_stop_words).select("comment_id", "tokens")
    return term_arrays(kept)


def document_frequencies(terms: DataFrame) -> DataFrame:
    """(term, df): rows whose array of terms holds the term."""
    return exploded(terms, F.array_distinct("terms"), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def pruned_vocabulary(terms: DataFrame, n_docs, min_df: int = MIN_DF, max_df_share: float = MAX_DF_SHARE) -> DataFrame:
    """Terms with df >= min_df and df <= max_df_share * N; n_docs is a column (scalar subquery) or number."""
    return kept_terms(document_frequencies(terms), n_docs, min_df, max_df_share)


def kept_terms(frequencies: DataFrame, n_docs, min_df: int = MIN_DF, max_df_share: float = MAX_DF_SHARE) -> DataFrame:
    """The rows (term, df) within the limits of ``pruned_vocabulary``."""
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    return frequencies.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_share) * n))


def idf(df_col, n_docs):
    """Smoothed idf: ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def tfidf_weights(tf: DataFrame, vocabulary: DataFrame, n_docs, key: str = "comment_id") -> DataFrame:
    """(key, term, weight): (1 + ln tf) * idf, each row of key scaled to unit length."""
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    joined = tf.join(vocabulary.select("term", "df"), "term", "inner")
    raw = joined.select(key, "term", ((F.lit(1.0) + F.log(F.col("tf"))) * idf(F.col("df"), n)).alias("_w"))
    length = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("_w") / length).alias("weight"))


# Reference SQL for stop_word_union with both lists, over a view named stop_words.
STOP_WORD_UNION_SQL = """
SELECT word, bool_or(list_name = 'english') AS in_english, bool_or(list_name = 'domain') AS in_domain
FROM stop_words WHERE list_name IN ('english', 'domain') GROUP BY word
"""
