"""Text jobs: keyword cleaning and tokens, term counts, embedding vocabulary and TF-IDF, topic keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.operators import keywords as kw
from warnlens.operators import projection as proj
from warnlens.operators import vocabulary as voc
from warnlens.operators.term_batches import TermMaker, term_counts, term_weights, topic_term_counts
from warnlens.plans import inputs
from warnlens.session import staged, work_dir
from warnlens.sources.tables import read_table


def stop_words(spark: SparkSession, data_dir: str, lists=("english", "domain")) -> list[str]:
    return voc.stop_word_list(read_table(spark, data_dir, "stop_words"), lists)


def stop_word_union(spark: SparkSession, data_dir: str, lists=("english", "domain")) -> DataFrame:
    return voc.stop_word_union(read_table(spark, data_dir, "stop_words"), lists)


def keyword_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return voc.keyword_clean_text(inputs.comments(spark, data_dir))


def keyword_tokens(spark: SparkSession, data_dir: str, validated: DataFrame | None = None) -> DataFrame:
    validated = validated if validated is not None else inputs.comments(spark, data_dir)
    return voc.keyword_tokens(validated, stop_words(spark, data_dir))


def keyword_terms(spark: SparkSession, data_dir: str, **kinds: bool) -> TermMaker:
    return TermMaker(tuple(stop_words(spark, data_dir)), cleaned=True, **kinds)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    maker = keyword_terms(spark, data_dir, bigrams=False)
    return term_counts(inputs.comments(spark, data_dir), maker).withColumnRenamed("term", "token")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    maker = keyword_terms(spark, data_dir, words=False)
    return term_counts(inputs.comments(spark, data_dir), maker).withColumnRenamed("term", "bigram")


def embedding_terms(spark: SparkSession, data_dir: str) -> TermMaker:
    """The terms of the text embedding."""
    return TermMaker(tuple(stop_words(spark, data_dir, ("english",))), cleaned=False)


def document_frequencies(texts: DataFrame, maker: TermMaker) -> DataFrame:
    return term_counts(texts, maker).select("term", F.col("n_comments").alias("df"))


def pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = staged(inputs.comments(spark, data_dir).select("warning_signal_comment"), "texts")
    return voc.kept_terms(document_frequencies(texts, embedding_terms(spark, data_dir)), texts.count())


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts are written once; each task weighs those that it reads, with the whole vocabulary at hand."""
    texts = staged(inputs.comments(spark, data_dir).select("comment_id", "warning_signal_comment"), "texts")
    n_docs, maker = texts.count(), embedding_terms(spark, data_dir)
    vocabulary = voc.kept_terms(document_frequencies(texts, maker), n_docs).select("term", "df").toArrow()
    return term_weights(texts, maker, vocabulary, n_docs)


def topic_keyword_weights(spark: SparkSession, data_dir: str, assigned: DataFrame,
                          validated: DataFrame) -> DataFrame:
    """Class-based TF-IDF of an assignment (comment_id, topic_id) over the validated comments' text.

    The texts by topic are written once, so comments are assigned once, and so are
    the counts per topic and term, from which all weights derive.
    """
    texts = staged(assigned.select("comment_id", "topic_id").join(
        validated.select("comment_id", "warning_signal_comment"), "comment_id").drop("comment_id"), "topic_texts")
    classes = texts.select("topic_id").distinct()
    counts = work_dir(spark, "class_term_counts")
    topic_term_counts(texts, keyword_terms(spark, data_dir)).write.parquet(counts)
    return kw.ctfidf(spark.read.parquet(counts), classes)


def frozen_keyword_weights(spark: SparkSession, data_dir: str, bundle_id: int = inputs.DEFAULT_BUNDLE):
    validated = inputs.comments(spark, data_dir)
    assigned = inputs.comment_topics(spark, data_dir, bundle_id, validated)
    return assigned, topic_keyword_weights(spark, data_dir, assigned, validated)


def ctfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return frozen_keyword_weights(spark, data_dir)[1]


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.top_keywords(ctfidf_keywords(spark, data_dir))


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.topic_labels(top_keywords(spark, data_dir))


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, weights = frozen_keyword_weights(spark, data_dir)
    return kw.topic_summary(assigned, kw.top_keywords(weights))


def fit_text_projection(spark: SparkSession, data_dir: str, validated: DataFrame | None = None,
                        dimensions: int = proj.DEFAULT_DIMENSIONS) -> proj.TextProjection:
    """The offline text embedding fitted on validated comments, whose texts are written once for its passes."""
    validated = validated if validated is not None else inputs.comments(spark, data_dir)
    texts = staged(validated.select("warning_signal_comment"), "training_texts")
    maker, n_docs = embedding_terms(spark, data_dir), texts.count()
    vocabulary = staged(voc.kept_terms(document_frequencies(texts, maker), n_docs), "vocabulary")
    return proj.fit_to_texts(texts, maker, vocabulary, n_docs, dimensions)


def svd_projection(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Offline text embedding of every validated comment; the fitted projection is stored for scoring."""
    out = out or work_dir(spark, "text_projection")
    validated = inputs.comments(spark, data_dir)
    model = fit_text_projection(spark, data_dir, validated)
    model.save(out)
    return embed_with_projection(spark, data_dir, model, validated, "comment_id")


def embed_with_projection(spark: SparkSession, data_dir: str, model, texts: DataFrame,
                          key: str = "event_id") -> DataFrame:
    """Embed (key, warning_signal_comment) rows with a fitted projection: training vocabulary and df."""
    return proj.project_texts(texts, embedding_terms(spark, data_dir), model, key)


def project_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming comments embedded with the projection fitted on the validated log."""
    from warnlens.plans.incoming import events

    model = fit_text_projection(spark, data_dir)
    texts = events(spark, data_dir).select("event_id", "warning_signal_comment")
    return embed_with_projection(spark, data_dir, model, texts)
