"""Lexicon sentiment with intensity rules: boosters, capitals, punctuation and special negations.

The rules are those of a published lexicon method for short texts.  All of them
look at a hit and the three words before it, so each word carries its
neighbours into the join with the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even
from warnlens.functions.text import is_negator, text_words
from warnlens.functions.vectors import repeated
from warnlens.operators.sentiment import (AFTER_BUT_FACTOR, BEFORE_BUT_FACTOR, NEGATION_FACTOR, NORMALISATION_ALPHA,
                                          sentiment_class)

CAPITALS = 0.733
BOOST = 0.293
# Words that strengthen or weaken the word they precede.
STRENGTHENING = ["very", "really", "so", "more", "most", "highly", "deeply", "extremely", "particularly", "considerably",
                 "substantially", "completely"]
WEAKENING = ["less", "slightly", "somewhat", "marginally", "partly", "barely", "hardly", "almost"]
#: What a booster one, two and three words back counts for.
FADING = (1.0, 0.95, 0.9)
NEVER_SO_FACTOR = 1.25
EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
QUESTION, MANY_QUESTIONS = 0.18, 0.96


def grown(value: Column, by: Column) -> Column:
    """The value moved away from zero."""
    return value + F.signum(value) * by


def hit_value(valence: Column, shouted: Column, before: list[Column], before_shouted: list[Column]) -> Column:
    """A hit's contribution from its valence, its capitals and the three lower-case words before it, nearest first."""
    value = grown(valence, F.when(shouted, CAPITALS).otherwise(0.0))
    for word, loud, fading in zip(before, before_shouted, FADING, strict=True):
        step = F.when(word.isin(STRENGTHENING), BOOST).when(word.isin(WEAKENING), -BOOST)
        value = grown(value, F.coalesce((step + F.when(loud, CAPITALS).otherwise(0.0)) * fading, F.lit(0.0)))
    one, two, three = (F.coalesce(w, F.lit("")) for w in before)
    never_so = (two == "never") & one.isin("so", "this") | (three == "never") & (one.isin("so", "this") | two.isin("so", "this"))
    no_doubt = (two == "without") & (one == "doubt")
    negated = is_negator(one) | is_negator(two) & ~no_doubt | is_negator(three) | (one == "least") & ~two.isin("at", "very")
    return value * F.when(never_so, NEVER_SO_FACTOR).when(negated, NEGATION_FACTOR).otherwise(1.0)


def punctuation(text: Column) -> Column:
    """What exclamation and question marks add to a text's sum."""
    exclamations = F.least(F.regexp_count(text, F.lit("!")), F.lit(MOST_EXCLAMATIONS))
    questions = F.regexp_count(text, F.lit(r"\?"))
    return exclamations * EXCLAMATION + F.when(questions > 3, MANY_QUESTIONS).when(
        questions > 1, questions * QUESTION).otherwise(0.0)


def emphasis_scores(df: DataFrame, lexicon: DataFrame, key: str, text_col: str = "warning_signal_comment") -> DataFrame:
    """(key, sentiment, sentiment_score) for each row of df, which is unique in key; a blank text is neutral."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = df.select(key, text_words(text).alias("words"), text.rlike(r"\p{Ll}").alias("mixed"), punctuation(text).alias("marks"))
    but = F.array_position(F.transform("words", F.lower), "but")
    placed = split.select(key, "words", "mixed", "marks", F.posexplode_outer(repeated(but, F.size("words"))).alias("at", "but"))
    near = [F.get("words", F.col("at") - i) for i in range(4)]
    rows = placed.select(key, "mixed", "marks", "at", "but", *(w.alias(f"w{i}") for i, w in enumerate(near)))
    lower = [F.lower(f"w{i}") for i in range(4)]
    loud = [F.col("mixed") & (F.upper(f"w{i}") == F.col(f"w{i}")) & (F.lower(f"w{i}") != F.col(f"w{i}")) for i in range(4)]
    hits = rows.withColumn("word", lower[0]).join(lexicon.select(F.col("token").alias("word"), "valence"), "word", "left")
    place = F.col("at") + 1
    factor = F.when((F.col("but") > 0) & (place < F.col("but")), BEFORE_BUT_FACTOR).when(
        (F.col("but") > 0) & (place > F.col("but")), AFTER_BUT_FACTOR).otherwise(1.0)
    value = F.when(F.col("valence").isNotNull(), hit_value(F.col("valence"), loud[0], lower[1:], loud[1:]) * factor)
    summed = hits.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("sum"), F.first("marks").alias("marks"))
    total = summed.select(key, grown(F.col("sum"), F.col("marks")).alias("s"))
    score = round_even(F.col("s") / F.sqrt(F.col("s") * F.col("s") + NORMALISATION_ALPHA), 4)
    return total.select(key, score.alias("sentiment_score")).select(
        key, sentiment_class(F.col("sentiment_score")).alias("sentiment"), "sentiment_score")
