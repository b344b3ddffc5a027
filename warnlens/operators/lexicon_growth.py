"""Words that the sentiment lexicon lacks, with how strongly they go with downgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnlens.functions.numeric import round_even


def lexicon_candidates(tokens: DataFrame, outcomes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(token, comments, downgrades, log_odds) for each token that no lexicon entry holds, however rare.

    tokens: comment_id and tokens.  outcomes: comment_id and whether the comment
    went with a downgrade.  log_odds compares the odds of a downgrade with and
    without the token, half a comment being added to each count, so that rare
    words don't reach infinity.
    """
    used = tokens.join(outcomes.select("comment_id", "downgrade"), "comment_id")
    counts = used.select("downgrade", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(
        F.count("*").alias("comments"), F.count_if("downgrade").alias("downgrades"))
    every = outcomes.select(F.struct(F.count("*").alias("comments"), F.count_if("downgrade").alias("downgrades"))).scalar()
    missing = counts.join(lexicon.select("token"), "token", "left_anti").withColumn("all", every)
    n, d, total, downgrades = (F.col(c) for c in ("comments", "downgrades", "all.comments", "all.downgrades"))
    odds = (d + 0.5) / (n - d + 0.5)
    rest = (downgrades - d + 0.5) / (total - n - downgrades + d + 0.5)
    return missing.select("token", "comments", "downgrades", round_even(F.log(odds / rest), 4).alias("log_odds"))


#: The same over views ``comments`` of validated comments, ``stop_words`` and ``lexicon`` of cleaned tokens.
LEXICON_CANDIDATES_SQL = r"""
WITH used AS (SELECT comment_id, pd_grade_after > pd_grade_before AS downgrade,
                     regexp_replace(regexp_replace(warning_signal_comment, '[\n\t]', ' ', 'g'), '[^A-Za-z0-9 ]', '', 'g') AS text
              FROM comments WHERE pd_grade_after - pd_grade_before IS NOT NULL),
words AS (SELECT DISTINCT comment_id, downgrade, unnest(string_split(lower(if(text = '', 'emptydoc', text)), ' ')) AS token
          FROM used),
counts AS (SELECT token, count(*) AS n, count(*) FILTER (downgrade) AS d FROM words
           WHERE regexp_full_match(token, '[a-z]{2,}') AND token NOT IN (SELECT word FROM stop_words) GROUP BY token),
total AS (SELECT count(*) AS n, count(*) FILTER (downgrade) AS d FROM used)
SELECT token, c.n AS comments, c.d AS downgrades,
       round_even(ln(((c.d + 0.5) / (c.n - c.d + 0.5)) / ((t.d - c.d + 0.5) / (t.n - c.n - t.d + c.d + 0.5))), 4) AS log_odds
FROM counts c, total t WHERE token NOT IN (SELECT token FROM lexicon)
"""
