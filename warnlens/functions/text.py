"""Column expressions over comment text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a comment before the blank check.
EDGE_WHITESPACE = " \t\r\n"

# Characters Python's str.split() treats as white space; lexicon words are
# the pieces between runs of these.
SPLIT_WHITESPACE = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

# A maximal run of letters, digits and underscore made only of 2+ letters a-z.
WORD_RUN_OF_ASCII_LETTERS = r"(?<![\p{L}\p{N}_])[a-z]{2,}(?![\p{L}\p{N}_])"

# Words that negate a lexicon word among the three words before it.
NEGATORS = ["not", "no", "never", "nothing", "without", "nor"]


def as_text(c: Column) -> Column:
    """Comment text as a string, null taken as the empty text."""
    return F.coalesce(c.cast("string"), F.lit(""))


def strip_edges(c: Column) -> Column:
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for null, empty, or white-space-only text."""
    return c.isNull() | (strip_edges(c) == "")


def clean_for_keywords(c: Column) -> Column:
    """Line feeds and tabs become spaces; every other non-[A-Za-z0-9 ] character is deleted."""
    spaced = F.translate(F.coalesce(c, F.lit("")), "\n\t", "  ")
    # Joining what stays is several times faster than replacing every other character.
    kept = F.array_join(F.regexp_extract_all(spaced, F.lit("[A-Za-z0-9 ]+"), F.lit(0)), "")
    return F.when(kept == "", F.lit("emptydoc")).otherwise(kept)


def word_tokens(c: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscore that consist of 2+ letters a-z."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD_RUN_OF_ASCII_LETTERS), 0)


def stripped_word(w: Column) -> Column:
    """A piece of text without the characters at its edges that are neither letters nor digits."""
    return F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def text_words(c: Column) -> Column:
    """White-space pieces with stripped edges as they are written, empties dropped."""
    pieces = F.split(F.coalesce(c, F.lit("")), SPLIT_WHITESPACE)
    return F.filter(F.transform(pieces, stripped_word), lambda w: w != "")


def lexicon_words(c: Column) -> Column:
    """White-space pieces with stripped edges, lower-cased, empties dropped."""
    pieces = F.split(F.coalesce(c, F.lit("")), SPLIT_WHITESPACE)
    return F.filter(F.transform(pieces, lambda w: F.lower(stripped_word(w))), lambda w: w != "")


def is_negator(w: Column) -> Column:
    return w.isin(NEGATORS) | w.endswith("n't")


def short_label(c: Column, n: int = 35) -> Column:
    """Label cut to n characters: the first n-1 and an ellipsis when longer."""
    return F.when(F.char_length(c) <= n, c).otherwise(F.concat(F.substring(c, 1, n - 1), F.lit("…")))


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, null taken as empty."""
    return F.sha2(F.coalesce(c, F.lit("")), 256)
