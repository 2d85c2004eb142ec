"""Words and vocabulary features of a text.

Words: each of ``? ! . , ; :`` becomes a space, every other character that is neither alphabetic
nor white space is deleted (so digits, apostrophes and hyphens vanish inside words), the rest is
split on white space, and each word is lower-cased with full Unicode case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from social_stream.functions.timeutil import col_

# Characters that separate words, as the vocabulary features define them.
SEPARATORS = "?!.,;:"
NON_WORD = r"[^\p{IsAlphabetic}\p{IsWhite_Space}]"
WHITE_SPACE = r"\p{IsWhite_Space}+"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Capital sigma at the end of a word lowers to the final form (Unicode Final_Sigma rule);
# Spark's lower() maps code points one by one and would give the medial form.
_FINAL_SIGMA = r"(?<=" + _CASED + r")Σ(?!" + _CASED + r")"


def lower_word(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, _FINAL_SIGMA, "ς"))


def tokenize(text: Column | str) -> Column:
    """Lower-case words of ``text`` in text order, repeats kept; empty for no words or null."""
    spaced = F.translate(F.coalesce(col_(text), F.lit("")), SEPARATORS, " " * len(SEPARATORS))
    letters = F.regexp_replace(spaced, NON_WORD, "")
    pieces = F.split(letters, WHITE_SPACE)
    words = F.filter(pieces, lambda w: F.length(w) > 0)
    return F.transform(words, lower_word)


def unique_words(words: Column | str) -> Column:
    """Number of distinct words."""
    return F.size(F.array_distinct(col_(words))).cast("long")


def unique_bigrams(words: Column | str, drop_last: bool = True) -> Column:
    """Number of distinct adjacent word pairs; by default the text's last pair is left out.

    Words never contain white space, so a pair is joined with a space without ambiguity.
    """
    w = col_(words)
    n_pairs = F.size(w) - (2 if drop_last else 1)
    firsts = F.slice(w, 1, F.greatest(n_pairs, F.lit(0)))
    seconds = F.slice(w, 2, F.greatest(n_pairs, F.lit(0)))
    pairs = F.zip_with(firsts, seconds, lambda a, b: F.concat_ws(" ", a, b))
    counted = F.when(n_pairs > 0, F.size(F.array_distinct(pairs))).otherwise(0)
    return counted.cast("long")


def capped_ratio(n: Column | str, cap: int = 64) -> Column:
    """``min(n, cap) / cap``."""
    return F.least(col_(n), F.lit(cap)).cast("double") / F.lit(float(cap))
