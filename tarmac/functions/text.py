"""Token and initial-letter expressions for the word jobs.

A token is a maximal run of characters other than the five separators below. Every
other character (no-break space, zero-width space, punctuation, any letter) belongs to
the token, and tokens are compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
SEPARATOR_RUN = r"[ \t\n\r\f]+"

# Initial letters kept by the filtered word count, in bucket order 0..4.
FILTER_LETTERS = ["m", "n", "o", "p", "q"]


def tokens(line: Column | str) -> Column:
    """The tokens of ``line`` as an array, in order; never an empty token."""
    return F.array_remove(F.split(F.col(line) if isinstance(line, str) else line, SEPARATOR_RUN), "")


def initial_bucket(word: Column | str, letters: list[str] = FILTER_LETTERS) -> Column:
    """0-based index of the word's lower-cased first character in ``letters``; -1 if absent."""
    w = F.col(word) if isinstance(word, str) else word
    first = F.lower(F.substring(w, 1, 1))
    return (F.array_position(F.array(*[F.lit(c) for c in letters]), first) - 1).cast("int")


def has_kept_initial(word: Column | str, letters: list[str] = FILTER_LETTERS) -> Column:
    """True when the word's first character, lower-cased, is one of ``letters``."""
    return initial_bucket(word, letters) >= 0


def utf8_length(text: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    t = F.col(text) if isinstance(text, str) else text
    return F.octet_length(t).cast("long")
