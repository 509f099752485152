"""Word and white-space expressions shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage
return).  All expressions run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, or the empty text where it is null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order; empty for a null or blank text."""
    return F.array_remove(F.split(whole_text(text), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a null text."""
    return F.size(words_of(text)).cast("bigint")


def one_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(whole_text(text), SPACE_RUN, " ")
