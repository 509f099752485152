"""Charting notation: code dictionaries and serve-string expressions.

A serve string starts with a direction character, followed either by a
fault code, an ace mark, or the rally.  All helpers return Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charting code dictionaries: one character -> label, per family.
SERVE_DIRECTION = {"4": "W", "5": "B", "6": "T", "u": "Underhand"}
POINT_ENDING = {"@": "unforced error", "#": "forced error", "*": "winner"}
ERROR_TYPE = {"n": "net", "w": "wide", "d": "deep", "x": "wide and deep", "!": "shank", "e": "unknown"}
MODIFIER = {"+": "approach shot", "-": "net", "=": "baseline", "^": "drop volley"}

# Outcome of the second serve character: point endings, errors and modifiers.
SERVE_OUTCOME = {**POINT_ENDING, **ERROR_TYPE, **MODIFIER}

LET = "c"
ACE = "*"
NOT_FOUND = "Not Found"


def code_map(mapping: dict[str, str]) -> Column:
    """A literal map column for a code dictionary."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Label of ``key`` in ``mapping``; null for a missing or null key."""
    return F.try_element_at(code_map(mapping), key)


def strip_lets(serve: Column) -> Column:
    """Remove every let mark; null stays null and a lets-only serve becomes ''."""
    return F.translate(serve, LET, "")


def char_at(serve: Column, pos: int) -> Column:
    """The ``pos``-th character (1-based), or null when the string is shorter or null."""
    return F.nullif(F.substring(serve, pos, 1), F.lit(""))


def first_direction(serve: Column) -> Column:
    """Decoded first-serve direction; anything unknown gives ``Not Found``."""
    return F.coalesce(lookup(SERVE_DIRECTION, char_at(serve, 1)), F.lit(NOT_FOUND))


def raw_direction(serve: Column) -> Column:
    """The undecoded direction character; null for a null or empty serve."""
    return char_at(serve, 1)


def serve_and_volley(serve: Column) -> Column:
    """The second character is a modifier (the server came in); never null."""
    return F.coalesce(char_at(serve, 2).isin(list(MODIFIER)), F.lit(False))


def first_fault(second_serve: Column) -> Column:
    """The first serve missed exactly when a second serve was charted."""
    return second_serve.isNotNull()


def second_fault(second_serve: Column) -> Column:
    """With approach marks removed, the second character is an error code."""
    return F.coalesce(char_at(F.translate(second_serve, "+", ""), 2).isin(list(ERROR_TYPE)), F.lit(False))


def ace(serve: Column) -> Column:
    """The second character is the ace mark; null for a null or one-character serve."""
    return char_at(serve, 2) == F.lit(ACE)


def miss_type(serve: Column) -> Column:
    """Error label of the second character (nothing removed), else null."""
    return lookup(ERROR_TYPE, char_at(serve, 2))


def serve_outcome(serve: Column) -> Column:
    """Label of the second character as an ending, error or modifier, else null."""
    return lookup(SERVE_OUTCOME, char_at(serve, 2))


def decoded_direction(serve: Column) -> Column:
    """Direction label of the first character, null when unknown."""
    return lookup(SERVE_DIRECTION, char_at(serve, 1))
