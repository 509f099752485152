"""Match id parsing: ``<yyyyMMdd>-M-<tournament>-<round>-<player1>-<player2>``.

The pattern is anchored at the end only, so a stray prefix before the date
is tolerated, while women's (``-W-``) ids and names containing hyphens do
not match.  Underscores stand for spaces in the four text fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_ID_PATTERN = r"([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$"

BAD_MATCH_ID = "bad_match_id"
BAD_DATE = "bad_date"
OK = "ok"


def _field(c: Column, group: int) -> Column:
    return F.regexp_extract(c, MATCH_ID_PATTERN, group)


def _name(c: Column, group: int) -> Column:
    return F.translate(_field(c, group), "_", " ")


def parse_match_id(c: Column) -> Column:
    """Struct of status, match_date, year, tournament, round, player1, player2."""
    matched = c.rlike(MATCH_ID_PATTERN)
    parsed = F.try_to_date(_field(c, 1), "yyyyMMdd")
    date = F.when(matched & (F.year(parsed) >= 1), parsed)
    ok = date.isNotNull()

    def keep(v):
        return F.when(ok, v)

    status = F.when(~matched, F.lit(BAD_MATCH_ID)).when(~ok, F.lit(BAD_DATE)).otherwise(F.lit(OK))
    return F.struct(
        status.alias("status"),
        keep(date).alias("match_date"),
        keep(F.year(date)).alias("year"),
        keep(_name(c, 2)).alias("tournament"),
        keep(_name(c, 3)).alias("round"),
        keep(_name(c, 4)).alias("player1"),
        keep(_name(c, 5)).alias("player2"),
    )


def natural_order_key(pt: Column) -> Column:
    """Sort key that orders point numbers naturally: ``2`` before ``10``.

    Leading digits compare as an integer of any length (by digit count, then
    text, after dropping leading zeros); a missing or digit-free ``pt``
    sorts first, nulls before others.
    """
    digits = F.regexp_extract(pt, r"^([0-9]+)", 1)
    trimmed = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    has = digits != F.lit("")
    return F.struct(
        F.when(has, F.length(trimmed)).alias("n_digits"),
        F.when(has, trimmed).alias("digits"),
        pt.alias("pt"),
    )
