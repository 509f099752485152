"""Small summaries of each month's matches that can be merged for any period.

A month's sketch has the same size however many matches it stands for, so
figures of a year or of a decade need neither the points nor the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.matches import player_entries

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def monthly_sketches(summary: DataFrame, detail: int = 400, precision: int = 14) -> DataFrame:
    """``month, players, first_serves``: sketches of who played, and of the first-serve percentages.

    Ranks in merged sketches are off by about 2.3 / ``detail`` ** 0.9 of all
    values (1%), counts of players by about 1 / 2 ** (``precision`` / 2) (0.8%).
    """
    return (player_entries(summary).groupBy(F.trunc("match_date", "month").alias("month"))
            .agg(F.hll_sketch_agg("player", precision).alias("players"),
                 F.kll_sketch_agg_double(F.col("first_serve_pctg").cast("double"), detail).alias("first_serves")))


def merged_figures(sketches: DataFrame, period: Column) -> DataFrame:
    """Per ``period`` (an expression over ``month``): entries, about how many players, and quartiles of the first serve."""
    merged = sketches.groupBy(period.alias("period")).agg(
        F.hll_union_agg("players").alias("players"), F.kll_merge_agg_double("first_serves").alias("first_serves"))
    return merged.select("period", F.kll_sketch_get_n_double("first_serves").alias("entries"), F.hll_sketch_estimate("players").alias("players"),
                         *[F.kll_sketch_get_quantile_double("first_serves", F.lit(q)).alias(name) for name, q in QUARTILES.items()])
