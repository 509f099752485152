"""courtline: point-by-point tennis serve analytics on Spark.

Every job is a chain of DataFrame transformations: charted points are
cleaned and decoded, aggregated into match rows, merged into stored
player/tournament/match tables, unpivoted into player-match features and
used to fit, evaluate and apply logistic win-probability models.
"""

__version__ = "0.1.0"
