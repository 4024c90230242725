"""medalytics: multi-sport competition results on Spark.

Load delivered results files, clean and validate them, split them into a
normalised model (regions, athletes, entries, participations), prove the split
lost nothing, and compute medal tables, rankings, career and transfer reports
and a live medal table from an award feed. Every job is a DataFrame plan that
Spark partitions and shuffles; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
