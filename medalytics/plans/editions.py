"""Questions that compare editions of one season with each other.

An edition is a (year, season) with a start; every season value is taken on its
own. Each job first reduces the starts to one row per edition and committee,
athlete or event, and works on that smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalytics.plans.scope import STARTS_CTE


def host_advantage(starts_df: DataFrame, hosts: DataFrame, repaired_lookup: DataFrame) -> DataFrame:
    """Each committee's medals at editions in its own region, against its mean elsewhere.

    An edition with several host cities is a home edition for the committees of all
    their regions. Only editions at which the committee started count.
    """
    medals = (starts_df.groupBy("noc", "year", "season").agg(F.count("medal").alias("medals")))
    home = (hosts.select("year", "season", "region").join(repaired_lookup.select("noc", "region"), "region")
            .select("noc", "year", "season", F.lit(True).alias("home")).distinct())
    marked = medals.join(home, ["noc", "year", "season"], "left").na.fill(False, ["home"])
    away = (marked.where("NOT home").groupBy("noc", "season")
            .agg(F.count(F.lit(1)).alias("n_away"), F.avg("medals").alias("away_mean")))
    return (marked.where("home").join(away, ["noc", "season"], "left")
            .select("noc", "year", "season", F.col("medals").alias("home_medals"),
                    F.coalesce("n_away", F.lit(0)).cast("long").alias("n_away"), "away_mean"))


def athlete_retention(starts_df: DataFrame) -> DataFrame:
    """How many athletes of each debut edition started at each later one."""
    seen = starts_df.select("season", "id", "year").distinct()
    debuts = seen.groupBy("season", "id").agg(F.min("year").alias("debut_year"))
    counts = (seen.join(debuts, ["season", "id"]).groupBy("season", "debut_year", "year")
              .agg(F.count(F.lit(1)).alias("n_athletes")))
    cohort = Window.partitionBy("season", "debut_year").orderBy("year")
    return counts.withColumn("share", F.col("n_athletes") / F.first("n_athletes").over(cohort))


def programme_changes(starts_df: DataFrame) -> DataFrame:
    """Events that an edition added, brought back or dropped since the one before it.

    Editions are numbered per season. An event held at edition n and next at a later
    one than n + 1 was dropped at n + 1 and returned then.
    """
    held = starts_df.select("season", "year", "event").distinct()
    by_year = Window.partitionBy("season").orderBy("year")
    editions = (held.select("season", "year").distinct()
                .select("season", "year", F.row_number().over(by_year).alias("edition")))
    of_event = Window.partitionBy("season", "event").orderBy("edition")
    runs = held.join(editions, ["season", "year"]).select(
        "season", "event", "edition", F.lag("edition").over(of_event).alias("before"),
        F.lead("edition").over(of_event).alias("after"))
    came = runs.where("edition > 1 AND (before IS NULL OR before < edition - 1)").select(
        "season", "event", "edition", F.when(F.col("before").isNull(), "new").otherwise("returned").alias("change"))
    went = runs.where("after IS NULL OR after > edition + 1").select(
        "season", "event", (F.col("edition") + 1).alias("edition"), F.lit("dropped").alias("change"))
    # Nothing is dropped after a season's last edition: there is no edition to join.
    return came.unionByName(went).join(editions, ["season", "edition"]).select("season", "year", "event", "change")


# Reference SQL (DuckDB).

HOST_ADVANTAGE_SQL = STARTS_CTE + """,
m AS (
    SELECT noc, year, season, count(medal) AS medals,
           EXISTS (SELECT 1 FROM edition_hosts h JOIN lookup l ON l.region = h.region
                   WHERE l.noc = s.noc AND h.year = s.year AND h.season = s.season) AS home
    FROM starts s GROUP BY noc, year, season
)
SELECT noc, year, season, medals::BIGINT AS home_medals,
       (SELECT count(*) FROM m a WHERE a.noc = m.noc AND a.season = m.season AND NOT a.home)::BIGINT AS n_away,
       (SELECT avg(medals) FROM m a WHERE a.noc = m.noc AND a.season = m.season AND NOT a.home) AS away_mean
FROM m WHERE home
"""

ATHLETE_RETENTION_SQL = STARTS_CTE + """,
seen AS (SELECT DISTINCT season, year, id, min(year) OVER (PARTITION BY season, id) AS debut_year FROM starts),
counts AS (SELECT season, debut_year, year, count(*)::BIGINT AS n_athletes FROM seen GROUP BY ALL)
SELECT c.*, c.n_athletes / d.n_athletes AS share
FROM counts c JOIN counts d ON d.season = c.season AND d.debut_year = c.debut_year AND d.year = d.debut_year
"""

PROGRAMME_CHANGES_SQL = STARTS_CTE + """,
held AS (SELECT DISTINCT season, year, event FROM starts),
editions AS (
    SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS previous
    FROM (SELECT DISTINCT season, year FROM held)
)
SELECT e.season, e.year, h.event,
       CASE WHEN EXISTS (SELECT 1 FROM held o WHERE o.season = h.season AND o.event = h.event AND o.year < e.year)
            THEN 'returned' ELSE 'new' END AS change
FROM editions e JOIN held h ON h.season = e.season AND h.year = e.year
WHERE e.previous IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM held o WHERE o.season = h.season AND o.event = h.event AND o.year = e.previous)
UNION ALL
SELECT e.season, e.year, h.event, 'dropped'
FROM editions e JOIN held h ON h.season = e.season AND h.year = e.previous
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.season = h.season AND o.event = h.event AND o.year = e.year)
"""
