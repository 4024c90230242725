"""Rankings and distributions over starts, plus flat cross-checks.

Report functions take the start table (``starts``) or, where regions matter,
starts with their region attached (``with_region``). Counting is per start, so
a team medal counts once per member, as in the original questions. Groups with
no qualifying start are absent, not zero. Ties are ordered by the group key.

Each count is a grouped aggregate with map-side partial counts; the final
ordering runs on the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalytics.operators.ranking import rank_by_scores
from medalytics.plans.scope import CLEANED_CTE, STARTS_CTE
from medalytics.schema import MEDALS


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col(key).asc()))


def participations_by_region(region_starts: DataFrame) -> DataFrame:
    """Regions ranked by starts; codes sharing a region are pooled."""
    return _count_by(region_starts, "region")


def golds_by_region(region_starts: DataFrame, medal: str = "Gold") -> DataFrame:
    """Regions ranked by gold starts."""
    return _count_by(region_starts.where(F.col("medal") == medal), "region")


def medals_by_region(region_starts: DataFrame) -> DataFrame:
    """Regions ranked by starts carrying any medal value."""
    return _count_by(region_starts.where(F.col("medal").isNotNull()), "region")


def city_medals_by_region(region_starts: DataFrame, city: str = "Brenmoor") -> DataFrame:
    """Medal table by region for one host city, all its editions pooled."""
    return _count_by(region_starts.where((F.col("city") == city)
                                         & F.col("medal").isNotNull()), "region")


def golds_by_athlete(starts_df: DataFrame, medal: str = "Gold") -> DataFrame:
    """Athletes ranked by gold starts; namesakes with different ids stay apart."""
    return (starts_df.where(F.col("medal") == medal)
            .groupBy(F.col("id").alias("athlete_id"), "name")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("athlete_id").asc(), F.col("name").asc()))


def golds_by_age(starts_df: DataFrame, medal: str = "Gold") -> DataFrame:
    """Gold starts per known age, oldest first; ages as stored."""
    return (starts_df.where((F.col("medal") == medal) & F.col("age").isNotNull())
            .groupBy("age").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("age").desc()))


def veteran_medals(starts_df: DataFrame, older_than: int = 50) -> DataFrame:
    """Medal starts per sport and colour for ages strictly above the limit."""
    return (starts_df.where((F.col("age") > older_than) & F.col("medal").isNotNull())
            .groupBy("sport", "medal").agg(F.count(F.lit(1)).alias("n"))
            .select("sport", "n", "medal")
            .orderBy(F.col("n").desc(), "sport", "medal"))


def events_per_edition(starts_df: DataFrame) -> DataFrame:
    """Distinct events of each edition, by year then count."""
    return (starts_df.groupBy("year", "season")
            .agg(F.count_distinct("event").alias("n"))
            .select("n", "year", "season")
            .orderBy("year", "n", "season"))


def medals_by_year(starts_df: DataFrame, sex: str = "F", season: str = "Summer") -> DataFrame:
    """Medal starts of one sex at one season's editions, per year."""
    return (starts_df.where((F.col("sex") == sex) & (F.col("season") == season)
                            & F.col("medal").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("n"))
            .select("n", "year").orderBy("year"))


def _flat_top(cleaned: DataFrame, k: int) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: a per-partition top-k
    # then a merge of k rows per partition, never a full sort.
    return (cleaned.where(F.col("noc").isNotNull())
            .groupBy("noc").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("noc").asc()).limit(k))


def flat_top_participations(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Top committee codes by cleaned staging rows, repeats counted."""
    return _flat_top(cleaned, k)


def flat_top_golds(cleaned: DataFrame, k: int = 10, medal: str = "Gold") -> DataFrame:
    """Top committee codes by cleaned gold rows."""
    return _flat_top(cleaned.where(F.col("medal") == medal), k)


def flat_top_medals(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Top committee codes by cleaned rows with any medal."""
    return _flat_top(cleaned.where(F.col("medal").isNotNull()), k)


def flat_top_athletes(cleaned: DataFrame, k: int = 10, medal: str = "Gold") -> DataFrame:
    """Top (id, name) pairs by cleaned gold rows."""
    return (cleaned.where((F.col("medal") == medal) & F.col("id").isNotNull())
            .groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("id").asc(), F.col("name").asc()).limit(k))


def flat_city_medals(cleaned: DataFrame, city: str = "Brenmoor") -> DataFrame:
    """Medal rows per committee code in one host city, no limit."""
    return (cleaned.where((F.col("city") == city) & F.col("medal").isNotNull()
                          & F.col("noc").isNotNull())
            .groupBy("noc").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("noc").asc()))


def crosscheck_flat_model(cleaned: DataFrame, region_starts: DataFrame,
                          repaired_lookup: DataFrame) -> DataFrame:
    """Region totals from flat cleaned rows against those from the model.

    Both sides are reduced to (measure, region) counts before the full outer
    join, so the join sees a few hundred rows per side.
    """
    from medalytics.plans.scope import with_region

    def tallies(df: DataFrame, alias: str) -> DataFrame:
        return (df.groupBy("region").agg(
                    F.count(F.lit(1)).alias("starts"),
                    F.count_if(F.col("medal") == "Gold").alias("golds"),
                    F.count_if(F.col("medal").isNotNull()).alias("medals"))
                .unpivot("region", ["starts", "golds", "medals"], "measure", alias))

    flat = tallies(with_region(cleaned.where(F.col("noc").isNotNull()), repaired_lookup), "flat_n")
    model = tallies(region_starts, "model_n")
    both = flat.join(model, ["measure", "region"], "full_outer")
    return (both.select("measure", "region",
                        F.coalesce("flat_n", F.lit(0)).cast("bigint").alias("flat_n"),
                        F.coalesce("model_n", F.lit(0)).cast("bigint").alias("model_n"))
            .where((F.col("flat_n") > 0) | (F.col("model_n") > 0))
            .withColumn("diff", F.col("flat_n") - F.col("model_n")))


def medal_table_by_edition(starts_df: DataFrame) -> DataFrame:
    """Official-style medal table: a team medal counts once per committee.

    A medal is a distinct (edition, committee, event, colour). Rank is the
    standard competition rank on (gold, silver, bronze).
    """
    medals = (starts_df.where(F.col("medal").isin(MEDALS))
              .select("year", "season", "noc", "event", "medal").distinct())
    table = (medals.groupBy("year", "season", "noc").agg(
                 F.count_if(F.col("medal") == "Gold").alias("gold"),
                 F.count_if(F.col("medal") == "Silver").alias("silver"),
                 F.count_if(F.col("medal") == "Bronze").alias("bronze"))
             .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))
    ranked = rank_by_scores(table, ["gold", "silver", "bronze"], by=["year", "season"])
    return ranked.select("year", "season", "noc", "gold", "silver", "bronze", "total", "rank")


def cumulative_medals_by_noc(starts_df: DataFrame) -> DataFrame:
    """Medal starts per committee and year with the running total.

    The window runs over one row per (committee, year) after aggregation,
    so a committee's partition holds its years, not its starts.
    """
    per_year = (starts_df.where(F.col("medal").isNotNull())
                .groupBy("noc", "year").agg(F.count(F.lit(1)).alias("n")))
    running = (Window.partitionBy("noc").orderBy("year")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_year.withColumn("cumulative", F.sum("n").over(running).cast("bigint"))


def medal_rollup_region_noc(region_starts: DataFrame) -> DataFrame:
    """Medal counts with subtotals by region, committee and colour.

    ``level`` is the number of rolled-up columns: 0 for (region, noc, medal),
    3 for the grand total.
    """
    rolled = (region_starts.where(F.col("medal").isNotNull())
              .rollup("region", "noc", "medal")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select("region", "noc", "medal", level.cast("int").alias("level"), "n")


def medals_per_noc_sport(starts_df: DataFrame) -> DataFrame:
    """Medal starts per committee and sport, by exact colour and in total."""
    return (starts_df.where(F.col("medal").isNotNull())
            .groupBy("noc", "sport").agg(
                F.count_if(F.col("medal") == "Gold").alias("gold"),
                F.count_if(F.col("medal") == "Silver").alias("silver"),
                F.count_if(F.col("medal") == "Bronze").alias("bronze"),
                F.count(F.lit(1)).alias("total")))


def top_athletes_per_sport(starts_df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best athletes of each sport by golds then medals, ties kept."""
    per_athlete = (starts_df.where(F.col("medal").isNotNull())
                   .groupBy("sport", F.col("id").alias("athlete_id")).agg(
                       F.count_if(F.col("medal") == "Gold").alias("gold"),
                       F.count(F.lit(1)).alias("medals")))
    ranked = rank_by_scores(per_athlete, ["gold", "medals"], by=["sport"], max_rank=k)
    return ranked.select("sport", "athlete_id", "gold", "medals", "rank")


def medal_streaks(starts_df: DataFrame) -> DataFrame:
    """Longest run of consecutive editions with a medal, per committee, event and season.

    Editions of a season are numbered in year order (a table of one row per
    edition, bounded by the calendar); a committee's medal editions in an
    event form islands of consecutive numbers, found by subtracting a row
    number. Windows are partitioned by (committee, event, season), whose
    size is at most the number of editions. Ties keep the earliest run.
    """
    editions = starts_df.select("year", "season").distinct()
    numbered = editions.withColumn(
        "_edition", F.row_number().over(Window.partitionBy("season").orderBy("year")))
    won = (starts_df.where(F.col("medal").isin(MEDALS))
           .select("noc", "event", "year", "season").distinct()
           .join(numbered, ["year", "season"]))
    order = Window.partitionBy("noc", "event", "season").orderBy("_edition")
    runs = (won.withColumn("_island", F.col("_edition") - F.row_number().over(order))
            .groupBy("noc", "event", "season", "_island")
            .agg(F.count(F.lit(1)).alias("longest"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))
    best = F.max_by(F.struct("longest", "first_year", "last_year"),
                    F.struct(F.col("longest"), -F.col("first_year")))
    return (runs.groupBy("noc", "event", "season").agg(best.alias("_b"))
            .select("noc", "event", "season", F.col("_b.longest").alias("longest"),
                    F.col("_b.first_year").alias("first_year"),
                    F.col("_b.last_year").alias("last_year")))


# Reference SQL (DuckDB) for the reports above, over the stored tables.

PARTICIPATIONS_BY_REGION_SQL = STARTS_CTE + """
SELECT region, count(*)::BIGINT AS n FROM region_starts
GROUP BY region ORDER BY n DESC, region
"""

GOLDS_BY_REGION_SQL = STARTS_CTE + """
SELECT region, count(*)::BIGINT AS n FROM region_starts WHERE medal = 'Gold'
GROUP BY region ORDER BY n DESC, region
"""

MEDALS_BY_REGION_SQL = STARTS_CTE + """
SELECT region, count(*)::BIGINT AS n FROM region_starts WHERE medal IS NOT NULL
GROUP BY region ORDER BY n DESC, region
"""

CITY_MEDALS_BY_REGION_SQL = STARTS_CTE + """
SELECT region, count(*)::BIGINT AS n FROM region_starts
WHERE medal IS NOT NULL AND city = 'Brenmoor'
GROUP BY region ORDER BY n DESC, region
"""

GOLDS_BY_ATHLETE_SQL = STARTS_CTE + """
SELECT id AS athlete_id, name, count(*)::BIGINT AS n FROM starts WHERE medal = 'Gold'
GROUP BY id, name ORDER BY n DESC, athlete_id, name
"""

GOLDS_BY_AGE_SQL = STARTS_CTE + """
SELECT age, count(*)::BIGINT AS n FROM starts WHERE medal = 'Gold' AND age IS NOT NULL
GROUP BY age ORDER BY age DESC
"""

VETERAN_MEDALS_SQL = STARTS_CTE + """
SELECT sport, count(*)::BIGINT AS n, medal FROM starts
WHERE age > 50 AND medal IS NOT NULL
GROUP BY sport, medal ORDER BY n DESC, sport, medal
"""

EVENTS_PER_EDITION_SQL = STARTS_CTE + """
SELECT count(DISTINCT event)::BIGINT AS n, year, season FROM starts
GROUP BY year, season ORDER BY year, n, season
"""

WOMEN_SUMMER_MEDALS_BY_YEAR_SQL = STARTS_CTE + """
SELECT count(*)::BIGINT AS n, year FROM starts
WHERE sex = 'F' AND season = 'Summer' AND medal IS NOT NULL
GROUP BY year ORDER BY year
"""

FLAT_TOP_PARTICIPATIONS_SQL = CLEANED_CTE + """
SELECT noc, count(*)::BIGINT AS n FROM cleaned WHERE noc IS NOT NULL
GROUP BY noc ORDER BY n DESC, noc LIMIT 10
"""

FLAT_TOP_GOLDS_SQL = CLEANED_CTE + """
SELECT noc, count(*)::BIGINT AS n FROM cleaned WHERE noc IS NOT NULL AND medal = 'Gold'
GROUP BY noc ORDER BY n DESC, noc LIMIT 10
"""

FLAT_TOP_MEDALS_SQL = CLEANED_CTE + """
SELECT noc, count(*)::BIGINT AS n FROM cleaned WHERE noc IS NOT NULL AND medal IS NOT NULL
GROUP BY noc ORDER BY n DESC, noc LIMIT 10
"""

FLAT_TOP_ATHLETES_SQL = CLEANED_CTE + """
SELECT id, name, count(*)::BIGINT AS n FROM cleaned WHERE id IS NOT NULL AND medal = 'Gold'
GROUP BY id, name ORDER BY n DESC, id, name LIMIT 10
"""

FLAT_CITY_MEDALS_SQL = CLEANED_CTE + """
SELECT noc, count(*)::BIGINT AS n FROM cleaned
WHERE noc IS NOT NULL AND medal IS NOT NULL AND city = 'Brenmoor'
GROUP BY noc ORDER BY n DESC, noc
"""

CROSSCHECK_FLAT_MODEL_SQL = STARTS_CTE + """,
cleaned AS (
    SELECT * FROM result_rows WHERE NOT coalesce(year < 1920 OR sport LIKE 'Art%', false)
),
flat AS (
    SELECT l.region, c.medal FROM cleaned c JOIN lookup l ON c.noc = l.noc
),
flat_t AS (
    SELECT 'starts' AS measure, region, count(*) AS n FROM flat GROUP BY region
    UNION ALL SELECT 'golds', region, count(*) FROM flat WHERE medal = 'Gold' GROUP BY region
    UNION ALL SELECT 'medals', region, count(*) FROM flat WHERE medal IS NOT NULL GROUP BY region
),
model_t AS (
    SELECT 'starts' AS measure, region, count(*) AS n FROM region_starts GROUP BY region
    UNION ALL SELECT 'golds', region, count(*) FROM region_starts WHERE medal = 'Gold' GROUP BY region
    UNION ALL SELECT 'medals', region, count(*) FROM region_starts WHERE medal IS NOT NULL GROUP BY region
)
SELECT coalesce(f.measure, m.measure) AS measure, coalesce(f.region, m.region) AS region,
       coalesce(f.n, 0)::BIGINT AS flat_n, coalesce(m.n, 0)::BIGINT AS model_n,
       (coalesce(f.n, 0) - coalesce(m.n, 0))::BIGINT AS diff
FROM flat_t f FULL OUTER JOIN model_t m ON f.measure = m.measure AND f.region = m.region
"""

MEDAL_TABLE_BY_EDITION_SQL = STARTS_CTE + """,
medals AS (
    SELECT DISTINCT year, season, noc, event, medal FROM starts
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
),
t AS (
    SELECT year, season, noc,
           count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold,
           count(*) FILTER (WHERE medal = 'Silver')::BIGINT AS silver,
           count(*) FILTER (WHERE medal = 'Bronze')::BIGINT AS bronze
    FROM medals GROUP BY year, season, noc
)
SELECT a.year, a.season, a.noc, a.gold, a.silver, a.bronze,
       (a.gold + a.silver + a.bronze)::BIGINT AS total,
       (1 + (SELECT count(*) FROM t b WHERE b.year = a.year AND b.season = a.season
             AND (b.gold > a.gold OR (b.gold = a.gold AND b.silver > a.silver)
                  OR (b.gold = a.gold AND b.silver = a.silver AND b.bronze > a.bronze))))::INT AS rank
FROM t a
"""

CUMULATIVE_MEDALS_BY_NOC_SQL = STARTS_CTE + """,
py AS (SELECT noc, year, count(*) AS n FROM starts WHERE medal IS NOT NULL GROUP BY noc, year)
SELECT a.noc, a.year, a.n::BIGINT AS n,
       (SELECT sum(b.n) FROM py b WHERE b.noc = a.noc AND b.year <= a.year)::BIGINT AS cumulative
FROM py a
"""

MEDAL_ROLLUP_REGION_NOC_SQL = STARTS_CTE + """,
m AS (SELECT region, noc, medal FROM region_starts WHERE medal IS NOT NULL)
SELECT region, noc, medal, 0 AS level, count(*)::BIGINT AS n FROM m GROUP BY region, noc, medal
UNION ALL SELECT region, noc, NULL, 1, count(*)::BIGINT FROM m GROUP BY region, noc
UNION ALL SELECT region, NULL, NULL, 2, count(*)::BIGINT FROM m GROUP BY region
UNION ALL SELECT NULL, NULL, NULL, 3, count(*)::BIGINT FROM m
"""

MEDALS_PER_NOC_SPORT_SQL = STARTS_CTE + """
SELECT noc, sport,
       count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold,
       count(*) FILTER (WHERE medal = 'Silver')::BIGINT AS silver,
       count(*) FILTER (WHERE medal = 'Bronze')::BIGINT AS bronze,
       count(*)::BIGINT AS total
FROM starts WHERE medal IS NOT NULL GROUP BY noc, sport
"""

TOP_ATHLETES_PER_SPORT_SQL = STARTS_CTE + """,
pa AS (
    SELECT sport, id AS athlete_id,
           count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold,
           count(*)::BIGINT AS medals
    FROM starts WHERE medal IS NOT NULL GROUP BY sport, id
),
r AS (
    SELECT a.*, (1 + (SELECT count(*) FROM pa b WHERE b.sport = a.sport
                      AND (b.gold > a.gold OR (b.gold = a.gold AND b.medals > a.medals))))::INT AS rank
    FROM pa a
)
SELECT sport, athlete_id, gold, medals, rank FROM r WHERE rank <= 3
"""

MEDAL_STREAKS_SQL = STARTS_CTE + """,
ed AS (SELECT year, season, row_number() OVER (PARTITION BY season ORDER BY year) AS e
       FROM (SELECT DISTINCT year, season FROM starts)),
won AS (SELECT DISTINCT s.noc, s.event, s.year, s.season, ed.e FROM starts s
        JOIN ed ON s.year = ed.year AND s.season = ed.season
        WHERE s.medal IN ('Gold', 'Silver', 'Bronze')),
isl AS (SELECT *, e - row_number() OVER (PARTITION BY noc, event, season ORDER BY e) AS g FROM won),
runs AS (SELECT noc, event, season, g, count(*)::BIGINT AS longest, min(year) AS first_year,
                max(year) AS last_year FROM isl GROUP BY noc, event, season, g)
SELECT noc, event, season, longest, first_year, last_year FROM (
    SELECT *, row_number() OVER (PARTITION BY noc, event, season
                                 ORDER BY longest DESC, first_year) AS rk FROM runs)
WHERE rk = 1
"""
