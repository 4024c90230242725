"""Cleaning: the scope of the study, the lookup repair and the start table.

*Cleaned rows* are the staging rows left after dropping early editions and
art events; repeats are kept. *Starts* are what the normalised model holds:
distinct cleaned rows (the games label ignored) whose keys are all present and
whose committee code is in the repaired lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.functions.predicates import all_present
from medalytics.schema import (ENTRY_KEY, MIN_YEAR, OUT_OF_SCOPE_SPORT,
                               RECODE_NOC, RECODE_REGION, START_COLUMNS)


def drop_out_of_scope(results: DataFrame, min_year: int = MIN_YEAR,
                      sport_like: str = OUT_OF_SCOPE_SPORT) -> DataFrame:
    """Remove rows before ``min_year`` or of a sport matching ``sport_like``.

    A row whose test is unknown (null year or sport) stays; this is a filter
    only, so it fuses with the scan and pushes ``year`` into Parquet.
    """
    return results.where((F.col("year").isNull() | (F.col("year") >= min_year))
                         & (F.col("sport").isNull() | ~F.col("sport").like(sport_like)))


def recode_noc(lookup: DataFrame, region: str = RECODE_REGION,
               noc: str = RECODE_NOC) -> DataFrame:
    """Give the lookup row of ``region`` the code the results use.

    Idempotent: a second application changes nothing.
    """
    return lookup.withColumn(
        "noc", F.when(F.col("region") == F.lit(region), F.lit(noc)).otherwise(F.col("noc")))


def lookup_codes(lookup: DataFrame) -> DataFrame:
    """Distinct codes of a lookup."""
    return lookup.select("noc").where(F.col("noc").isNotNull()).distinct()


def known_rows(results: DataFrame, repaired_lookup: DataFrame,
               min_year: int = MIN_YEAR, sport_like: str = OUT_OF_SCOPE_SPORT) -> DataFrame:
    """The rows that starts are taken from: in scope, with a full key and a known committee.

    Repeats are kept, so nothing is shuffled; the lookup is broadcast while it is small.
    """
    keyed = (results
             .where((F.col("year") >= min_year) & ~F.col("sport").like(sport_like))
             .where(all_present(["id"] + ENTRY_KEY)))
    return keyed.join(lookup_codes(repaired_lookup), "noc", "left_semi").select(*START_COLUMNS)


def starts(results: DataFrame, repaired_lookup: DataFrame,
           min_year: int = MIN_YEAR, sport_like: str = OUT_OF_SCOPE_SPORT) -> DataFrame:
    """Distinct in-scope starts with a full key and a known committee.

    Plan: the scope and null filters run in the scan stage; the semi-join to
    the lookup, which Spark broadcasts while it is small, drops unknown codes before the one
    shuffle, by athlete. Equal rows meet there, so they are looked for after it: few
    rows repeat, and a task that looked for them before it would hold all that it
    reads. An athlete's rows, which share most values, stay together and compress
    well, and what is grouped by athlete later needs no other shuffle.
    """
    return known_rows(results, repaired_lookup, min_year, sport_like).repartition("id").distinct()


def with_region(starts_df: DataFrame, repaired_lookup: DataFrame) -> DataFrame:
    """Attach each start's region through its committee code.

    The lookup is a fixed-size dimension (one row per code), so Spark
    broadcasts it and the fact rows never shuffle for it.
    """
    regions = repaired_lookup.select("noc", "region").dropDuplicates(["noc"])
    return starts_df.join(regions, "noc", "inner")


# SQL over the stored tables (DuckDB dialect) that states the same sets; the
# report constants elsewhere build on these common table expressions.
STARTS_CTE = """
WITH lookup AS (
    SELECT CASE WHEN region = 'Sandoria' THEN 'XSD' ELSE noc END AS noc, region, notes
    FROM committee_codes
),
starts AS (
    SELECT DISTINCT id, name, sex, age, height, weight, team, noc, year, season,
           city, sport, event, medal
    FROM result_rows
    WHERE year >= 1920 AND sport NOT LIKE 'Art%'
      AND id IS NOT NULL AND noc IS NOT NULL AND year IS NOT NULL
      AND season IS NOT NULL AND city IS NOT NULL AND sport IS NOT NULL
      AND event IS NOT NULL
      AND noc IN (SELECT noc FROM lookup)
),
region_starts AS (
    SELECT s.*, l.region FROM starts s JOIN lookup l ON s.noc = l.noc
)
"""

CLEANED_CTE = """
WITH cleaned AS (
    SELECT * FROM result_rows
    WHERE NOT coalesce(year < 1920 OR sport LIKE 'Art%', false)
)
"""

DROP_OUT_OF_SCOPE_SQL = CLEANED_CTE + "SELECT * FROM cleaned"

RECODE_NOC_SQL = """
SELECT CASE WHEN region = 'Sandoria' THEN 'XSD' ELSE noc END AS noc, region, notes
FROM committee_codes
"""
