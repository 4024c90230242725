"""Profiling and validation of the staging results and the lookup.

Checks run on the rows as delivered (``result_rows``) or on cleaned rows,
as each rule states; each returns its violations, and the model build turns
them into a report or a hard stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.operators import constraints, profile
from medalytics.plans.scope import CLEANED_CTE, STARTS_CTE
from medalytics.schema import (ATHLETE_COLUMNS, DOMAINS, REQUIRED_COLUMNS,
                               RESULT_COLUMNS, START_KEY)


def table_shape(cleaned: DataFrame) -> DataFrame:
    """Columns and rows of the cleaned staging table."""
    return profile.table_shape(cleaned)


def distinct_nocs(repaired_lookup: DataFrame) -> DataFrame:
    """Distinct committee codes in the repaired lookup."""
    return repaired_lookup.agg(F.count_distinct("noc").alias("n"))


def distinct_athletes(cleaned: DataFrame) -> DataFrame:
    """Distinct athlete ids among cleaned rows."""
    return cleaned.agg(F.count_distinct("id").alias("n"))


def medal_rows(cleaned: DataFrame, medal: str = "Gold") -> DataFrame:
    """Cleaned rows whose medal equals the value exactly."""
    return cleaned.agg(F.count_if(F.col("medal") == medal).alias("n"))


def name_matches(cleaned: DataFrame, pattern: str = "Ka %") -> DataFrame:
    """Cleaned rows whose whole name matches a LIKE pattern, case-sensitive."""
    return cleaned.agg(F.count_if(F.col("name").like(pattern)).alias("n"))


def missing_values(cleaned: DataFrame) -> DataFrame:
    """Rows lacking age, height or weight, separately and combined."""
    return profile.missing_values(cleaned, ["age", "height", "weight"])


def varying_attributes(cleaned: DataFrame) -> DataFrame:
    """Which attributes vary within an athlete id."""
    cols = ["name", "sex", "age", "height", "weight", "team", "noc", "medal"]
    return profile.varying_attributes(cleaned, "id", cols)


def column_profile(results: DataFrame) -> DataFrame:
    """Nulls, distinct values and range of every staging column."""
    return profile.column_profile(results)


def check_required(results: DataFrame) -> DataFrame:
    """Null counts of the required staging columns, zeros included."""
    return constraints.null_counts(results, REQUIRED_COLUMNS)


def check_domain(results: DataFrame) -> DataFrame:
    """Sex and season values outside their allowed sets."""
    return constraints.domain_violations(results, DOMAINS)


def check_primary_key(cleaned: DataFrame) -> DataFrame:
    """Athlete-and-entry keys repeated or partly null among cleaned rows."""
    return constraints.key_violations(cleaned, START_KEY)


def check_foreign_key(cleaned: DataFrame, raw_lookup: DataFrame) -> DataFrame:
    """Codes of cleaned rows missing from the unrepaired lookup, with row counts."""
    return (constraints.orphans(cleaned.select("noc"), raw_lookup, ["noc"])
            .groupBy("noc").agg(F.count(F.lit(1)).alias("n")))


def conflicting_athletes(starts_df: DataFrame) -> DataFrame:
    """Athlete ids whose starts carry several (name, sex, height, weight) tuples."""
    return (constraints.attribute_versions(starts_df, "id", ATHLETE_COLUMNS[1:])
            .withColumnRenamed("id", "athlete_id"))


def check_games_label(results: DataFrame) -> DataFrame:
    """Rows whose games label is not exactly year, one space and season."""
    label = F.concat(F.col("year").cast("string"), F.lit(" "), F.col("season"))
    agrees = F.coalesce(F.col("games") == label, F.lit(False))
    return results.where(~agrees).select("id", "games", "year", "season")


# Reference SQL (DuckDB).

TABLE_SHAPE_SQL = CLEANED_CTE + "SELECT 15 AS n_columns, count(*)::BIGINT AS n_rows FROM cleaned"

DISTINCT_NOCS_SQL = STARTS_CTE + "SELECT count(DISTINCT noc)::BIGINT AS n FROM lookup"

DISTINCT_ATHLETES_SQL = CLEANED_CTE + "SELECT count(DISTINCT id)::BIGINT AS n FROM cleaned"

GOLD_ROWS_SQL = CLEANED_CTE + "SELECT count(*)::BIGINT AS n FROM cleaned WHERE medal = 'Gold'"

NAME_PREFIX_COUNT_SQL = CLEANED_CTE + "SELECT count(*)::BIGINT AS n FROM cleaned WHERE name LIKE 'Ka %'"

MISSING_VALUES_SQL = CLEANED_CTE + """
SELECT count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_null_age,
       count(*) FILTER (WHERE height IS NULL)::BIGINT AS n_null_height,
       count(*) FILTER (WHERE weight IS NULL)::BIGINT AS n_null_weight,
       count(*) FILTER (WHERE age IS NULL OR height IS NULL OR weight IS NULL)::BIGINT AS n_any,
       count(*) FILTER (WHERE age IS NULL AND height IS NULL AND weight IS NULL)::BIGINT AS n_all
FROM cleaned
"""

VARYING_ATTRIBUTES_SQL = CLEANED_CTE + """,
k AS (
    SELECT id,
           count(DISTINCT name) AS d_name, count(name) AS c_name,
           count(DISTINCT sex) AS d_sex, count(sex) AS c_sex,
           count(DISTINCT age) AS d_age, count(age) AS c_age,
           count(DISTINCT height) AS d_height, count(height) AS c_height,
           count(DISTINCT weight) AS d_weight, count(weight) AS c_weight,
           count(DISTINCT team) AS d_team, count(team) AS c_team,
           count(DISTINCT noc) AS d_noc, count(noc) AS c_noc,
           count(DISTINCT medal) AS d_medal, count(medal) AS c_medal,
           count(*) AS r
    FROM cleaned WHERE id IS NOT NULL GROUP BY id
)
SELECT 'name' AS "column", count(*) FILTER (WHERE d_name > 1 OR (c_name > 0 AND c_name < r))::BIGINT AS n_keys FROM k
UNION ALL SELECT 'sex', count(*) FILTER (WHERE d_sex > 1 OR (c_sex > 0 AND c_sex < r)) FROM k
UNION ALL SELECT 'age', count(*) FILTER (WHERE d_age > 1 OR (c_age > 0 AND c_age < r)) FROM k
UNION ALL SELECT 'height', count(*) FILTER (WHERE d_height > 1 OR (c_height > 0 AND c_height < r)) FROM k
UNION ALL SELECT 'weight', count(*) FILTER (WHERE d_weight > 1 OR (c_weight > 0 AND c_weight < r)) FROM k
UNION ALL SELECT 'team', count(*) FILTER (WHERE d_team > 1 OR (c_team > 0 AND c_team < r)) FROM k
UNION ALL SELECT 'noc', count(*) FILTER (WHERE d_noc > 1 OR (c_noc > 0 AND c_noc < r)) FROM k
UNION ALL SELECT 'medal', count(*) FILTER (WHERE d_medal > 1 OR (c_medal > 0 AND c_medal < r)) FROM k
"""

CHECK_REQUIRED_SQL = """
SELECT 'id' AS "column", count(*) FILTER (WHERE id IS NULL)::BIGINT AS n FROM result_rows
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM result_rows
UNION ALL SELECT 'team', count(*) FILTER (WHERE team IS NULL) FROM result_rows
UNION ALL SELECT 'noc', count(*) FILTER (WHERE noc IS NULL) FROM result_rows
UNION ALL SELECT 'games', count(*) FILTER (WHERE games IS NULL) FROM result_rows
UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM result_rows
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM result_rows
UNION ALL SELECT 'sport', count(*) FILTER (WHERE sport IS NULL) FROM result_rows
UNION ALL SELECT 'event', count(*) FILTER (WHERE event IS NULL) FROM result_rows
"""

CHECK_DOMAIN_SQL = """
SELECT 'sex' AS "column", sex AS value, count(*)::BIGINT AS n FROM result_rows
WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F') GROUP BY sex
UNION ALL
SELECT 'season', season, count(*)::BIGINT FROM result_rows
WHERE season IS NOT NULL AND season NOT IN ('Summer', 'Winter') GROUP BY season
"""

CHECK_PRIMARY_KEY_SQL = CLEANED_CTE + """
SELECT id, noc, year, season, city, sport, event, count(*)::BIGINT AS n FROM cleaned
GROUP BY id, noc, year, season, city, sport, event
HAVING count(*) > 1 OR id IS NULL OR noc IS NULL OR year IS NULL OR season IS NULL
    OR city IS NULL OR sport IS NULL OR event IS NULL
"""

CHECK_FOREIGN_KEY_SQL = CLEANED_CTE + """
SELECT noc, count(*)::BIGINT AS n FROM cleaned
WHERE noc IS NOT NULL AND noc NOT IN (SELECT noc FROM committee_codes WHERE noc IS NOT NULL)
GROUP BY noc
"""

CONFLICTING_ATHLETES_SQL = STARTS_CTE + """
SELECT id AS athlete_id, count(*)::BIGINT AS n_versions
FROM (SELECT DISTINCT id, name, sex, height, weight FROM starts)
GROUP BY id HAVING count(*) > 1
"""

CHECK_GAMES_LABEL_SQL = """
SELECT id, games, year, season FROM result_rows
WHERE year IS NULL OR season IS NULL OR games IS NULL
   OR games <> CAST(year AS VARCHAR) || ' ' || season
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
       count(DISTINCT {c})::BIGINT AS n_distinct,
       CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
FROM result_rows""" for c in RESULT_COLUMNS)
