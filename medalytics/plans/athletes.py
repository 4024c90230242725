"""One row per athlete: conflicting names, sexes, heights and weights settled by vote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalytics.operators import constraints
from medalytics.plans.scope import STARTS_CTE
from medalytics.schema import DOMAINS
from medalytics.session import stored
from medalytics.sources import sinks

TEXTS, NUMBERS = ["name", "sex"], ["height", "weight"]


def profiles(starts_df: DataFrame) -> DataFrame:
    """(id, name, sex, height, weight, n): starts with each set of attributes.

    Trailing spaces of names do not count, and a sex outside its domain is unknown.
    """
    sex = F.when(F.col("sex").isin(DOMAINS["sex"]), F.col("sex"))
    return (starts_df.withColumns({"name": F.rtrim("name"), "sex": sex})
            .groupBy("id", *TEXTS, *NUMBERS).agg(F.count(F.lit(1)).alias("n")))


def _values(profiles_df: DataFrame) -> DataFrame:
    """(id, column, text, number, n): every known value with the starts that carry it."""
    def value(c: str) -> Column:
        text = F.col(c).cast("string") if c in TEXTS else F.lit(None).cast("string")
        number = F.col(c).cast("decimal(38,18)") if c in NUMBERS else F.lit(None).cast("decimal(38,18)")
        return F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), text.alias("text"), number.alias("number")))

    known = F.array_compact(F.array(*(value(c) for c in TEXTS + NUMBERS)))
    # Gathered by athlete before each profile becomes several rows; all that follows is grouped by athlete.
    return (profiles_df.repartition("id").select("id", "n", F.explode(known).alias("_value")).select("id", "_value.*", "n")
            .groupBy("id", "column", "text", "number").agg(F.sum("n").alias("n")))


def settled(profiles_df: DataFrame) -> DataFrame:
    """(id, name, sex, height, weight): for each attribute the value on most starts.

    On ties the smallest value wins; an attribute without known values is null.
    """
    types = dict(profiles_df.dtypes)
    best = _values(profiles_df).groupBy("id", "column").agg(
        F.min_by(F.struct("text", "number"), F.struct(-F.col("n"), "text", "number")).alias("_best"))
    columns = [F.max(F.when(F.col("column") == c, F.col("_best.text" if c in TEXTS else "_best.number")))
               .cast(types[c]).alias(c) for c in TEXTS + NUMBERS]
    return best.groupBy("id").agg(*columns)


def consolidate_athletes(starts_df: DataFrame, root: str) -> DataFrame:
    """Write one row per athlete id and return it as written.

    ``n_overruled`` counts the starts on which a known value differs from the
    settled one. Beside ``athletes`` this writes ``overruled``: (athlete_id,
    column, value, n) for every value that lost. An id that is not unique stops
    the job before anything is published.
    """
    found = stored(profiles(starts_df), "athlete-profiles")
    chosen = stored(settled(found), "settled-athletes")
    names = TEXTS + NUMBERS
    both = found.join(chosen.select("id", *(F.col(c).alias(f"_{c}") for c in names)), "id", "left")
    differs = F.lit(False)
    for c in names:
        differs = differs | F.coalesce(F.col(c) != F.col(f"_{c}"), F.lit(False))
    athletes = stored(both.groupBy(F.col("id").alias("athlete_id"), *(F.col(f"_{c}").alias(c) for c in names))
                      .agg(F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("n_overruled")), "athletes")
    constraints.require_empty(constraints.key_violations(athletes, ["athlete_id"]), "athlete id not unique")
    lost = [F.when(F.col(c) != F.col(f"_{c}"), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
            for c in names]
    overruled = (both.select(F.col("id").alias("athlete_id"), "n", F.explode(F.array_compact(F.array(*lost))).alias("_lost"))
                 .groupBy("athlete_id", "_lost").agg(F.sum("n").alias("n")).select("athlete_id", "_lost.*", "n"))
    sinks.publish({"athletes": athletes, "overruled": overruled}, root)
    return sinks.read_published(starts_df.sparkSession, root, "athletes")


# Reference SQL (DuckDB): one vote per attribute.
CONSOLIDATE_ATHLETES_SQL = STARTS_CTE + """,
p AS (
    SELECT id, rtrim(name, ' ') AS name, CASE WHEN sex IN ('M', 'F') THEN sex END AS sex, height, weight
    FROM starts
),
names AS (SELECT id, name FROM p WHERE name IS NOT NULL GROUP BY id, name
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) = 1),
sexes AS (SELECT id, sex FROM p WHERE sex IS NOT NULL GROUP BY id, sex
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, sex) = 1),
heights AS (SELECT id, height FROM p WHERE height IS NOT NULL GROUP BY id, height
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, height) = 1),
weights AS (SELECT id, weight FROM p WHERE weight IS NOT NULL GROUP BY id, weight
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, weight) = 1)
SELECT p.id AS athlete_id, any_value(n.name) AS name, any_value(s.sex) AS sex,
       any_value(h.height) AS height, any_value(w.weight) AS weight,
       count(*) FILTER (WHERE p.name <> n.name OR p.sex <> s.sex OR p.height <> h.height
                        OR p.weight <> w.weight)::BIGINT AS n_overruled
FROM p LEFT JOIN names n ON n.id = p.id LEFT JOIN sexes s ON s.id = p.id
     LEFT JOIN heights h ON h.id = p.id LEFT JOIN weights w ON w.id = p.id
GROUP BY p.id
"""
