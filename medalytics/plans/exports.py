"""Exporting the reports as CSV, in their order, with a check of every file.

Each report is computed once. Its CSV folder holds one file or several, which
continue each other in the order of their names; ``read_report_csv`` returns the
rows with their place in that order. Text is kept as it is, line breaks included.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalytics.operators import constraints
from medalytics.operators.compare import row_counts
from medalytics.plans import country, transfers
from medalytics.plans.pipeline import REPORTS, Report
from medalytics.plans.scope import drop_out_of_scope, recode_noc, starts, with_region
from medalytics.session import stored
from medalytics.sources import sinks

EXPORTED: dict[str, Report] = {name: REPORTS[name] for name in [
    "participations_by_region", "golds_by_region", "medals_by_region", "golds_by_athlete",
    "city_medals_by_region", "arrival_count", "arrivals", "arrival_golds", "departure_count",
    "departures", "departure_medals", "golds_by_age", "veteran_medals", "events_per_edition",
    "women_summer_medals_by_year"]} | {
    "top_gold_medallists": lambda s, r, c, l: country.top_gold_medallists(s),
    "last_gold_year": lambda s, r, c, l: country.last_gold_year(s),
    "oldest_gold_medallists": lambda s, r, c, l: country.oldest_gold_medallists(s),
    "sport_medal_count": lambda s, r, c, l: country.sport_medal_count(s),
}

# Reports on moves into and out of one committee; they need the starts of its athletes only.
MOVES = {"arrival_count", "arrivals", "arrival_golds", "departure_count", "departures", "departure_medals"}

# Records may run over several lines, so a file is read by one task.
CSV_READ_RECORDS = {**sinks.CSV_READ, "multiLine": "true", "lineSep": "\n"}


def with_position(written: DataFrame, row: Column) -> DataFrame:
    """Rows of written part files with ``position``, from 0 on, in the order written.

    ``row`` numbers the rows within a file without gaps, from any start. Only one
    row per file is ordered in one task.
    """
    rows = written.select("*", F.col("_metadata.file_name").alias("_file"), row.alias("_row"))
    ahead = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    shift = (rows.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .select("_file", (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) - F.col("_first")).alias("_shift")))
    return rows.join(shift, "_file").select(*written.columns, (F.col("_row") + F.col("_shift")).alias("position"))


def read_report_csv(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """An exported report with the ``position`` of each row."""
    written = spark.read.schema(schema).options(**CSV_READ_RECORDS).csv(folders)
    return with_position(written, F.monotonically_increasing_id())


def export_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write tables as CSV in their present order; return (report, n_rows) as read back.

    An export that does not read back to the same rows in the same order stops the
    run with ``ConstraintViolation``. A rerun replaces the committed export.
    """
    spark = next(iter(tables.values())).sparkSession
    computed = sinks.publish(tables, os.path.join(root, "reports"))
    ordered = {name: with_position(spark.read.parquet(*folders), F.col("_metadata.row_index"))
               for name, folders in computed.items()}
    folders = sinks.publish({name: df.orderBy("position").drop("position") for name, df in ordered.items()},
                            os.path.join(root, "csv"), fmt="csv")
    checks = []
    for name, df in ordered.items():
        back = read_report_csv(spark, folders[name], df.drop("position").schema)
        checks.append(row_counts(df, back).agg(
            F.coalesce(F.sum("_right"), F.lit(0)).alias("n_rows"),
            F.count_if(F.col("_left") != F.col("_right")).alias("n_wrong")).select(F.lit(name).alias("report"), "*"))
    checked = stored(reduce(DataFrame.unionByName, checks), "export-checks")
    constraints.require_empty(checked.where("n_wrong > 0"), "CSV read-back differs")
    return checked.select("report", "n_rows")


def export_reports_csv(results: DataFrame, raw_lookup: DataFrame, root: str) -> DataFrame:
    """Compute the reports of ``EXPORTED`` from one start table and export each as CSV."""
    lookup = recode_noc(raw_lookup)
    marked = stored(transfers.mark_members(starts(results, lookup)), "starts")
    starts_df, members = marked.drop("member"), marked.where("member").drop("member")
    region_starts, cleaned = with_region(starts_df, lookup), drop_out_of_scope(results)
    return export_tables({name: report(members if name in MOVES else starts_df, region_starts, cleaned, lookup)
                          for name, report in EXPORTED.items()}, root)
