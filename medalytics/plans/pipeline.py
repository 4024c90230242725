"""The whole run: load, clean, split, validate, then every report.

Order: the lookup is checked and written; delivered files are parsed with
their quarantine; the model is built from the staging results, validated,
written and reconciled; the start table is rebuilt once from the written
model and checkpointed; every report reads that one copy and all reports are
written together as one committed set.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.plans import (analytics, country, learning, loading, rankings,
                              transfers, validation)
from medalytics.plans import model as model_plan
from medalytics.plans.scope import drop_out_of_scope, with_region
from medalytics.sources import sinks

# Each report takes (starts, starts with regions, cleaned rows, repaired lookup).
Report = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]

REPORTS: dict[str, Report] = {
    "participations_by_region": lambda s, r, c, l: rankings.participations_by_region(r),
    "golds_by_region": lambda s, r, c, l: rankings.golds_by_region(r),
    "medals_by_region": lambda s, r, c, l: rankings.medals_by_region(r),
    "city_medals_by_region": lambda s, r, c, l: rankings.city_medals_by_region(r),
    "golds_by_athlete": lambda s, r, c, l: rankings.golds_by_athlete(s),
    "golds_by_age": lambda s, r, c, l: rankings.golds_by_age(s),
    "veteran_medals": lambda s, r, c, l: rankings.veteran_medals(s),
    "events_per_edition": lambda s, r, c, l: rankings.events_per_edition(s),
    "women_summer_medals_by_year": lambda s, r, c, l: rankings.medals_by_year(s),
    "flat_top_participations": lambda s, r, c, l: rankings.flat_top_participations(c),
    "flat_top_golds": lambda s, r, c, l: rankings.flat_top_golds(c),
    "flat_top_medals": lambda s, r, c, l: rankings.flat_top_medals(c),
    "flat_top_athletes": lambda s, r, c, l: rankings.flat_top_athletes(c),
    "flat_city_medals": lambda s, r, c, l: rankings.flat_city_medals(c),
    "crosscheck_flat_model": lambda s, r, c, l: rankings.crosscheck_flat_model(c, r, l),
    "medal_table_by_edition": lambda s, r, c, l: rankings.medal_table_by_edition(s),
    "cumulative_medals_by_noc": lambda s, r, c, l: rankings.cumulative_medals_by_noc(s),
    "medal_rollup_region_noc": lambda s, r, c, l: rankings.medal_rollup_region_noc(r),
    "medals_per_noc_sport": lambda s, r, c, l: rankings.medals_per_noc_sport(s),
    "top_athletes_per_sport": lambda s, r, c, l: rankings.top_athletes_per_sport(s),
    "country_report": lambda s, r, c, l: country.country_report(s),
    "best_athlete_per_noc": lambda s, r, c, l: country.best_athlete_per_noc(s),
    "last_gold_year_per_noc_sport": lambda s, r, c, l: country.last_gold_year_per_noc_sport(s),
    "oldest_gold_medallist_per_noc": lambda s, r, c, l: country.oldest_gold_medallist_per_noc(s),
    "medal_streaks": lambda s, r, c, l: rankings.medal_streaks(s),
    "arrival_count": lambda s, r, c, l: transfers.arrival_count(s),
    "departure_count": lambda s, r, c, l: transfers.departure_count(s),
    "arrival_golds_per_team_pair": lambda s, r, c, l: transfers.arrival_golds(s, per_team_pair=True),
    "departure_medals_per_team_pair": lambda s, r, c, l: transfers.departure_medals(s, per_team_pair=True),
    "transfer_reachability": lambda s, r, c, l: transfers.transfer_reachability(s),
    "teammate_components": lambda s, r, c, l: analytics.teammate_components(s),
    "probable_duplicate_athletes": lambda s, r, c, l: analytics.probable_duplicate_athletes(s),
    "medal_likelihood": lambda s, r, c, l: learning.medal_likelihood(s),
    "arrivals": lambda s, r, c, l: transfers.arrivals(s),
    "departures": lambda s, r, c, l: transfers.departures(s),
    "arrival_golds": lambda s, r, c, l: transfers.arrival_golds(s),
    "departure_medals": lambda s, r, c, l: transfers.departure_medals(s),
    "committee_switches": lambda s, r, c, l: transfers.committee_switches(s),
    "transfer_flows": lambda s, r, c, l: transfers.transfer_flows(s),
    "athlete_careers": lambda s, r, c, l: analytics.athlete_careers(s),
    "repeat_medallists": lambda s, r, c, l: analytics.repeat_medallists(s),
    "edition_summary": lambda s, r, c, l: analytics.edition_summary(s),
    "body_stats_by_sport_sex": lambda s, r, c, l: analytics.body_stats_by_sport_sex(s),
    "age_quantiles_by_sport": lambda s, r, c, l: analytics.age_quantiles_by_sport(s),
    "approx_athletes_per_noc": lambda s, r, c, l: analytics.approx_athletes_per_noc(s),
    "conflicting_athletes": lambda s, r, c, l: validation.conflicting_athletes(s),
    "weight_imputation": lambda s, r, c, l: learning.weight_imputation(s),
    "missing_values": lambda s, r, c, l: validation.missing_values(c),
    "varying_attributes": lambda s, r, c, l: validation.varying_attributes(c),
}


def run_all_reports(results: DataFrame, raw_lookup: DataFrame, lines: DataFrame,
                    root: str, reports: dict[str, Report] | None = None) -> DataFrame:
    """Run the whole pipeline under ``root``; return (report, n_rows) of what was written."""
    spark = results.sparkSession
    reports = reports or REPORTS
    regions = loading.load_committee_lookup(raw_lookup, os.path.join(root, "regions"))
    loading.load_results_csv(lines, os.path.join(root, "delivery"))
    model_root = os.path.join(root, "model")
    loading.build_results_model(results, raw_lookup, model_root)
    m = loading.read_model(spark, model_root)
    starts_df = loading.checkpoint(model_plan.reconstruct_unordered(m))
    region_starts = with_region(starts_df, regions)
    cleaned = drop_out_of_scope(results)
    outputs = {name: build(starts_df, region_starts, cleaned, regions)
               for name, build in reports.items()}
    report_root = os.path.join(root, "reports")
    sinks.publish(outputs, report_root)
    sizes = [sinks.read_published(spark, report_root, name)
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("report"), "n_rows") for name in outputs]
    out = sizes[0]
    for part in sizes[1:]:
        out = out.unionByName(part)
    return out
