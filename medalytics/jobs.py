"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the stored tables ``result_rows``, ``committee_codes``,
``source_lines`` and ``result_feed`` as Parquet. Parameters default to the
values the reports are usually asked with; the underlying plan functions in
``medalytics.plans`` take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalytics.operators import constraints
from medalytics.plans import (analytics, athletes, country, editions, exports, learning, loading, pipeline,
                              rankings, scope, transfers, validation)
from medalytics.plans import model as model_plan
from medalytics.session import new_run_dir
from medalytics.sources import delivery, sinks, tables
from medalytics.streaming import feed, standings


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_results(spark, data_dir)


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.recode_noc(tables.read_committee_codes(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.drop_out_of_scope(_results(spark, data_dir))


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.starts(_results(spark, data_dir), _lookup(spark, data_dir))


def _region_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.with_region(_starts(spark, data_dir), _lookup(spark, data_dir))


# Cleaning ---------------------------------------------------------------

def drop_out_of_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows without early editions and art events."""
    return _cleaned(spark, data_dir)


def recode_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committee lookup with the miscoded region's code repaired."""
    return _lookup(spark, data_dir)


# Rankings ---------------------------------------------------------------

def participations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by starts."""
    return rankings.participations_by_region(_region_starts(spark, data_dir))


def golds_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by gold starts."""
    return rankings.golds_by_region(_region_starts(spark, data_dir))


def medals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by medal starts of any colour."""
    return rankings.medals_by_region(_region_starts(spark, data_dir))


def city_medals_by_region(spark: SparkSession, data_dir: str, city: str = "Brenmoor") -> DataFrame:
    """Medal table by region for one host city."""
    return rankings.city_medals_by_region(_region_starts(spark, data_dir), city)


def golds_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes ranked by gold starts."""
    return rankings.golds_by_athlete(_starts(spark, data_dir))


def golds_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold starts per age, oldest first."""
    return rankings.golds_by_age(_starts(spark, data_dir))


def veteran_medals(spark: SparkSession, data_dir: str, older_than: int = 50) -> DataFrame:
    """Medals per sport and colour for athletes older than a limit."""
    return rankings.veteran_medals(_starts(spark, data_dir), older_than)


def events_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events of each edition."""
    return rankings.events_per_edition(_starts(spark, data_dir))


def women_summer_medals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's summer medal starts per year."""
    return rankings.medals_by_year(_starts(spark, data_dir), sex="F", season="Summer")


def flat_top_participations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top committee codes by flat cleaned rows."""
    return rankings.flat_top_participations(_cleaned(spark, data_dir), k)


def flat_top_golds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top committee codes by flat gold rows."""
    return rankings.flat_top_golds(_cleaned(spark, data_dir), k)


def flat_top_medals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top committee codes by flat medal rows."""
    return rankings.flat_top_medals(_cleaned(spark, data_dir), k)


def flat_top_athletes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top athletes by flat gold rows."""
    return rankings.flat_top_athletes(_cleaned(spark, data_dir), k)


def flat_city_medals(spark: SparkSession, data_dir: str, city: str = "Brenmoor") -> DataFrame:
    """Flat medal rows per committee code in one host city."""
    return rankings.flat_city_medals(_cleaned(spark, data_dir), city)


def crosscheck_flat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat against model region totals."""
    return rankings.crosscheck_flat_model(_cleaned(spark, data_dir),
                                          _region_starts(spark, data_dir),
                                          _lookup(spark, data_dir))


def medal_table_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official-style medal table of every edition."""
    return rankings.medal_table_by_edition(_starts(spark, data_dir))


def cumulative_medals_by_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running medal total of each committee."""
    return rankings.cumulative_medals_by_noc(_starts(spark, data_dir))


def medal_rollup_region_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal counts with region, committee and colour subtotals."""
    return rankings.medal_rollup_region_noc(_region_starts(spark, data_dir))


def medals_per_noc_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal counts by committee, sport and colour."""
    return rankings.medals_per_noc_sport(_starts(spark, data_dir))


def medal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest runs of consecutive medal editions per committee and event."""
    return rankings.medal_streaks(_starts(spark, data_dir))


def top_athletes_per_sport(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The best athletes of each sport, ties kept."""
    return rankings.top_athletes_per_sport(_starts(spark, data_dir), k)


# Country reports ---------------------------------------------------------

def top_gold_medallists(spark: SparkSession, data_dir: str, noc: str = "XTR") -> DataFrame:
    """Athletes of a committee tied for the most golds."""
    return country.top_gold_medallists(_starts(spark, data_dir), noc)


def last_gold_year(spark: SparkSession, data_dir: str, noc: str = "XTR",
                   sport: str = "Wrestling") -> DataFrame:
    """Latest gold year of a committee in a sport; no row if never."""
    return country.last_gold_year(_starts(spark, data_dir), noc, sport)


def oldest_gold_medallists(spark: SparkSession, data_dir: str, noc: str = "XTR") -> DataFrame:
    """Oldest gold medallists of a committee, ties kept."""
    return country.oldest_gold_medallists(_starts(spark, data_dir), noc)


def sport_medal_count(spark: SparkSession, data_dir: str, noc: str = "XTR",
                      sport: str = "Wrestling") -> DataFrame:
    """Medals of a committee in a sport."""
    return country.sport_medal_count(_starts(spark, data_dir), noc, sport)


def country_report(spark: SparkSession, data_dir: str, noc: str = "XTR",
                   sport: str = "Wrestling") -> DataFrame:
    """One-row country report."""
    return country.country_report(_starts(spark, data_dir), noc, sport)


def best_athlete_per_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-gold athletes of every committee."""
    return country.best_athlete_per_noc(_starts(spark, data_dir))


def last_gold_year_per_noc_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest gold year of every committee and sport."""
    return country.last_gold_year_per_noc_sport(_starts(spark, data_dir))


def oldest_gold_medallist_per_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest gold medallists of every committee."""
    return country.oldest_gold_medallist_per_noc(_starts(spark, data_dir))


# Transfers ---------------------------------------------------------------

def arrival_count(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Athletes who moved into a committee."""
    return transfers.arrival_count(_starts(spark, data_dir), noc)


def arrivals(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Team pairs of athletes who moved into a committee."""
    return transfers.arrivals(_starts(spark, data_dir), noc)


def arrival_golds(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Arrivals ranked by golds for the committee."""
    return transfers.arrival_golds(_starts(spark, data_dir), noc)


def arrival_golds_per_team_pair(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Arrival golds counted once per team pair."""
    return transfers.arrival_golds(_starts(spark, data_dir), noc, per_team_pair=True)


def departure_count(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Athletes who left a committee."""
    return transfers.departure_count(_starts(spark, data_dir), noc)


def departures(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Team pairs of athletes who left a committee."""
    return transfers.departures(_starts(spark, data_dir), noc)


def departure_medals(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Departures ranked by medals for the committee, per colour."""
    return transfers.departure_medals(_starts(spark, data_dir), noc)


def departure_medals_per_team_pair(spark: SparkSession, data_dir: str, noc: str = "XVA") -> DataFrame:
    """Departure medals counted once per team pair."""
    return transfers.departure_medals(_starts(spark, data_dir), noc, per_team_pair=True)


def committee_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered committee move of every athlete."""
    return transfers.committee_switches(_starts(spark, data_dir))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes per ordered committee move."""
    return transfers.transfer_flows(_starts(spark, data_dir))


def transfer_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest moves linking committees."""
    return transfers.transfer_reachability(_starts(spark, data_dir))


# Profiling and validation -----------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and rows of the cleaned staging results."""
    return validation.table_shape(_cleaned(spark, data_dir))


def distinct_nocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes of the repaired lookup."""
    return validation.distinct_nocs(_lookup(spark, data_dir))


def distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct athlete ids of the cleaned staging results."""
    return validation.distinct_athletes(_cleaned(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str, medal: str = "Gold") -> DataFrame:
    """Cleaned rows carrying a medal value."""
    return validation.medal_rows(_cleaned(spark, data_dir), medal)


def name_prefix_count(spark: SparkSession, data_dir: str, pattern: str = "Ka %") -> DataFrame:
    """Cleaned rows whose name matches a LIKE pattern."""
    return validation.name_matches(_cleaned(spark, data_dir), pattern)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows lacking age, height or weight."""
    return validation.missing_values(_cleaned(spark, data_dir))


def varying_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes that vary within an athlete id."""
    return validation.varying_attributes(_cleaned(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every staging column."""
    return validation.column_profile(_results(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required staging columns."""
    return validation.check_required(_results(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and season values outside their domains."""
    return validation.check_domain(_results(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or partly null participation keys."""
    return validation.check_primary_key(_cleaned(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result codes missing from the unrepaired lookup."""
    return validation.check_foreign_key(_cleaned(spark, data_dir),
                                        tables.read_committee_codes(spark, data_dir))


def conflicting_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete ids with conflicting attributes."""
    return validation.conflicting_athletes(_starts(spark, data_dir))


def check_games_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose games label disagrees with year and season."""
    return validation.check_games_label(_results(spark, data_dir))


# Delivered files ---------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_source_lines(spark, data_dir)


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes of every delivered file."""
    return delivery.file_profile(_lines(spark, data_dir))


def matching_lines(spark: SparkSession, data_dir: str, text: str = "Valdoria") -> DataFrame:
    """Lines containing a text, per delivered file."""
    return delivery.matching_lines(_lines(spark, data_dir), text)


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character set of every delivered file."""
    return delivery.encoding_audit(_lines(spark, data_dir))


def extract_column(spark: SparkSession, data_dir: str, name: str = "Team") -> DataFrame:
    """One raw column, chosen by header name, from every delivered file."""
    return delivery.extract_column(_lines(spark, data_dir), name)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivered lines with their first reason."""
    return delivery.malformed_lines(_lines(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable and over-long raw values of delivered records."""
    return delivery.type_violations(_lines(spark, data_dir))


def load_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted delivered records, written with their quarantine."""
    return loading.load_results_csv(_lines(spark, data_dir), new_run_dir(spark, "results_csv"))


def load_committee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked, repaired lookup as written."""
    return loading.load_committee_lookup(tables.read_committee_codes(spark, data_dir),
                                         new_run_dir(spark, "regions"))


# Model -------------------------------------------------------------------

def _model(spark: SparkSession, data_dir: str) -> model_plan.Model:
    lookup = _lookup(spark, data_dir)
    return model_plan.build_model(scope.known_rows(_results(spark, data_dir), lookup), lookup)


def build_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete table, written with the report of ids with several attribute sets."""
    m = _model(spark, data_dir)
    root = new_run_dir(spark, "athletes")
    report = constraints.attribute_versions(m.athletes, "athlete_id",
                                            model_plan.ATHLETE_ATTRIBUTES)
    sinks.publish({"athletes": m.athletes, "athlete_versions": report}, root)
    return model_plan.athletes_view(model_plan.Model(
        m.regions, sinks.read_published(spark, root, "athletes"), m.entries, m.participations))


def build_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry table with surrogate keys, checked unique before it is written."""
    keyed = model_plan.settle_keys(model_plan.keyed_starts(_starts(spark, data_dir)))
    root = new_run_dir(spark, "entries")
    sinks.publish({"entries": model_plan.build_entries(keyed)}, root)
    return sinks.read_published(spark, root, "entries").select("entry_id", *scope.ENTRY_KEY)


def build_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table by natural entry key, written with its key and reference reports."""
    keyed = loading.checkpoint(model_plan.keyed_starts(_starts(spark, data_dir)))
    m = model_plan.split(keyed, _lookup(spark, data_dir))
    root = new_run_dir(spark, "participations")
    keys = constraints.key_violations(m.participations, ["athlete_id", "entry_id"])
    to_athletes = constraints.orphans(m.participations, m.athletes, ["athlete_key"])
    to_entries = constraints.orphans(m.participations, m.entries, ["entry_id"])
    sinks.publish({"participations": m.participations, "entries": m.entries,
                   "key_violations": keys, "orphan_athletes": to_athletes,
                   "orphan_entries": to_entries}, root)
    written = model_plan.Model(m.regions, m.athletes,
                               sinks.read_published(spark, root, "entries"),
                               sinks.read_published(spark, root, "participations"))
    return model_plan.participations_view(written)


def build_results_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the four-table model; sizes of its tables."""
    return loading.build_results_model(_results(spark, data_dir),
                                       tables.read_committee_codes(spark, data_dir),
                                       new_run_dir(spark, "model"))


def reconstruct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat 14-column rows rebuilt from the model."""
    return model_plan.reconstruct(_model(spark, data_dir))


def reconcile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset comparison of cleaned rows and rows rebuilt from the model."""
    return model_plan.reconcile(_cleaned(spark, data_dir),
                                model_plan.reconstruct_unordered(_model(spark, data_dir)))


def export_model_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model, export it to CSV and check the read-back."""
    root = new_run_dir(spark, "model")
    loading.build_results_model(_results(spark, data_dir),
                                tables.read_committee_codes(spark, data_dir), root)
    return loading.export_model_csv(loading.read_model(spark, root),
                                    new_run_dir(spark, "model_csv"))


def append_results_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into a model built from the stored results."""
    root = new_run_dir(spark, "model")
    raw_lookup = tables.read_committee_codes(spark, data_dir)
    loading.build_results_model(_results(spark, data_dir), raw_lookup, root)
    delivered = loading.load_results_csv(_lines(spark, data_dir),
                                         new_run_dir(spark, "results_csv"))
    return loading.merge_delivery(loading.as_staging(delivered), raw_lookup, root)


def preview_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions' medal ranking before and after the delivered files would be merged."""
    return loading.preview_delivery(_results(spark, data_dir), delivery.accepted_records(_lines(spark, data_dir)),
                                    tables.read_committee_codes(spark, data_dir))


def consolidate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per athlete, conflicting attributes settled by most starts."""
    return athletes.consolidate_athletes(_starts(spark, data_dir), new_run_dir(spark, "consolidated_athletes"))


# Analytics ---------------------------------------------------------------

def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career summary of every athlete."""
    return analytics.athlete_careers(_starts(spark, data_dir))


def repeat_medallists(spark: SparkSession, data_dir: str, min_editions: int = 3) -> DataFrame:
    """Athletes with medals at several editions."""
    return analytics.repeat_medallists(_starts(spark, data_dir), min_editions)


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every edition."""
    return analytics.edition_summary(_starts(spark, data_dir))


def body_stats_by_sport_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean height and weight per sport and sex."""
    return analytics.body_stats_by_sport_sex(_starts(spark, data_dir))


def age_quantiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age percentiles per sport and sex."""
    return analytics.age_quantiles_by_sport(_starts(spark, data_dir))


def approx_athletes_per_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct athletes per committee."""
    return analytics.approx_athletes_per_noc(_starts(spark, data_dir))


def name_search(spark: SparkSession, data_dir: str, query: str = "Zen") -> DataFrame:
    """Athletes whose folded name contains the folded query."""
    return analytics.name_search(_starts(spark, data_dir), query)


def probable_duplicate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id pairs that probably denote one person."""
    return analytics.probable_duplicate_athletes(_starts(spark, data_dir))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate community of every athlete."""
    return analytics.teammate_components(_starts(spark, data_dir))


def weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted weight of every athlete profile."""
    return learning.weight_imputation(_starts(spark, data_dir))


def medal_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal chance of every start after 2008."""
    return learning.medal_likelihood(_starts(spark, data_dir))


def medal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected medals of every committee at editions after 2008."""
    return learning.medal_forecast(_starts(spark, data_dir))


def youngest_medallists_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest medallists of each sport and sex, implausible ages apart."""
    return analytics.youngest_medallists_per_sport(_starts(spark, data_dir))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals at home editions against the mean of others."""
    return editions.host_advantage(_starts(spark, data_dir), tables.read_table(spark, data_dir, "edition_hosts"),
                                   _lookup(spark, data_dir))


def athlete_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes of each debut edition who came back."""
    return editions.athlete_retention(_starts(spark, data_dir))


def programme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events added, brought back or dropped at each edition."""
    return editions.programme_changes(_starts(spark, data_dir))


# Live feed ---------------------------------------------------------------

def _feed_output(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run the feed stream over the stored feed into a fresh folder, read one table."""
    root = new_run_dir(spark, "feed")
    feed.run_feed(spark, tables.table_path(data_dir, "result_feed") + "*", root,
                  base_path=data_dir)
    return feed.read_output(spark, root, name)


def live_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once copy of the award feed."""
    return _feed_output(spark, data_dir, "messages")


def live_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live medal table net of revocations."""
    return _feed_output(spark, data_dir, "medal_table")


def live_medals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid awards per committee and event-time hour."""
    return _feed_output(spark, data_dir, "medals_hourly")


def live_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving over an hour behind the event time already seen."""
    return _feed_output(spark, data_dir, "late_messages")


def live_unmatched_revokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revocations that cancel no award."""
    return _feed_output(spark, data_dir, "unmatched_revokes")


def live_awards_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid live awards with athlete names from the results."""
    messages = _feed_output(spark, data_dir, "messages")
    return feed.awards_with_names(messages, _results(spark, data_dir))


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_stream(spark, tables.table_path(data_dir, "result_feed") + "*", base_path=data_dir)


def all_time_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals of the results history and the live feed together."""
    return standings.follow_medals(_feed_stream(spark, data_dir), _starts(spark, data_dir),
                                   _lookup(spark, data_dir), new_run_dir(spark, "standings"))


def late_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live awards revoked after they were first shown."""
    return standings.follow_corrections(_feed_stream(spark, data_dir), new_run_dir(spark, "corrections"))


# Exports -----------------------------------------------------------------

def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports as CSV, each checked by reading it back; their sizes."""
    return exports.export_reports_csv(_results(spark, data_dir), tables.read_committee_codes(spark, data_dir),
                                      new_run_dir(spark, "reports_csv"))


# Whole run ---------------------------------------------------------------

def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean, split, validate and write every report; sizes of the reports."""
    return pipeline.run_all_reports(_results(spark, data_dir),
                                    tables.read_committee_codes(spark, data_dir),
                                    _lines(spark, data_dir), new_run_dir(spark, "all_reports"))
