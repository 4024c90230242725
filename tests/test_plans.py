"""Physical plans: pushdown, pruning, broadcasts and no slow paths.

Plans are read from ``explain`` output. No plan may contain a Cartesian
product or a nested-loop join, row-at-a-time Python UDFs never appear, and
the vectorised name-folding UDF only appears where names are folded.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from medalytics import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLANNED = ["participations_by_region", "golds_by_region", "medals_by_region",
           "golds_by_athlete", "medal_table_by_edition", "top_athletes_per_sport",
           "best_athlete_per_noc", "country_report", "arrivals", "departure_medals",
           "committee_switches", "transfer_flows", "athlete_careers", "edition_summary",
           "crosscheck_flat_model", "medal_rollup_region_noc", "check_primary_key",
           "check_foreign_key", "column_profile", "malformed_lines", "extract_column",
           "name_search", "probable_duplicate_athletes", "medal_likelihood",
           "weight_imputation", "reconstruct_results", "reconcile_model"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_products_or_row_udfs(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in ("name_search", "probable_duplicate_athletes"):
        assert "ArrowEvalPython" not in text


def test_scope_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.participations_by_region(spark, small_dir))
    assert "GreaterThanOrEqual(year,1920)" in text
    assert "BroadcastHashJoin" in text


def test_flat_reports_read_only_their_columns(spark, small_dir):
    text = plan(jobs.flat_top_golds(spark, small_dir))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("event" not in line and "name" not in line for line in schema_lines)
    assert "EqualTo(medal,Gold)" in text
    assert "TakeOrderedAndProject" in text


def test_single_committee_filter_is_pushed(spark, small_dir):
    text = plan(jobs.sport_medal_count(spark, small_dir))
    assert "EqualTo(noc,XTR)" in text and "EqualTo(sport,Wrestling)" in text
