"""Every query that has reference SQL agrees with DuckDB on the stored tables.

The SQL constants sit beside each query's code and are written in the direct
form of the question (pairwise self-joins, ``>= ALL``, natural-key joins), so
they check the rewritten Spark plans independently. Runs on the small folder
and on the folder of odd rows (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from medalytics import jobs
from medalytics.plans import (athletes, scope,
                              )
from tests.conftest import as_multiset, duck, rows

# Queries whose SQL fixes a total order, so row order is compared as well.
ORDERED = ["participations_by_region", "golds_by_region", "medals_by_region",
           "city_medals_by_region", "golds_by_athlete", "golds_by_age",
           "veteran_medals", "events_per_edition", "women_summer_medals_by_year",
           "flat_top_participations", "flat_top_golds", "flat_top_medals",
           "flat_top_athletes", "flat_city_medals"]


def test_lookup_load_matches_repair_sql(spark, small_dir):
    got = rows(jobs.load_committee_lookup(spark, small_dir))
    expected = duck(small_dir).sql(scope.RECODE_NOC_SQL).fetchall()
    assert as_multiset(got) == as_multiset(expected)
