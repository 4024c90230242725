"""Known answers on a 14-row table built here, with its edge cases.

All rows are invented for the test. They cover the year and art boundaries,
quoting, a namesake, a team medal, a same-year switch, a second team pair,
the region text ``NA`` and a lookup code that only joins after its repair.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from medalytics.plans import  rankings, scope
from medalytics.schema import LOOKUP_SCHEMA, RESULT_SCHEMA
from tests.conftest import rows

W = Decimal


def result(i, name, sex, age, height, weight, team, noc, year, season, city, sport, event, medal):
    games = f"{year} {season}" if season else str(year)
    return (i, name, sex, age, height, weight, team, noc, games, year, season, city, sport,
            event, medal)


GOLDEN = [
    result(1, "Ana One", "F", 20, 170, W("60.5"), "Bland", "BBB", 2000, "Summer", "Aville", "Judo", "J1", "Gold"),
    result(1, "Ana One", "F", 24, 170, W("60.5"), "Bland-2", "BBB", 2004, "Summer", "Bville", "Judo", "J1", None),
    result(1, "Ana One", "F", 28, 170, W("60.5"), "Aland", "AAA", 2008, "Summer", "Aville", "Judo", "J1", "Gold"),
    result(2, "Bo Two", "M", 51, None, None, "Aland", "AAA", 2000, "Summer", "Aville", "Judo", "J2", "Gold"),
    result(2, "Bo Two", "M", 51, None, None, "Aland", "AAA", 2000, "Summer", "Aville", "Judo", "J3", "Silver"),
    result(2, "Bo Two", "M", 55, None, None, "Bland", "BBB", 2004, "Summer", "Bville", "Judo", "J2", None),
    result(3, "Bo Two", "M", 51, 180, W("80.0"), "Aland", "AAA", 2000, "Summer", "Aville", "Judo", "J2", "Gold"),
    result(4, "Cy Four", "M", 50, 175, W("70.0"), "Aland", "AAA", 2004, "Summer", "Bville", "Judo", "J2", "Bronze"),
    result(4, "Cy Four", "M", 50, 175, W("70.0"), "Old Bland", "BBO", 2004, "Winter", "Cville", "Luge", "L1", None),
    result(5, 'Di "D" Five, Jr.', "F", None, None, None, "Old Bland", "BBO", 1920, "Summer", "Dville", "Judo", "J1", "Gold"),
    result(6, "Ed Six", "M", 30, 170, W("70.0"), "Aland", "AAA", 1912, "Summer", "Eville", "Judo", "J2", "Gold"),
    result(7, "Flo Seven", "F", 30, 160, W("55.0"), "Aland", "AAA", 1920, "Summer", "Dville", "Art Competitions", "A1", "Gold"),
    result(8, "Gil Eight", "M", 22, 170, W("70.0"), "Nowhere", "NNN", 2008, "Summer", "Aville", "Judo", "J2", None),
    result(9, "Hal Nine", "M", 23, 170, W("70.0"), "Sland", "SSS", 2008, "Summer", "Aville", "Judo", "J2", None),
]
LOOKUP = [("AAA", "Aland", None), ("BBB", "Bland", None), ("BBO", "Bland", "old code"),
          ("NNN", "NA", ""), ("SSX", "Sland", None)]


@pytest.fixture(scope="module")
def tables(spark):
    results = spark.createDataFrame(GOLDEN, RESULT_SCHEMA)
    raw = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    lookup = scope.recode_noc(raw, region="Sland", noc="SSS")
    starts = scope.starts(results, lookup)
    return {"results": results, "raw": raw, "lookup": lookup, "starts": starts,
            "regions": scope.with_region(starts, lookup),
            "cleaned": scope.drop_out_of_scope(results)}


def test_region_rankings_keep_order(tables):
    r = tables["regions"]
    assert rows(rankings.participations_by_region(r)) == [("Aland", 5), ("Bland", 5), ("NA", 1), ("Sland", 1)]
    assert rows(rankings.golds_by_region(r)) == [("Aland", 3), ("Bland", 2)]
    assert rows(rankings.medals_by_region(r)) == [("Aland", 5), ("Bland", 2)]
    assert rows(rankings.city_medals_by_region(r, "Aville")) == [("Aland", 4), ("Bland", 1)]


def test_athlete_and_age_rankings(tables):
    s = tables["starts"]
    assert rows(rankings.golds_by_athlete(s)) == [(1, "Ana One", 2), (2, "Bo Two", 1), (3, "Bo Two", 1),
                                                 (5, 'Di "D" Five, Jr.', 1)]
    assert rows(rankings.golds_by_age(s)) == [(51, 2), (28, 1), (20, 1)]
    assert rows(rankings.veteran_medals(s, 50)) == [("Judo", 2, "Gold"), ("Judo", 1, "Silver")]
    assert rows(rankings.events_per_edition(s)) == [(1, 1920, "Summer"), (3, 2000, "Summer"),
                                                   (1, 2004, "Winter"), (2, 2004, "Summer"),
                                                   (2, 2008, "Summer")]
    assert rows(rankings.medals_by_year(s, "F", "Summer")) == [(1, 1920), (1, 2000), (1, 2008)]


def test_lookup_repair_is_idempotent(tables):
    once = scope.recode_noc(tables["raw"], "Sland", "SSS")
    twice = scope.recode_noc(once, "Sland", "SSS")
    assert sorted(rows(once), key=repr) == sorted(rows(twice), key=repr)
    assert ("NNN", "NA", "") in rows(once)
