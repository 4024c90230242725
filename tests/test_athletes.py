"""Settling an athlete's attributes, and previewing a delivery, on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from medalytics.plans import athletes
from medalytics.schema import RESULT_SCHEMA
from medalytics.session import new_run_dir
from medalytics.sources import sinks
from tests.conftest import rows


def start(athlete, name="Ana", sex="F", height=170, weight="60.5", noc="AAA", event="J1", medal=None, year=2000):
    return (athlete, name, sex, 20, height, None if weight is None else Decimal(weight), "T", noc,
            f"{year} Summer", year, "Summer", "City", "Judo", event, medal)


def test_most_starts_settle_each_attribute(spark):
    results = spark.createDataFrame([
        start(1, event="J1"), start(1, name="Ana  ", event="J2"), start(1, name="Anna", height=99, event="J3"),
        start(1, name="Anna", sex="X", height=99, weight=None, event="J4"), start(1, height=None, event="J5"),
        start(2, sex="f", height=100, weight=None), start(2, name="Bo", sex=None, height=99, weight=None, event="J2"),
    ], RESULT_SCHEMA)
    root = new_run_dir(spark, "test_athletes")
    found = sorted(rows(athletes.consolidate_athletes(results.drop("games"), root)))
    # Heights 170 and 99 have two starts each, as have 99 and 100 one each: the smaller number wins.
    assert found == [(1, "Ana", "F", 99, Decimal("60.5"), 4), (2, "Ana", None, 99, None, 2)]
    lost = {(r["athlete_id"], r["column"], r["value"], r["n"])
            for r in sinks.read_published(spark, root, "overruled").collect()}
    assert lost == {(1, "name", "Anna", 2), (1, "height", "170", 2), (2, "name", "Bo", 1), (2, "height", "100", 1)}
