"""CSV exports keep every character and the order of rows; forecasts beat the plain mean."""

from __future__ import annotations

import pytest

from medalytics import jobs
from medalytics.plans import exports
from medalytics.session import new_run_dir
from tests.conftest import duck, rows


def test_export_keeps_text_order_and_line_breaks(spark):
    texts = ['a "quoted", one', "two\nlines", "carriage\r\nreturn", "lone\rreturn", "  spaces  ", "", None, "NA", "#x", "\\"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 30)], "n int, text string").repartition(7)
    ordered, empty = table.orderBy("text", "n"), table.where("n < 0")
    root = new_run_dir(spark, "test_export")
    found = exports.export_tables({"ordered": ordered, "empty": empty}, root)
    assert sorted(rows(found)) == [("empty", 0), ("ordered", 300)]
    folders = exports.sinks.latest_commit(spark, f"{root}/csv")["tables"]["ordered"]
    back = exports.read_report_csv(spark, folders, ordered.schema).orderBy("position")
    assert rows(back.drop("position")) == rows(ordered)
    assert [r["position"] for r in back.collect()] == list(range(300))


def test_exported_reports_have_the_rows_of_their_jobs(spark, small_dir):
    sizes = dict(rows(jobs.export_reports_csv(spark, small_dir)))
    assert len(sizes) == 19
    for name in ["golds_by_athlete", "arrivals", "last_gold_year"]:
        assert sizes[name] == getattr(jobs, name)(spark, small_dir).count()


def test_forecast_beats_the_mean(spark, medium_dir):
    forecasts = {(r["noc"], r["year"], r["season"]): r["forecast"] for r in jobs.medal_forecast(spark, medium_dir).collect()}
    medals = {tuple(r[:3]): r[3] for r in duck(medium_dir).sql(
        exports.country.STARTS_CTE + "SELECT noc, year, season, count(medal) FROM starts GROUP BY ALL").fetchall()}
    ours = plain = 0.0
    for (noc, year, season), forecast in forecasts.items():
        past = {y for _, y, s in medals if s == season and y <= 2008}
        mean = sum(medals.get((noc, y, season), 0) for y in past) / len(past)
        true = medals.get((noc, year, season), 0)
        ours, plain = ours + (forecast - true) ** 2, plain + (mean - true) ** 2
    assert ours <= 0.7 * plain
