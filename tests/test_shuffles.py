"""How often plans move the starts between tasks."""

from __future__ import annotations

import pytest

from medalytics import jobs
from medalytics.schema import LOOKUP_SCHEMA, RESULT_SCHEMA
from medalytics.session import stored
from medalytics.sources import sinks


@pytest.fixture(scope="module")
def results_dir(spark, tmp_path_factory):
    """A few made-up starts of three athletes."""
    folder = str(tmp_path_factory.mktemp("starts"))
    starts = [dict(id=float(i), name=f"Athlete {i}", sex="F", age=20.0, height=170.0, team="Team", noc="AAA",
                   games=f"{year} Summer", year=year, season="Summer", city="City", sport="Rowing",
                   event=f"Event {i}", medal="Gold" if i == 1 else None)
              for i in (1, 2, 3) for year in (2000, 2004, 2012)]
    types = {f.name: f.dataType.typeName() for f in RESULT_SCHEMA.fields}
    rows = [tuple(int(v) if types[c] in ("integer", "long") and v is not None else v
                  for c, v in ((c, s.get(c)) for c in types)) for s in starts + starts[:2]]
    spark.createDataFrame(rows, RESULT_SCHEMA).write.parquet(f"{folder}/result_rows.parquet")
    spark.createDataFrame([("AAA", "Region", None)], LOOKUP_SCHEMA).write.parquet(f"{folder}/committee_codes.parquet")
    return folder


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_careers_move_starts_once(spark, results_dir, capsys):
    careers = jobs.athlete_careers(spark, results_dir)
    moved = plan(careers, capsys).count("Exchange hashpartitioning(")
    assert moved == plan(jobs._starts(spark, results_dir), capsys).count("Exchange hashpartitioning(")
    assert {(r["athlete_id"], r["n_editions"], r["n_starts"], r["gold"], r["n_nocs"]) for r in careers.collect()} == {
        (1, 3, 3, 3, 1), (2, 3, 3, 0, 1), (3, 3, 3, 0, 1)}


def test_starts_are_found_once(spark, results_dir, capsys):
    found = plan(jobs.medal_likelihood(spark, results_dir), capsys)
    assert "REPARTITION_BY_COL" not in found and "result_rows.parquet" not in found


def test_rebuilding_starts_moves_participations_once_by_keys(spark, results_dir, capsys):
    rebuilt = jobs.reconstruct_results(spark, results_dir)
    found = plan(rebuilt, capsys)
    assert found.count("REPARTITION_BY_COL") == 2  # athletes and participations, each by the key of its join
    assert "ENSURE_REQUIREMENTS" in found and "hashpartitioning(id" not in found
    assert rebuilt.count() == 9


def test_reconciliation_moves_digests_instead_of_rows(spark, results_dir, capsys):
    reconciled = jobs.reconcile_model(spark, results_dir)
    assert "hashpartitioning(_digest" in plan(reconciled, capsys)
    assert [tuple(r) for r in reconciled.collect()] == [(11, 9, 2, 0)]


def test_written_tables_are_compressed_well(spark, tmp_path):
    numbers = spark.range(3)
    sinks.publish({"numbers": numbers}, str(tmp_path))
    for table in (stored(numbers, "numbers"), sinks.read_published(spark, str(tmp_path), "numbers")):
        assert table.count() == 3 and all(".zstd." in name for name in table.inputFiles())
