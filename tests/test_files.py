"""Reading delivered files from storage and exporting CSV."""

from __future__ import annotations

import os
from medalytics.schema import LOOKUP_SCHEMA
from medalytics.sources import files, sinks
from tests.conftest import rows


def test_large_files_are_split_and_numbered(spark, tmp_path):
    texts = {"one.csv": b"".join(b"%d,%s\r\n" % (i, b"x" * (i % 50)) for i in range(3_000)) + b"open end \xe9",
             "two.csv": b"\n\n" + b"y\n" * 5_000, "empty.csv": b""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = files.lines_of_files(spark, str(tmp_path))
        found = {(r[0], r[1]): bytes(r[2]) for r in rows(lines)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert found == {(name, i + 1): line for name, text in texts.items()
                     for i, line in enumerate(text.splitlines(keepends=True))}
    assert sorted(rows(files.file_names(spark, str(tmp_path)))) == [("empty.csv",), ("one.csv",), ("two.csv",)]


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("A", "x, \"y\"", None), ("B", "", " z ")], LOOKUP_SCHEMA)
    path = str(tmp_path / "out")
    files.export_csv(df, path)
    assert sorted(rows(files.read_exported_csv(spark, path, LOOKUP_SCHEMA)), key=repr) == \
        sorted(rows(df), key=repr)
