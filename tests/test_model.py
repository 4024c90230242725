"""The written model: commits, CSV export read-back and merging deliveries."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st

from pyspark.sql import functions as F
from medalytics.sources import sinks
from tests.conftest import  rows


def test_uncommitted_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "set")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.publish({"t": df}, root)
    # A run that wrote its folder but stopped before committing.
    df.union(df).write.parquet(os.path.join(root, "v999999999999999-stopped", "t"))
    assert sorted(rows(sinks.read_published(spark, root, "t"))) == [(1,), (2,)]
    sinks.publish({"t": spark.createDataFrame([(3,)], "x int")}, root, extend=True)
    assert sorted(rows(sinks.read_published(spark, root, "t"))) == [(1,), (2,), (3,)]
    sinks.publish({"t": spark.createDataFrame([(4,)], "x int")}, root)
    assert rows(sinks.read_published(spark, root, "t")) == [(4,)]


def _sizes(df):
    return dict(rows(df))


names = st.text(alphabet=st.sampled_from(list("ab Zé\"',")), min_size=1, max_size=6)
start_rows = st.lists(st.tuples(
    st.integers(1, 5), names, st.sampled_from(["M", "F", None]), st.one_of(st.none(), st.integers(15, 60)),
    st.one_of(st.none(), st.integers(150, 200)), st.sampled_from(["AAA", "BBB"]),
    st.integers(1920, 1936).map(lambda y: y - y % 4), st.sampled_from(["Summer", "Winter"]),
    st.sampled_from(["Gold", None, "gold"]), st.sampled_from(["T", "T-2", None])), min_size=1, max_size=25)
