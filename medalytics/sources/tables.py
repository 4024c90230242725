"""Readers of the stored tables: results, committee lookup, source lines, feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from medalytics.schema import (FEED_SCHEMA, LOOKUP_SCHEMA, RESULT_SCHEMA,
                               SOURCE_LINE_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema=None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are checked by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of the results, one per athlete start."""
    return read_table(spark, data_dir, "result_rows", RESULT_SCHEMA)


def read_committee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committee-code lookup as delivered, before any repair."""
    return read_table(spark, data_dir, "committee_codes", LOOKUP_SCHEMA)


def read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of delivered results CSV files, bytes as received."""
    return read_table(spark, data_dir, "source_lines", SOURCE_LINE_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live award feed as a batch table."""
    return read_table(spark, data_dir, "result_feed", FEED_SCHEMA)
