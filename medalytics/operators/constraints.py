"""Constraint checks that return their violations as DataFrames.

Parquet tables accept no NOT NULL, CHECK or key constraint, so each rule is
a job. A check returns the offending values (or their counts) so that a
pipeline can report them, and ``require_empty`` turns a report into a hard
stop before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalytics.functions.predicates import trimmed_length


class ConstraintViolation(RuntimeError):
    """Raised when a strict check finds violations."""


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n) with the number of null values of each column, zeros kept.

    One scan and one global aggregate, then a row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "n")


def domain_violations(df: DataFrame, domains: dict[str, list[str]]) -> DataFrame:
    """(column, value, n) for non-null values outside each column's allowed set.

    Comparison is exact. The columns are stacked into (column, value) rows
    and counted with a map-side partial aggregate.
    """
    names = list(domains)
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in names]) \
                .unpivot([], names, "column", "value")
    outside = F.lit(False)
    for name, allowed in domains.items():
        outside = outside | ((F.col("column") == name) & ~F.col("value").isin(allowed))
    return (stacked.where(F.col("value").isNotNull() & outside)
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def length_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """(column, n) for values longer than their limit, trailing spaces excluded."""
    counts = df.agg(*[F.count_if(trimmed_length(c) > n).alias(c) for c, n in limits.items()])
    return (counts.unpivot([], list(limits), "column", "n").where(F.col("n") > 0))


def row_violations(df: DataFrame, required: list[str], domains: dict[str, list[str]],
                   limits: dict[str, int]) -> DataFrame:
    """(check, subject, detail, n): all rules that look at one row, checked in one pass.

    ``required`` columns must not be null, those of ``domains`` hold an allowed
    value or null, and texts stay within their ``limits``, trailing spaces
    excluded. ``detail`` is the value that breaks a domain.
    """
    def broken(check: str, name: str, condition: Column, detail: Column | None = None) -> Column:
        detail = F.lit(None) if detail is None else detail
        return F.when(condition, F.struct(F.lit(check).alias("check"), F.lit(name).alias("subject"),
                                          detail.cast("string").alias("detail")))

    rules = ([broken("required", c, F.col(c).isNull()) for c in required]
             + [broken("domain", c, ~F.col(c).isin(allowed), F.col(c)) for c, allowed in domains.items()]
             + [broken("length", c, trimmed_length(c) > n) for c, n in limits.items()])
    found = df.select(F.explode(F.array_compact(F.array(*rules))).alias("_rule")).select("_rule.*")
    return found.groupBy("check", "subject", "detail").agg(F.count(F.lit(1)).alias("n"))


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values occurring more than once or having a null part, with counts.

    Nulls group together, so every row with the same partly-null key is
    counted in one row. Keys should be nearly unique, so they are counted only
    where equal ones meet, and no task holds all keys that it reads.
    """
    any_null = F.lit(False)
    for name in key:
        any_null = any_null | F.col(name).isNull()
    return (df.select(*key).repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | any_null))


def orphans(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows whose non-null key has no parent row; null keys pass.

    A small parent is broadcast by Spark; otherwise the anti-join shuffles
    both sides on the key.
    """
    keys = parent.select(*on).where(_none_null(on)).distinct()
    return child.where(_none_null(on)).join(keys, on, "left_anti")


def _none_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def attribute_versions(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """(key, n_versions) for keys carrying two or more distinct attribute tuples.

    Nulls compare equal, as in ``distinct``.
    """
    return (df.select(key, *attributes).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))


def require_empty(report: DataFrame, rule: str) -> None:
    """Raise ``ConstraintViolation`` if the report has any row.

    Only a handful of example rows ever reach the driver.
    """
    sample = report.limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{rule}: violations found, e.g. {sample}")
