"""Row predicates used by the cleaning and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(columns: list[str]) -> Column:
    """True where none of the columns is null."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def trimmed_length(column: str) -> Column:
    """Length in characters, not counting trailing spaces."""
    return F.length(F.rtrim(F.col(column)))
