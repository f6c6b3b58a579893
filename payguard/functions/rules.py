"""Column helpers for rule checks and common conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose condition is true (null counts as false)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def in_list(col: Column, values: list[str]) -> Column:
    """Exact, case-sensitive membership; null is not a member."""
    return F.coalesce(col.isin(*values), F.lit(False))


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches `pattern` (Java regex, anchored)."""
    return F.coalesce(col.rlike("^(?:" + pattern + r")\z"), F.lit(False))


def to_cents(col: Column) -> Column:
    """Money as decimal(18,2), rounded half up to cents."""
    return F.round(col.cast("decimal(38,10)"), 2).cast("decimal(18,2)")
