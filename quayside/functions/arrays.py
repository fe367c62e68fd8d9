"""Helpers that extend Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or a nested lambda references it."""
    return F.transform(F.array(value), body)[0]


def padded(items: Column, size: Column) -> Column:
    """Pad a string array with nulls to at least ``size`` elements."""
    return F.concat(
        items, F.array_repeat(F.lit(None).cast("string"), size - F.size(items))
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true, sorted alphabetically."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )
