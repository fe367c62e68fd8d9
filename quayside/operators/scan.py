"""Distributed prefix scan for sequences too large for a single task."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import with_columns_once
from quayside.workspace import checkpoint

GROUP_BITS = 10


class Fold(NamedTuple):
    """An associative binary operator (``combine``) and its identity element (``neutral``)."""

    combine: Callable[[Column, Column], Column]
    neutral: Column


def sum_fold() -> Fold:
    """Return the fold for cumulative bigint sums."""
    return Fold(lambda acc, value: acc + value, F.lit(0).cast("bigint"))


def exclusive_prefix_scan(
    df: DataFrame, key: str, fold: Fold, span: int, group_bits: int = GROUP_BITS
) -> DataFrame:
    """For each ``key`` and ``position``, aggregate every preceding ``value`` into ``before``.

    A window function would sort all rows for a key in a single task. Instead, this aggregates
    groups of at most ``2 ** group_bits`` adjacent positions, recursively scans the group totals,
    and joins the prefixes back to each group. ``span`` is the maximum distance between two
    positions of a key. Recursion depth is logarithmic in ``span``, so positions may be sparse.
    """
    is_top_level = span >> group_bits == 0
    group_id = F.lit(0) if is_top_level else F.shiftright("position", group_bits)
    groups = df.groupBy(key, group_id.alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("position", "value"))).alias("members")
    )
    groups = groups.withColumnRenamed("group", "position")
    if is_top_level:
        groups = groups.withColumn("before", fold.neutral)
    else:
        groups = checkpoint(groups)
        group_total = F.aggregate("members.value", fold.neutral, fold.combine)
        totals = groups.select(key, "position", group_total.alias("value"))
        group_prefixes = exclusive_prefix_scan(
            totals, key, fold, (span >> group_bits) + 1, group_bits
        )
        groups = groups.join(group_prefixes, [key, "position"])

    running_totals = F.aggregate(
        "members.value",
        F.array("before"),
        lambda acc, value: F.concat(
            acc, F.array(fold.combine(F.element_at(acc, -1), value))
        ),
    )
    prefixes = F.transform(
        "members",
        lambda member, index: F.struct(
            member["position"], F.col("running")[index].alias("before")
        ),
    )
    return with_columns_once(groups, running=running_totals).select(
        key, F.inline(prefixes).alias("position", "before")
    )
