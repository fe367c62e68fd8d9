"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps grows logarithmically with component size, regardless of diameter, and no step increases
the edge count.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint, scratch_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges_df.columns
    current_df = checkpoint(
        _filter_descending_edges(
            edges_df.select(F.greatest(src, dst), F.least(src, dst))
        )
    )
    with ExitStack() as scratch_stack:
        while not _is_star_forest(current_df):
            large_star_df = checkpoint(_large_star(current_df))
            scratch_stack.close()
            current_df = scratch_stack.enter_context(
                scratch_table(_small_star(large_star_df))
            )
        return checkpoint(current_df).toDF("node", "root")


def _filter_descending_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.toDF("node", "other").filter(F.col("node") > F.col("other")).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("other", "node")).alias("is_upper", "end")
    )
    is_unconverged = (F.max("is_upper") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("lower")).agg(
        F.min("other").alias("least")
    )
    joined_df = LookupTable(min_neighbour_df, ["lower"]).attach(
        edges_df.toDF("upper", "lower"), "upper", "left"
    )
    return _filter_descending_edges(
        joined_df.select("upper", F.coalesce("least", "lower"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_lookup = LookupTable(
        edges_df.groupBy("node").agg(F.min("other").alias("least")), ["node"]
    )
    return _filter_descending_edges(
        min_lookup.attach(edges_df, "other")
        .select("other", "least")
        .union(min_lookup.frame)
    )
