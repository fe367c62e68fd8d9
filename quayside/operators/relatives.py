"""Find related extracts by shared column layout or by overlapping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    get_delivery_rows,
    get_valid_deliveries,
)
from quayside.operators.files import check_files, header_names, decode_files, row_digest
from quayside.operators.lookup import LookupTable
from quayside.operators.similarity import find_similar_sets
from quayside.workspace import checkpoint


def cluster_tables_by_layout(files: DataFrame) -> DataFrame:
    """Cluster tables into connected components (``family``) linked by equal column name sets."""
    header = F.when(F.isnull("fault"), F.col("header")).alias("header")
    layout_hash = F.sha2(F.to_json(F.sort_array(header_names())), 256)
    table_layouts_df = checkpoint(
        check_files(decode_files(files))
        .select("table_name", header)
        .distinct()
        .select("table_name", layout_hash.alias("layout"))
    )
    # Link each table to its layout's minimum table name to avoid generating all pairwise edges.
    valid_layouts_df = table_layouts_df.filter(F.isnotnull("layout"))
    owner_lookup = LookupTable(
        valid_layouts_df.groupBy("layout").agg(F.min("table_name").alias("owner")),
        ["layout"],
    )
    edges_df = owner_lookup.attach(valid_layouts_df, "table_name").select(
        "table_name", "owner"
    )
    components_df = connected_components(edges_df).toDF("table_name", "root")

    layout_counts_df = owner_lookup.frame.groupBy(
        F.col("owner").alias("table_name")
    ).count()
    members_df = checkpoint(
        table_layouts_df.select("table_name")
        .distinct()
        .join(components_df, "table_name", "left")
        .join(layout_counts_df, "table_name", "left")
        .select("table_name", F.coalesce("root", "table_name").alias("family"), "count")
        .fillna(0)
    )
    cluster_sizes_df = members_df.groupBy("family").agg(
        F.count("*").alias("n_tables"), F.sum("count").alias("n_layouts")
    )
    return (
        LookupTable(cluster_sizes_df, ["family"])
        .attach(members_df, "table_name")
        .select("table_name", "family", "n_tables", "n_layouts")
    )


def find_near_duplicate_tables(
    files: DataFrame, threshold: float = 0.8, min_rows: int = 10
) -> DataFrame:
    """Find table pairs whose distinct rows overlap by ``threshold``. Expects one delivery each."""
    deliveries_df = get_valid_deliveries(files).select(
        *DELIVERY_KEY, "sep", F.size("header").alias("width")
    )
    digests_df = get_delivery_rows(files, deliveries_df).select(
        "table_name", row_digest()
    )
    pairs_df = find_similar_sets(digests_df.toDF("set", "element"), threshold, min_rows)
    return pairs_df.toDF("table_a", "table_b", "approx_similarity")
