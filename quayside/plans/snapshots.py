"""Jobs on the daily deal and product snapshots, whose rows are already split into cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import read_column
from quayside.operators import changes, estimates, keys
from quayside.operators.frames import conform_to_schema, create_report_df
from quayside.operators.snapshots import (
    apply_declared_schema,
    get_first_and_last_snapshots,
    get_valid_key_rows,
    normalize_nulls,
    get_snapshot,
    get_snapshot_dates,
)
from quayside.plans.places import Output, create_catalog_stage, resolve_output_folder
from quayside.sinks.keyed import KeyedTable
from quayside.sources.tables import DEAL_KEY, read_for_parsing, read_table

DECLARED_DEAL_SCHEMA = (
    "deal_id bigint, line_no bigint, product_id bigint, account_no string, branch_code string,"
    " amount decimal(18,2), rate decimal(18,2), term_months bigint, deal_date date, is_open boolean"
)
MERGED_DEAL_SCHEMA = (
    "deal_id bigint, line_no bigint, product_id bigint, amount double, is_open boolean,"
    " note string, inserted_on date, changed_on date"
)


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value tokens in the deal rows with null."""
    rows = read_table(spark, data_dir, "deal_rows")
    return normalize_nulls(rows).drop("extract_date", "received_at")


def load_declared_schema(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load deals with a schema that preserves leading zeros and uses decimal and date types.

    Valid rows go to ``stage.typed_deals``. Invalid rows go to ``stage.rejected_deals`` with their
    ``original`` text. Returns the union of both, with the names of each row's invalid columns.
    """
    rows = read_for_parsing(spark, data_dir, "deal_rows")
    is_rejected = F.size("bad_columns") > 0
    original = F.when(is_rejected, F.struct(*rows.columns)).alias("original")
    validated_df = apply_declared_schema(rows, DECLARED_DEAL_SCHEMA)
    validated_df = validated_df.select("row_id", "typed.*", "bad_columns", original)
    typed_cols = validated_df.drop("original").columns
    stage = create_catalog_stage(spark, output)
    stage.ensure_schema()
    stage.replace_together(
        validated_df,
        F.when(is_rejected, "rejected_deals").otherwise("typed_deals"),
        {"typed_deals": typed_cols, "rejected_deals": validated_df.columns},
    )
    return stage.read("typed_deals").union(
        stage.read("rejected_deals").select(*typed_cols)
    )


def diff_deal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the full daily deal snapshots, which have no reliable key."""
    return changes.diff_snapshots(read_table(spark, data_dir, "deal_rows"))


def merge_deal_snapshots(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Merge the snapshots into a keyed deal table and return it with its change dates.

    A rerun with the same output resumes from the last merged snapshot.
    """
    rows = read_table(spark, data_dir, "deal_rows")
    table = KeyedTable(
        spark, resolve_output_folder(spark, output, "merged_deals"), DEAL_KEY
    )
    last_merged_day = table.last_day()
    for day in get_snapshot_dates(rows):
        if last_merged_day is None or day >= last_merged_day:
            table.merge(get_snapshot(rows, day), day)
    deals = table.read()
    if deals is None:
        return create_report_df(spark, [], MERGED_DEAL_SCHEMA)
    return conform_to_schema(deals, MERGED_DEAL_SCHEMA)


def build_product_history(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Build the SCD Type 2 table ``stage.product_history`` from the product snapshots."""
    rows = read_table(spark, data_dir, "product_rows")
    products = get_valid_key_rows(rows, ["product_id"]).withColumn(
        "price", read_column("price", "double")
    )
    history = changes.build_version_history(
        products,
        get_snapshot_dates(rows),
        ["product_id"],
        ["product_name", "product_type", "price"],
    )
    stage = create_catalog_stage(spark, output)
    stage.ensure_schema()
    stage.replace("product_history", history)
    return stage.read("product_history")


def find_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in at least 2% of a deal snapshot's rows, such as hot keys and placeholders."""
    return estimates.compute_frequent_values(read_table(spark, data_dir, "deal_rows"))


def find_repeated_deal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deal keys per snapshot, distinguishing exact duplicates from conflicts."""
    return keys.detect_duplicate_keys(
        read_table(spark, data_dir, "deal_rows"), DEAL_KEY
    )


def check_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products referenced by deals that are missing or duplicated in that day's snapshot."""
    deals, products = (
        read_table(spark, data_dir, name) for name in ("deal_rows", "product_rows")
    )
    return keys.find_unmatched_keys(deals, products, "product_id").withColumnsRenamed(
        {"n_children": "n_deal_rows", "n_parents": "n_product_rows"}
    )


def discover_deal_keys(
    spark: SparkSession, data_dir: str, max_columns: int = 3
) -> DataFrame:
    """Find minimal column sets that are approximately unique in the latest deal snapshot."""
    _, latest_df = get_first_and_last_snapshots(
        read_table(spark, data_dir, "deal_rows")
    )
    return keys.find_approximate_keys(latest_df, max_columns)
