"""Reports on deliveries over time: validity, freshness, volume, schema drift and row changes.

All windows are partitioned by table, and each table has at most one delivery per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import utc_date
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    get_delivery_rows,
    lead_delivery,
    check_deliveries,
    lag_delivery,
    get_valid_deliveries,
    table_history_window,
    get_typed_valid_deliveries,
)
from quayside.operators.files import (
    check_files,
    explode_data_rows,
    explode_values,
    get_first_chunks,
    decode_files,
    row_digest,
    with_header,
)
from quayside.operators.lookup import LookupTable


def build_validation_report(files_df: DataFrame) -> DataFrame:
    """Report whether each delivery would load and, if not, the error and the file causing it."""
    return check_deliveries(check_files(decode_files(files_df))).select(
        *DELIVERY_KEY,
        "n_files",
        "n_faulty_files",
        F.coalesce("fault", F.lit("sound")).alias("verdict"),
        "first_file_id",
        F.when(F.isnull("fault"), F.col("n_rows")).alias("n_rows"),
    )


def detect_volume_anomalies(files_df: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each valid delivery's row count with the median of the table's earlier ones."""
    preceding_window = table_history_window().rowsBetween(Window.unboundedPreceding, -1)
    n_earlier = F.size("earlier")
    lower_index = F.shiftright(n_earlier - 1, 1)
    upper_index = F.shiftright(n_earlier, 1)
    n_rows = F.col("n_rows")
    median_rows = F.col("usual_rows")
    return (
        get_valid_deliveries(files_df)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("n_rows").over(preceding_window))
        )
        .withColumn(
            "usual_rows",
            (F.get("earlier", lower_index) + F.get("earlier", upper_index)) / 2,
        )
        .select(
            *DELIVERY_KEY,
            n_rows,
            median_rows,
            F.when(median_rows.isNull(), "first")
            .when(n_rows * factor < median_rows, "low")
            .when(n_rows > median_rows * factor, "high")
            .otherwise("usual")
            .alias("verdict"),
        )
    )


def compute_table_freshness(files_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Report how far each listed table lags behind the latest extract date overall, and why."""
    as_of_date = F.lit(files_df.agg(F.max("extract_date")).first()[0]).cast("date")
    extract_date = F.col("extract_date")
    is_valid = F.isnull("fault")
    history_df = (
        check_deliveries(check_files(decode_files(files_df)))
        .groupBy("table_name")
        .agg(
            F.max(extract_date).alias("newest_date"),
            F.max(F.when(is_valid, extract_date)).alias("staged_date"),
            F.collect_list(F.when(~is_valid, extract_date)).alias("failed_dates"),
            (F.datediff(as_of_date, F.min(extract_date)) + 1 - F.count("*")).alias(
                "n_skipped_days"
            ),
        )
    )
    staged_date = F.col("staged_date")
    failures_since_staged = F.filter(
        "failed_dates", lambda date: staged_date.isNull() | (date > staged_date)
    )
    return (
        tables_df.join(history_df, "table_name", "left")
        .select(
            "table_name",
            "newest_date",
            staged_date,
            F.datediff(as_of_date, staged_date).alias("days_behind"),
            F.array_size(failures_since_staged).cast("bigint").alias("n_failed_since"),
            "n_skipped_days",
        )
        .fillna(0, ["n_failed_since", "n_skipped_days"])
    )


def detect_late_deliveries(files_df: DataFrame) -> DataFrame:
    """Find deliveries with a file that missed the load cutoff (end of the extract date, UTC)."""
    arrived_at = F.col("arrived_at")
    following_window = table_history_window().rowsBetween(1, Window.unboundedFollowing)
    superseded_on = utc_date(F.min("first_arrival").over(following_window))
    complete_on = F.date_add(utc_date(F.col("last_arrival")), 1)
    all_late = F.col("n_late") == F.col("n_files")
    return (
        get_first_chunks(files_df)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(utc_date(arrived_at) > F.col("extract_date")).alias("n_late"),
            F.min(arrived_at).alias("first_arrival"),
            F.max(arrived_at).alias("last_arrival"),
        )
        .select(
            *DELIVERY_KEY,
            "n_files",
            "n_late",
            F.when(all_late, "nothing").otherwise("some").alias("seen_when_due"),
            "last_arrival",
            complete_on.alias("complete_on"),
            F.coalesce(superseded_on < complete_on, F.lit(False)).alias("overtaken"),
        )
        .filter(F.col("n_late") > 0)
    )


def compute_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return the columns added, dropped, retyped or moved since the previous valid delivery."""
    schema_pairs_df = get_typed_valid_deliveries(files_df).select(
        *DELIVERY_KEY,
        lag_delivery("extract_date").alias("previous_date"),
        lag_delivery("column_names").alias("old_names"),
        lag_delivery("column_types").alias("old_types"),
        F.col("column_names").alias("new_names"),
        F.col("column_types").alias("new_types"),
    )

    def build_column_comparison(name: Column) -> Column:
        old_index, new_index = (
            F.nullifzero(F.array_position(names_col, name)).cast("int") - 1
            for names_col in ("old_names", "new_names")
        )
        return F.struct(
            name.alias("column_name"),
            old_index.alias("old_no"),
            new_index.alias("new_no"),
            F.get("old_types", old_index).alias("old_type"),
            F.get("new_types", new_index).alias("new_type"),
        )

    change_type = (
        F.when(F.isnull("old_no"), "added")
        .when(F.isnull("new_no"), "dropped")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .when(F.col("old_no") != F.col("new_no"), "moved")
    )
    comparisons = F.inline(
        F.transform(F.array_union("old_names", "new_names"), build_column_comparison)
    )
    return (
        schema_pairs_df.select(*DELIVERY_KEY, "previous_date", comparisons)
        .select(
            *DELIVERY_KEY,
            "column_name",
            "previous_date",
            change_type.alias("change"),
            "old_no",
            "new_no",
            "old_type",
            "new_type",
        )
        .filter(F.isnotnull("change"))
    )


def compute_row_changes(files_df: DataFrame) -> DataFrame:
    """Count the rows added and removed between consecutive valid deliveries.

    Each row counts +1 in its own delivery's comparison and -1 in the next delivery's. Only row
    hashes are shuffled.
    """
    column_names = F.col("column_names")
    history_df = get_valid_deliveries(files_df).select(
        *DELIVERY_KEY,
        lag_delivery("extract_date").alias("previous_date"),
        (lag_delivery("column_names") == column_names).alias("same_columns"),
        F.when(
            lead_delivery("column_names") == column_names, lead_delivery("extract_date")
        ).alias("next_date"),
    )
    delivery_lookup = LookupTable(history_df, DELIVERY_KEY)
    comparison_date = F.when(F.col("same_columns"), F.col("extract_date"))
    net_change = F.col("balance")
    decoded_df = with_header(decode_files(files_df)).withColumn(
        "width", F.size("header")
    )
    row_hashes_df = explode_data_rows(decoded_df).select(
        *DELIVERY_KEY, "file_id", row_digest().alias("row")
    )
    changes_df = (
        delivery_lookup.attach(row_hashes_df, "file_id", origins=files_df)
        .withColumn("dates", F.array("next_date", comparison_date))
        .select(
            "table_name",
            "row",
            F.posexplode_outer("dates").alias("is_later", "extract_date"),
        )
        .filter(F.isnotnull("extract_date"))
        .groupBy(*DELIVERY_KEY, "row")
        .agg(F.sum(2 * F.col("is_later") - 1).alias("balance"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum(F.greatest(net_change, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-net_change, F.lit(0))).alias("n_removed"),
        )
    )
    has_same_columns = F.col("same_columns")
    return (
        delivery_lookup.frame.filter(F.isnotnull("previous_date"))
        .join(changes_df, list(DELIVERY_KEY), "left")
        .fillna(0, ["n_added", "n_removed"])
        .select(
            *DELIVERY_KEY,
            "previous_date",
            has_same_columns,
            F.when(has_same_columns, F.col("n_added")).alias("n_added"),
            F.when(has_same_columns, F.col("n_removed")).alias("n_removed"),
            (has_same_columns & (F.col("n_added") + F.col("n_removed") == 0)).alias(
                "unchanged"
            ),
        )
    )


def detect_renamed_columns(files_df: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Pair dropped and added columns whose value sets have Jaccard similarity >= ``min_overlap``.

    Columns are only compared if they share a value within one pair of consecutive deliveries.
    """
    rows_df = get_delivery_rows(
        files_df, _find_unmatched_columns(get_valid_deliveries(files_df))
    )
    pair_key = ["table_name", "later_date"]
    is_new, name = F.col("is_new"), F.col("name")
    column_sets_df = (
        explode_values(rows_df, *pair_key, "is_new", name=F.col("lone_names"))
        .filter(name.isNotNull())
        .groupBy(*pair_key, "value")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_new, name))).alias("old"),
            F.sort_array(F.collect_set(F.when(is_new, name))).alias("new"),
        )
        .groupBy(*pair_key, "old", "new")
        .count()
    )
    dropped_df = column_sets_df.withColumn("old_name", F.explode_outer("old"))
    added_df = column_sets_df.withColumn("new_name", F.explode_outer("new"))
    n_values = F.sum("count")
    union_size = F.col("n_old") + F.col("n_new") - F.col("n_shared")
    return (
        dropped_df.withColumn("new_name", F.explode_outer("new"))
        .groupBy(*pair_key, "old_name", "new_name")
        .agg(n_values.alias("n_shared"))
        .join(
            dropped_df.groupBy(*pair_key, "old_name").agg(n_values.alias("n_old")),
            [*pair_key, "old_name"],
        )
        .join(
            added_df.groupBy(*pair_key, "new_name").agg(n_values.alias("n_new")),
            [*pair_key, "new_name"],
        )
        .filter(F.col("n_shared") >= min_overlap * union_size)
        .select(
            "table_name",
            F.col("later_date").alias("extract_date"),
            "old_name",
            "new_name",
            "n_shared",
            union_size.alias("n_either"),
        )
    )


def _find_unmatched_columns(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per delivery and adjacent delivery that is missing any of its columns.

    ``lone_names`` holds the unmatched names at their original positions, and null for columns
    present in both deliveries.
    """

    def compare_columns(other_names_col: str, later_date_col: str) -> Column:
        unmatched_names = F.transform(
            "column_names",
            lambda name: F.when(~F.array_contains(other_names_col, name), name),
        )
        return F.struct(
            F.col(later_date_col).alias("later_date"),
            unmatched_names.alias("lone_names"),
        )

    adjacent_cols = {
        "previous_names": lag_delivery("column_names"),
        "next_names": lead_delivery("column_names"),
        "next_date": lead_delivery("extract_date"),
    }
    comparisons = F.array(
        compare_columns("next_names", "next_date"),
        compare_columns("previous_names", "extract_date"),
    )
    return (
        deliveries_df.withColumns(adjacent_cols)
        .select(*DELIVERY_KEY, "sep", F.posexplode(comparisons).alias("is_new", "side"))
        .select(*DELIVERY_KEY, "sep", F.col("is_new").cast("boolean"), "side.*")
        .filter(F.exists("lone_names", F.isnotnull))
    )
