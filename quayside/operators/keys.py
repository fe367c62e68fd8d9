"""Discovery, uniqueness and referential integrity checks for keys that staging doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.arrays import matching_condition_names
from quayside.operators.frames import create_report_df, use_all_cores
from quayside.operators.lookup import LookupTable
from quayside.operators.snapshots import cell_columns, explode_cells, get_valid_key_rows
from quayside.workspace import checkpoint_with_totals

ColumnSet = tuple[str, ...]

_BUCKETS_PER_PARTITION = 8


class _CardinalityStats(NamedTuple):
    """A column set's cardinality (or an upper bound) and its most frequent value's row count."""

    n_combinations: int
    n_commonest: int = 0


def detect_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys within each snapshot, and the columns in which their rows differ.

    Rows are shuffled once, by key, and compared within each partition. A hot key would overload
    its task, so its rows are first partitioned by content and pre-aggregated to one per variant.
    """
    keyed_df = get_valid_key_rows(df, key)
    daily_key = [*key, "extract_date"]
    non_key_columns = [name for name in cell_columns(df) if name not in key]
    diff_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in non_key_columns
    }

    def summarize_by_key(
        variants_df: DataFrame, n_rows: Column, n_variants: Column
    ) -> DataFrame:
        return variants_df.groupBy(*daily_key).agg(
            n_rows.alias("n_rows"),
            n_variants.alias("n_variants"),
            matching_condition_names(diff_conditions).alias("differing_columns"),
        )

    is_skewed = _in_skewed_bucket(keyed_df, daily_key)
    # Both windows have the same ordering, so they share a single sort with the aggregate.
    variant_window = Window.partitionBy(*daily_key).orderBy(*cell_columns(df))
    key_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_df = (
        keyed_df.filter(~is_skewed)
        .withColumn("count", F.count("*").over(key_window))
        .filter(F.col("count") > 1)
        .withColumn("variant_no", F.dense_rank().over(variant_window).cast("bigint"))
    )
    skewed_variants_df = (
        keyed_df.filter(is_skewed).groupBy(*daily_key, *non_key_columns).count()
    )
    return (
        summarize_by_key(duplicates_df, F.count("*"), F.max("variant_no"))
        .union(
            summarize_by_key(skewed_variants_df, F.sum("count"), F.count("*")).filter(
                F.col("n_rows") > 1
            )
        )
        .select("extract_date", *key, "n_rows", "n_variants", "differing_columns")
    )


def _in_skewed_bucket(df: DataFrame, key: Sequence[str]) -> Column:
    """Return whether a row's key hashes to a bucket with over twice the average row count.

    This is true for every key that would fill more than a quarter of a shuffle partition. Only
    the key columns are read, and each task outputs only one count per bucket.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * _BUCKETS_PER_PARTITION
    bucket = F.pmod(F.xxhash64(*key), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / n_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def find_unmatched_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Find ``key`` values in ``child_df`` that are missing or duplicated in ``parent_df`` that day.

    Both sides are aggregated first, so the window processes one row per value and day.
    """

    def select_tagged_keys(df: DataFrame, is_child: bool) -> DataFrame:
        return get_valid_key_rows(df, [key]).select(
            "extract_date", key, F.lit(is_child).alias("child")
        )

    is_child_row = F.col("child")
    date_window = Window.partitionBy(key).orderBy("extract_date")
    last_parent_date = F.max(F.when(F.col("n_parents") > 0, F.col("extract_date")))
    return (
        select_tagged_keys(child_df, True)
        .union(select_tagged_keys(parent_df, False))
        .groupBy("extract_date", key)
        .agg(
            F.count_if(is_child_row).alias("n_children"),
            F.count_if(~is_child_row).alias("n_parents"),
        )
        .withColumn(
            "last_seen",
            last_parent_date.over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter((F.col("n_children") > 0) & (F.col("n_parents") != 1))
    )


def find_approximate_keys(
    df: DataFrame, max_columns: int = 3, min_unique_percent: int = 99
) -> DataFrame:
    """Find minimal column sets that distinguish at least ``min_unique_percent`` of distinct rows.

    Values are dictionary-encoded first, so no strings are shuffled per set. One job then computes
    exact cardinalities for all sets of a given size. Supersets of an approximate key are pruned,
    as are sets whose upper bound is below the threshold.
    """
    columns = sorted(cell_columns(df))
    distinct_df, totals = checkpoint_with_totals(
        _encode_distinct_rows(df, columns), n_rows=F.count("*")
    )
    distinct_df = use_all_cores(distinct_df, *columns)
    n_rows = totals["n_rows"]
    stats: dict[ColumnSet, _CardinalityStats] = {}
    keys: list[ColumnSet] = []

    def meets_threshold(names: ColumnSet) -> bool:
        return 100 * stats[names].n_combinations >= min_unique_percent * n_rows > 0

    for size in range(1, max_columns + 1):
        candidates = [
            c
            for c in combinations(columns, size)
            if not any(set(k) <= set(c) for k in keys)
        ]
        stats |= {
            names: _CardinalityStats(_cardinality_upper_bound(names, stats, n_rows))
            for names in candidates
        }
        stats |= _count_combinations(
            distinct_df, list(filter(meets_threshold, candidates)), n_rows
        )
        keys += filter(meets_threshold, candidates)

    return create_report_df(
        df.sparkSession,
        [
            (",".join(names), len(names), stats[names].n_combinations, n_rows)
            for names in keys
        ],
        "key_columns string, n_columns int, n_combinations bigint, n_distinct_rows bigint",
    )


def _cardinality_upper_bound(
    names: ColumnSet, stats: Mapping[ColumnSet, _CardinalityStats], n_rows: int
) -> int:
    """Return an upper bound on a set's cardinality, based on its subsets with one column fewer.

    Adding a column multiplies the cardinality by at most that column's distinct count. It also
    adds at most one combination for each row that doesn't have the column's most frequent value.
    """
    if len(names) == 1:
        return n_rows
    bounds = [n_rows]
    for name in names:
        column_stats = stats[(name,)]
        subset_cardinality = stats[
            tuple(other for other in names if other != name)
        ].n_combinations
        bounds += [
            subset_cardinality * column_stats.n_combinations,
            subset_cardinality + n_rows - column_stats.n_commonest,
        ]
    return min(bounds)


def _encode_distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dictionary-encode the distinct rows as integers, using null for values that occur once."""
    cells_df = explode_cells(df, "row_id").fillna({"value": ""})
    by_value = cells_df.groupBy("column_name", "value")
    codes_df = by_value.agg(F.min("row_id").alias("code"), F.count("*").alias("n_rows"))
    code_lookup = LookupTable(
        codes_df.filter("n_rows > 1").drop("n_rows"), ["column_name", "value"]
    )
    pivot_columns = (
        F.min(F.when(F.col("column_name") == n, F.col("code"))).alias(n)
        for n in columns
    )
    unique_row_id = F.when(F.count("code") < len(columns), F.col("row_id")).alias(
        "own_id"
    )
    encoded_df = (
        code_lookup.attach(cells_df, "row_id", "left")
        .groupBy("row_id")
        .agg(unique_row_id, *pivot_columns)
    )
    return encoded_df.drop("row_id").distinct().drop("own_id")


def _count_combinations(
    encoded_df: DataFrame, column_sets: Sequence[ColumnSet], n_rows: int
) -> dict[ColumnSet, _CardinalityStats]:
    """Compute exact cardinality stats for each column set.

    A row with a unique value (a null code) can't be a duplicate, so sets with that column skip it.
    """
    if not column_sets:
        return {}
    stack_args = ", ".join(
        f"{i}, `{'`, `'.join(names)}`" for i, names in enumerate(column_sets)
    )
    stacked_df = encoded_df.selectExpr(
        f"stack({len(column_sets)}, {stack_args})"
    ).dropna()
    counts_df = stacked_df.groupBy(*stacked_df.columns).count()
    totals_df = counts_df.groupBy(stacked_df.columns[0]).agg(
        F.sum(F.col("count") - 1), F.max("count")
    )
    stats = {
        column_sets[i]: _CardinalityStats(n_rows - n_duplicates, max_count)
        for i, n_duplicates, max_count in totals_df.collect()
    }
    return dict.fromkeys(column_sets, _CardinalityStats(n_rows)) | stats
