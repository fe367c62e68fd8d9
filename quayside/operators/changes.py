"""Change detection over daily full snapshots: diffs, merges and version history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.frames import create_report_df
from quayside.operators.snapshots import (
    cell_columns,
    get_valid_key_rows,
    normalize_nulls,
    get_snapshot_dates,
)

# Deduplication order: for each key, the row that sorts last by these columns is kept.
RECENCY_COLUMNS = ("extract_date", "received_at", "row_id")

# Each comparison adds a counter to every shuffled row, so a long history is split into periods.
_MAX_COMPARISONS_PER_PERIOD = 12


def get_latest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, using an aggregate to reduce hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*RECENCY_COLUMNS)).alias("newest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "newest.*")


def _with_calendar(
    df: DataFrame, dates: Sequence[datetime.date], on: str = "extract_date"
) -> DataFrame:
    """Add the snapshot date, index and next date from a broadcast calendar with one row per day."""
    calendar_df = create_report_df(
        df.sparkSession,
        zip_longest(dates, range(len(dates)), dates[1:]),
        "extract_date date, day_no int, next_date date",
    )
    return df.join(F.broadcast(calendar_df), on)


def diff_snapshots(df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed since the previous snapshot.

    No key is required. One aggregation counts occurrences for every day in a period, so a row is
    shuffled once for both adjacent comparisons. Only days on a period boundary are counted twice.
    """
    dates = get_snapshot_dates(df)
    data_cols = cell_columns(df)
    period_length = min(max(len(dates) - 1, 1), _MAX_COMPARISONS_PER_PERIOD)
    day_no = F.col("day_no")
    period_start = F.col("period_start")
    dated_df = _with_calendar(normalize_nulls(df), dates)
    prev_day_no = F.greatest(day_no - 1, F.lit(0))
    is_period_boundary = F.col("extract_date").isin(
        dates[period_length:-1:period_length]
    )
    counts_df = (
        dated_df.withColumn("period_start", prev_day_no - prev_day_no % period_length)
        .union(dated_df.filter(is_period_boundary).withColumn("period_start", day_no))
        .groupBy("period_start", *data_cols)
        .agg(
            *(
                F.count_if(day_no == period_start + n).alias(f"n_{n}")
                for n in range(period_length + 1)
            )
        )
    )
    pairs = (
        (period_start + n + 1, f"n_{n}", f"n_{n + 1}") for n in range(period_length)
    )
    comparisons = F.stack(F.lit(period_length), *chain(*pairs)).alias(
        "day_no", "n_before", "n_after"
    )
    changed_df = counts_df.select(*data_cols, comparisons).filter(
        F.col("n_before") != F.col("n_after")
    )
    # The join also drops comparisons in the final period that fall after the last snapshot.
    changed_df = _with_calendar(changed_df, dates, on="day_no")
    return changed_df.select("extract_date", *data_cols, "n_before", "n_after")


def merge_snapshot(
    target_df: DataFrame | None, snapshot_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert a full snapshot into ``target_df`` and delete keys missing from the snapshot.

    ``inserted_on`` and ``changed_on`` are only set when a row is inserted or changed, so the merge
    is idempotent.
    """
    value_cols = [name for name in cell_columns(snapshot_df) if name not in key_cols]
    merged_df = get_latest_per_key(get_valid_key_rows(snapshot_df, key_cols), key_cols)
    inserted_on = changed_on = extract_date = F.col("extract_date")
    if target_df is not None:
        existing_df = target_df.select(
            *key_cols, F.struct(*value_cols).alias("old"), "inserted_on", "changed_on"
        )
        merged_df = merged_df.join(existing_df, list(key_cols), "left")
        inserted_on = F.coalesce("inserted_on", extract_date)
        changed_on = F.when(
            F.struct(*value_cols) == F.col("old"), F.col("changed_on")
        ).otherwise(extract_date)
    return merged_df.select(
        *key_cols,
        *value_cols,
        inserted_on.alias("inserted_on"),
        changed_on.alias("changed_on"),
    )


def build_version_history(
    keyed_df: DataFrame,
    dates: Sequence[datetime.date],
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_cols``.

    Returns one row per key and run of consecutive snapshots with unchanged values. ``dates`` must
    list all snapshot dates in order. Rows are deduplicated by key and date before windowing.
    """
    daily_df = get_latest_per_key(
        keyed_df.select(*key_cols, *RECENCY_COLUMNS, *tracked_cols),
        [*key_cols, "extract_date"],
    )
    key_window = Window.partitionBy(*key_cols).orderBy("day_no")
    tracked_values = F.struct(*tracked_cols)
    is_same_version = (F.lag("day_no").over(key_window) == F.col("day_no") - 1) & (
        F.lag(tracked_values).over(key_window) == tracked_values
    )
    return (
        _with_calendar(daily_df, dates)
        .withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(key_window))
        .groupBy(*key_cols, "version", *tracked_cols)
        .agg(
            F.min("extract_date").alias("from_date"),
            F.max_by("next_date", "day_no").alias("to_date"),
        )
        .select(*key_cols, "from_date", "to_date", *tracked_cols)
    )
