"""Test snapshot jobs that have no SQL equivalent against brute-force results."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from quayside.plans import snapshots as jobs
from tests.made_up import DEAL_COLUMNS
from tests.plain_reader import group_by, text_value
from tests.support import assert_rows_equal, collect_rows


def group_deals_by_extract_date(data):
    return group_by(data.rows("deal_rows"), lambda row: row["extract_date"])


def test_discover_deal_keys(spark, data):
    deals_by_date = group_deals_by_extract_date(data)
    latest_rows = deals_by_date[max(deals_by_date, default=None)]
    columns = {
        name: [text_value(row[name]) for row in latest_rows]
        for name in sorted(DEAL_COLUMNS)
    }

    def count_distinct(names):
        return len(set(zip(*map(columns.get, names))))

    n_distinct_rows, candidate_keys = count_distinct(columns), []
    for names in (names for size in (1, 2, 3) for names in combinations(columns, size)):
        if n_distinct_rows and 100 * count_distinct(names) >= 99 * n_distinct_rows:
            candidate_keys += (
                [] if any(set(key) < set(names) for key in candidate_keys) else [names]
            )
    expected = [
        (",".join(key), len(key), count_distinct(key), n_distinct_rows)
        for key in candidate_keys
    ]
    assert_rows_equal(jobs.discover_deal_keys(spark, data.folder), expected)


def test_find_frequent_values(spark, data):
    deals_by_date = group_deals_by_extract_date(data)
    exact_counts = Counter(
        (extract_date, name, row[name])
        for extract_date, rows in deals_by_date.items()
        for row in rows
        for name in DEAL_COLUMNS
        if text_value(row[name]) is not None
    )
    result_rows = collect_rows(jobs.find_frequent_values(spark, data.folder))
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if 50 * count >= len(deals_by_date[key[0]])
    }
    assert heavy_hitters <= {row[:3] for row in result_rows}
    for *key, n_rows, estimate in result_rows:
        assert n_rows == len(deals_by_date[key[0]])
        assert (
            0.015 * n_rows
            <= estimate
            <= exact_counts[*key]
            <= estimate + 0.005 * n_rows
        )


def test_rejected_deals_preserve_original_text(spark, data):
    result_df = jobs.load_declared_schema(spark, data.folder)
    rejected_ids = {
        row_id
        for row_id, bad_columns in collect_rows(
            result_df.select("row_id", "bad_columns")
        )
        if bad_columns
    }
    original_rows = [
        tuple(row.values())
        for row in data.rows("deal_rows")
        if row["row_id"] in rejected_ids
    ]
    assert_rows_equal(
        spark.table("stage.rejected_deals").select("original.*"), original_rows
    )
    assert spark.table("stage.typed_deals").filter(F.size("bad_columns") > 0).isEmpty()
