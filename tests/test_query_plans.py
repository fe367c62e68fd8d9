"""Tests for the physical plan properties that determine job performance at scale."""

import pytest
from pyspark.sql import functions as F
from quayside.operators import column_reports, delivery_reports, estimates, file_reports
from quayside.operators.deliveries import DELIVERY_KEY, get_valid_deliveries
from quayside.operators.lookup import LookupTable
from quayside.plans import columns, deliveries, snapshots
from quayside.sinks.packed import pack_rows
from quayside.sources import tables
from quayside.sources.tables import read_table
from tests import (
    test_column_reports,
    test_delivery_reports,
    test_snapshot_jobs,
    test_storage_jobs,
)
from tests.made_up import day, make_landing_rows, make_timestamp, write_tables
from tests.support import get_executed_plan, count_shuffled_rows


@pytest.fixture
def files(spark, tmp_path):
    folder = write_tables(
        tmp_path, landing_files=make_landing_rows(("t", 1, "a,b\n1,2\n"))
    )
    return read_table(spark, folder, "landing_files")


def test_filter_does_not_duplicate_file_decoding(files):
    plan = get_executed_plan(
        file_reports.validate_records(files).filter(F.col("fault") == "bad_quote")
    )
    assert plan.count("windows-1251") == 1


def test_table_name_filter_is_pushed_down_to_scan(files):
    plan = get_executed_plan(
        column_reports.column_types(files).filter(F.col("table_name") == "t")
    )
    assert "EqualTo(table_name,t)" in plan


def test_validation_and_inference_share_one_scan(files):
    assert (
        get_executed_plan(delivery_reports.compute_schema_drift(files)).count(
            "FileScan"
        )
        == 1
    )


def test_detect_late_deliveries_prunes_file_bytes_column(files):
    assert "file_bytes" not in get_executed_plan(
        delivery_reports.detect_late_deliveries(files)
    )


def test_sample_limit_is_applied_before_shuffle(files):
    pre_shuffle_plan = get_executed_plan(estimates.sample_delivery_rows(files)).split(
        "Exchange hashpartitioning"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def write_deal_tables(folder, deals):
    rows = [
        (row_id, day(d), make_timestamp(d), str(deal_id), "1")
        for row_id, (d, deal_id) in enumerate(deals)
    ]
    return write_tables(folder, deal_rows=rows)


def test_duplicate_key_detection_uses_one_shuffle_and_no_broadcast(spark, tmp_path):
    folder = write_deal_tables(tmp_path, [(1, n % 9000) for n in range(10000)])
    assert (
        get_executed_plan(snapshots.find_repeated_deal_keys(spark, folder)).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path):
    folder = write_deal_tables(
        tmp_path, [(1, n) for n in range(8000)] + [(1, 0)] * 2000
    )
    assert count_shuffled_rows(snapshots.find_repeated_deal_keys(spark, folder)) < 8500


@pytest.mark.parametrize(("n_days", "n_days_shuffled_twice"), [(5, 0), (30, 2)])
def test_adjacent_snapshot_diffs_share_shuffled_rows(
    spark, tmp_path, n_days, n_days_shuffled_twice
):
    folder = write_deal_tables(
        tmp_path, [(n // 10, n) for n in range(10 * n_days)] + [(1, 10)] * 500
    )
    changes_df = snapshots.diff_deal_snapshots(spark, folder)
    assert count_shuffled_rows(changes_df) == 10 * (n_days + n_days_shuffled_twice)


def shuffles_of_file_bytes(frame):
    def count_shuffles(node):
        children = node.children()
        is_bytes_shuffle = (
            node.nodeName() == "Exchange" and "file_bytes" in node.output().toString()
        )
        return is_bytes_shuffle + sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )

    plan = frame._jdf.queryExecution().executedPlan()
    return count_shuffles(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (columns.estimate_distinct_values, 0),
        (columns.estimate_value_shift, 0),
        (columns.estimate_column_quantiles, 0),
        (columns.suggest_column_types, 0),
        (deliveries.find_unchanged_deliveries, 0),
        (columns.convert_cell_types, 1),
    ],
)
def test_file_bytes_shuffle_count_without_broadcast(
    spark, files, tmp_path, without_broadcast, monkeypatch, job, expected
):
    captured_dfs = []
    original_checkpoint = type(files).checkpoint
    monkeypatch.setattr(tables, "use_all_cores", lambda df, *_: df)
    monkeypatch.setattr(
        type(files),
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    captured_dfs.append(job(spark, str(tmp_path)))
    assert sum(map(shuffles_of_file_bytes, captured_dfs)) == expected


def test_pack_rows_shuffles_file_bytes_once_without_broadcast(files, without_broadcast):
    valid_deliveries = LookupTable(
        get_valid_deliveries(files), DELIVERY_KEY, n_bytes=F.sum("n_bytes")
    )
    assert shuffles_of_file_bytes(pack_rows(files, valid_deliveries)) == 1


@pytest.mark.parametrize(
    "check",
    [
        test_column_reports.test_estimate_distinct_values,
        test_column_reports.test_estimate_value_shift,
        test_column_reports.test_convert_cell_types,
        test_delivery_reports.test_find_unchanged_deliveries,
        test_snapshot_jobs.test_discover_deal_keys,
    ],
)
def test_results_are_correct_without_broadcast(spark, data, without_broadcast, check):
    check(spark, data)


def test_compaction_without_broadcast(spark, data, tmp_path, without_broadcast):
    test_storage_jobs.test_compact_landing_files(spark, data, tmp_path)
