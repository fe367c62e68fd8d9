"""Test the daily load and its replay jobs against the reference parser."""

import pytest
from quayside.plans import loads as jobs
from tests.made_up import (
    DEAL_COLUMNS,
    PRODUCT_COLUMNS,
    day,
    make_landing_rows,
    write_tables,
)
from tests.plain_reader import group_by, infer_type, read_as, text_value
from tests.support import assert_rows_equal, collect_rows

TABLES = ("deal_info", "product_info")
SQL_TYPES = dict(
    bigint="BIGINT", double="DOUBLE PRECISION", boolean="BOOLEAN", string="TEXT"
)


def status(delivery):
    return "missing" if delivery is None else "failed" if delivery.fault else "loaded"


def get_current_rows(data, table, column_names):
    delivery = data.landing.current.get(table)
    return delivery.select(column_names) if status(delivery) == "loaded" else []


def test_daily_stage_load(spark, data):
    expected = []
    for table in TABLES:
        d, summary = data.landing.current.get(table), [None] * 4
        if status(d) == "loaded":
            summary = (
                len(d.rows),
                d.names,
                d.types,
                sum(row.count(None) for row in d.rows),
            )
        expected.append((table, status(d), d and d.day, *summary))
    assert_rows_equal(jobs.daily_stage_load(spark, data.folder), expected)


def test_daily_stage_load_does_not_fall_back_to_an_older_delivery(spark, tmp_path):
    files = make_landing_rows(
        ("deal_info", 1, "a\n1\n"),
        ("deal_info", 2, "a,b\n1,2,3\n"),
        ("product_info", 1, "b\n\nNA"),
    )
    assert_rows_equal(
        jobs.daily_stage_load(spark, write_tables(tmp_path, landing_files=files)),
        [
            ("deal_info", "failed", day(2), None, None, None, None),
            ("product_info", "loaded", day(1), 1, ["b"], ["double"], 1),
        ],
    )


def test_load_deal_info(spark, data):
    expected = get_current_rows(data, "deal_info", DEAL_COLUMNS)
    assert_rows_equal(jobs.load_deal_info(spark, data.folder), expected)


def test_load_product_info(spark, data):
    expected = get_current_rows(data, "product_info", PRODUCT_COLUMNS)
    assert_rows_equal(jobs.load_product_info(spark, data.folder), expected)


def test_load_conforms_mismatched_extract_to_target_schema(spark, tmp_path):
    files = make_landing_rows(
        ("product_info", 1, "price;product_id;IS_ACTIVE\nx;7.0;true\n2;;true\n")
    )
    assert_rows_equal(
        jobs.load_product_info(spark, write_tables(tmp_path, landing_files=files)),
        [(7, None, None, None, None, None), (None, None, None, 2.0, None, None)],
    )


def test_deal_totals_by_product_type(spark, data):
    products = get_current_rows(data, "product_info", ["product_id", "product_type"])
    types = {
        product_id: min(
            (type_name for _, type_name in rows if type_name), default="(no type)"
        )
        for product_id, rows in group_by(products, lambda row: row[0]).items()
        if product_id is not None
    }
    deals = get_current_rows(data, "deal_info", ["product_id", "deal_id", "amount"])
    expected = {}
    for type_name, rows in group_by(
        deals, lambda row: types.get(row[0], "(no product)")
    ).items():
        amounts = [row[2] for row in rows if row[2] is not None]
        total = pytest.approx(sum(amounts)) if amounts else None
        expected[type_name] = (len(rows), len({row[1] for row in rows} - {None}), total)
    result = collect_rows(jobs.deal_totals_by_product_type(spark, data.folder))
    assert {row[0]: row[1:] for row in result} == expected


def test_daily_database_load(spark, data):
    expected = []
    for d in (d for d in data.landing.current_sound if d.table in TABLES):
        for i, (name, dtype) in enumerate(zip(d.names, d.types)):
            measure = len if dtype == "string" else abs
            total = pytest.approx(
                sum(measure(read_as(value, dtype)) for value in d.values[i])
            )
            counts = len(d.rows), d.columns[i].count(None)
            expected.append((d.table, i, name, SQL_TYPES[dtype], *counts, total))
    assert (
        sorted(collect_rows(jobs.daily_database_load(spark, data.folder))) == expected
    )


def test_refresh_day_by_day(spark, data):
    run_dates = sorted(
        {file.day for file in data.landing.files if file.table in TABLES}
    )
    expected = []
    for table in TABLES:
        by_day = {d.day: d for d in data.landing.by_table.get(table, [])}
        latest, table_state = None, [None] * 3
        for run_date in run_dates:
            latest = by_day.get(run_date, latest)
            if status(latest) == "loaded":
                table_state = latest.day, len(latest.rows), len(latest.names)
            expected.append(
                (run_date, table, status(latest), latest and latest.fault, *table_state)
            )
    assert_rows_equal(jobs.refresh_day_by_day(spark, data.folder), expected)


def test_refresh_changed_layout(spark, data):
    expected = [
        (d.day, i, name, d.types[i], len(d.rows), d.columns[i].count(None))
        for d in data.landing.sound
        if d.table == "product_info"
        for i, name in enumerate(d.names)
    ]
    assert_rows_equal(jobs.refresh_changed_layout(spark, data.folder), expected)


def test_failed_load_keeps_table(spark, data, caplog):
    result = jobs.failed_load_keeps_table(spark, data.folder)
    expected = []
    for d in data.landing.by_table.get("product_info", []):
        if d.fault:
            assert f"product_info: {d.fault}" in caplog.text
            break
        expected = d.select(PRODUCT_COLUMNS[:4])
    assert_rows_equal(result, expected)


def test_replace_stage_table(spark, data):
    snapshots = group_by(data.rows("deal_rows"), lambda row: row["extract_date"])
    latest = snapshots[max(snapshots, default=None)]
    types = {
        name: infer_type([text_value(row[name]) for row in latest])
        for name in DEAL_COLUMNS
    }
    stored = [
        [read_as(row[name], dtype) for name, dtype in types.items()] for row in latest
    ]

    def cast_value(value, dtype):
        if isinstance(value, str):
            return read_as(value, dtype)
        return None if dtype == "bigint" and value is not None and value % 1 else value

    result = jobs.replace_stage_table(spark, data.folder)
    assert_rows_equal(
        result,
        (list(map(cast_value, row, dict(result.dtypes).values())) for row in stored),
    )
    assert spark.table("stage.deal_snapshot").dtypes == list(types.items())
    assert_rows_equal(spark.table("stage.deal_snapshot"), stored)
