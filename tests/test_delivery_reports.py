"""Test the delivery reports against the reference parser."""

import datetime
import statistics
from collections import Counter
from itertools import combinations, product

from quayside.plans import deliveries as jobs
from tests.support import assert_rows_equal


def test_validate_deliveries(spark, data):
    expected = [
        (
            *d.key,
            len(d.files),
            sum(file.fault is not None for file in d.files),
            d.fault or "sound",
            next(
                (file.id for file in d.files if d.fault and file.fault == d.fault), None
            ),
            None if d.fault else len(d.rows),
        )
        for d in data.landing.deliveries
    ]
    assert_rows_equal(jobs.validate_deliveries(spark, data.folder), expected)


def test_flag_volume_anomalies(spark, data):
    expected = []
    for history in data.landing.by_table.values():
        prior_counts = []
        for d in (delivery for delivery in history if not delivery.fault):
            n_rows = len(d.rows)
            median = None
            status = "first"
            if prior_counts:
                median = statistics.median(prior_counts)
                status = (
                    "low"
                    if n_rows < median / 2
                    else "high" if n_rows > 2 * median else "usual"
                )
            expected.append((*d.key, n_rows, median, status))
            prior_counts.append(n_rows)
    assert_rows_equal(jobs.flag_volume_anomalies(spark, data.folder), expected)


def test_report_table_freshness(spark, data):
    as_of_date = max((file.day for file in data.landing.files), default=None)
    expected = []
    for table in (row["table_name"] for row in data.rows("batch_tables")):
        history = data.landing.by_table.get(table, [])
        staged_date = max((d.day for d in history if not d.fault), default=None)
        expected.append(
            (
                table,
                history[-1].day if history else None,
                staged_date,
                (as_of_date - staged_date).days if staged_date else None,
                sum(d.day > (staged_date or datetime.date.min) for d in history),
                (as_of_date - history[0].day).days + 1 - len(history) if history else 0,
            )
        )
    assert_rows_equal(jobs.report_table_freshness(spark, data.folder), expected)


def test_detect_schema_drift(spark, data):
    def describe(delivery, name):
        if name not in delivery.names:
            return None, None
        return delivery.names.index(name), delivery.types[delivery.names.index(name)]

    expected = []
    for old, new in data.landing.steps:
        for name in {*old.names, *new.names}:
            (old_pos, old_type), (new_pos, new_type) = describe(old, name), describe(
                new, name
            )
            changes = {
                "added": old_pos is None,
                "dropped": new_pos is None,
                "retyped": old_type != new_type,
                "moved": old_pos != new_pos,
            }
            if change := next(filter(changes.get, changes), None):
                details = old_pos, new_pos, old_type, new_type
                expected.append((*new.key, name, old.day, change, *details))
    assert_rows_equal(jobs.detect_schema_drift(spark, data.folder), expected)


def test_match_renamed_columns(spark, data):
    def diff_columns(delivery, other):
        columns = zip(delivery.names, delivery.values)
        return [
            (name, set(values)) for name, values in columns if name not in other.names
        ]

    expected = [
        (*new.key, old_name, new_name, len(a & b), len(a | b))
        for old, new in data.landing.steps
        for (old_name, a), (new_name, b) in product(
            diff_columns(old, new), diff_columns(new, old)
        )
        if a & b and 2 * len(a & b) >= len(a | b)
    ]
    assert_rows_equal(jobs.match_renamed_columns(spark, data.folder), expected)


def test_find_unchanged_deliveries(spark, data):
    expected = []
    for old, new in data.landing.steps:
        before = Counter(old.rows)
        after = Counter(new.rows)
        changes = (
            True,
            (after - before).total(),
            (before - after).total(),
            before == after,
        )
        unknown = (False, None, None, False)
        expected.append(
            (*new.key, old.day, *(changes if old.names == new.names else unknown))
        )
    assert_rows_equal(jobs.find_unchanged_deliveries(spark, data.folder), expected)


def test_find_near_duplicate_extracts(spark, data):
    tables = sorted((d.table, set(d.rows)) for d in data.landing.current_sound)
    eligible = [(name, rows) for name, rows in tables if len(rows) >= 10]
    pairs = [
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(eligible, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert_rows_equal(jobs.find_near_duplicate_extracts(spark, data.folder), expected)


def test_group_layout_families(spark, data):
    families = []
    for table, history in data.landing.by_table.items():
        tables = {table}
        layouts = {frozenset(f.names) for d in history for f in d.files if not f.fault}
        for family in [family for family in families if family[1] & layouts]:
            families.remove(family)
            tables, layouts = tables | family[0], layouts | family[1]
        families.append((tables, layouts))
    expected = [
        (table, min(tables), len(tables), len(layouts))
        for tables, layouts in families
        for table in tables
    ]
    assert_rows_equal(jobs.group_layout_families(spark, data.folder), expected)
