"""Test exact column reports against the reference parser, and estimates against error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from quayside.plans import columns as jobs
from tests.plain_reader import BOOLEANS, WHITESPACE, infer_type, is_integer, is_number
from tests.support import assert_rows_equal, collect_rows

NUMERIC_TYPES = ("bigint", "double")


def list_columns(deliveries):
    return [(d, position) for d in deliveries for position in range(len(d.names))]


def get_finite_values(delivery):
    """Return the sorted finite values of each numeric column, omitting columns with none."""
    numbers = {
        name: sorted(filter(math.isfinite, map(float, values)))
        for name, dtype, values in zip(delivery.names, delivery.types, delivery.values)
        if dtype in NUMERIC_TYPES
    }
    return {name: values for name, values in numbers.items() if values}


def test_infer_column_types(spark, data):
    expected = [
        (*d.key, i, d.names[i], d.types[i], len(d.rows), d.columns[i].count(None))
        for d, i in list_columns(data.landing.sound)
    ]
    assert_rows_equal(jobs.infer_column_types(spark, data.folder), expected)


def test_convert_cell_types(spark, data):
    dtypes = (*NUMERIC_TYPES, "boolean", "string")
    expected = [
        (
            *origin,
            i,
            d.types[i],
            *(row[i] if dtype == d.types[i] else None for dtype in dtypes),
        )
        for d, i in list_columns(data.landing.current_sound)
        for origin, row in zip(d.origins, d.typed_rows)
    ]
    assert_rows_equal(jobs.convert_cell_types(spark, data.folder), expected)


def test_audit_lossy_conversions(spark, data):
    expected = []
    for d, i in list_columns(data.landing.sound):
        integers = list(filter(is_integer, d.values[i]))
        digits = [value.strip(WHITESPACE).lstrip("+-") for value in integers]
        is_double = d.types[i] == "double"
        loss_metrics = (
            sum(len(value) > 1 and value[0] == "0" for value in digits),
            sum(is_double and float(value) != int(value) for value in digits),
            is_double and 0 < len(integers) == len(d.values[i]),
        )
        if d.types[i] in NUMERIC_TYPES and any(loss_metrics):
            expected.append((*d.key, i, d.names[i], d.types[i], *loss_metrics))
    assert_rows_equal(jobs.audit_lossy_conversions(spark, data.folder), expected)


def test_find_type_outliers(spark, data):
    expected = []
    for d, i in list_columns(data.landing.sound):
        for type_name, matches_type in (
            ("number", is_number),
            ("boolean", BOOLEANS.__contains__),
        ):
            outliers = Counter(
                value for value in d.values[i] if not matches_type(value)
            )
            n_matching = len(d.values[i]) - outliers.total()
            if n_matching > outliers.total():
                for value, n_cells in outliers.items():
                    expected.append(
                        (*d.key, i, value, d.names[i], type_name, n_cells, n_matching)
                    )
    assert_rows_equal(jobs.find_type_outliers(spark, data.folder), expected)


def test_find_repeated_headers(spark, data):
    expected = []
    for d in data.landing.sound:
        header_mask = [
            row.cells == file.header for file in d.files for row in file.rows
        ]
        data_rows = [
            row for row, is_header in zip(d.rows, header_mask) if not is_header
        ]
        if any(header_mask):
            clean_types = [
                infer_type([row[i] for row in data_rows]) for i in range(len(d.names))
            ]
            expected.append(
                (*d.key, sum(header_mask), len(data_rows), d.types, clean_types)
            )
    assert_rows_equal(jobs.find_repeated_headers(spark, data.folder), expected)


def test_profile_columns(spark, data):
    expected = []
    for d, i in list_columns(data.landing.current_sound):
        counts = Counter(d.values[i])
        top = min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
        )
        numbers = [float(value) for value in counts if d.types[i] in NUMERIC_TYPES]
        expected.append(
            (d.table, i, d.names[i], d.types[i], len(d.rows), d.columns[i].count(None))
            + (len(counts), max(map(len, counts), default=None), *top)
            + (min(numbers, default=None), max(numbers, default=None))
        )
    assert_rows_equal(jobs.profile_columns(spark, data.folder), expected)


def test_estimate_distinct_values(spark, data):
    values = defaultdict(list)
    for d, i in list_columns(data.landing.sound):
        values[d.table, d.names[i]] += d.values[i]
    result = collect_rows(jobs.estimate_distinct_values(spark, data.folder))
    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in values.items()
    )
    for table, name, _, estimate in result:
        exact = len(set(values[table, name]))
        assert abs(estimate - exact) <= 0.04 * exact


def test_estimate_column_quantiles(spark, data):
    columns = {
        (d.table, d.names.index(name), name): values
        for d in data.landing.current_sound
        for name, values in get_finite_values(d).items()
    }
    quantiles = defaultdict(dict)
    result = jobs.estimate_column_quantiles(spark, data.folder)
    for table, position, pct, name, n, value in collect_rows(result):
        values = columns[table, position, name]
        assert n == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (pct + 1) * n
        assert 100 * bisect_right(values, value) >= (pct - 1) * n
        quantiles[table, position, name][pct] = value
    assert quantiles.keys() == columns.keys()
    for by_percentile in quantiles.values():
        assert [by_percentile[pct] for pct in (1, 25, 50, 75, 99)] == sorted(
            by_percentile.values()
        )


def test_estimate_value_shift(spark, data):
    exact = {}
    for old, new in data.landing.steps:
        before = get_finite_values(old)
        after = get_finite_values(new)
        for name in before.keys() & after.keys():
            a, b = before[name], after[name]
            cdf_diffs = (
                abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b))
                for x in a + b
            )
            exact[*new.key, name, old.day, len(a), len(b)] = max(cdf_diffs)
    result = collect_rows(jobs.estimate_value_shift(spark, data.folder))
    assert sorted(row[:-1] for row in result) == sorted(exact)
    assert all(abs(row[-1] - exact[row[:-1]]) <= 0.014 for row in result)


def test_sample_preview_rows(spark, data):
    candidates = {
        origin: (d.table, row, (rank + 0.5) / len(d.rows))
        for d in data.landing.current_sound
        for rank, (origin, row) in enumerate(zip(d.origins, d.rows))
    }
    sample = collect_rows(jobs.sample_preview_rows(spark, data.folder))
    assert all(row[2:] == candidates[row[:2]][:2] for row in sample)
    sizes = Counter({d.table: min(10, len(d.rows)) for d in data.landing.current_sound})
    assert (
        Counter(row[2] for row in set(sample))
        == sizes
        == Counter(row[2] for row in sample)
    )
    bias = sum(candidates[row[:2]][2] - 0.5 for row in sample)
    assert abs(bias) <= 1.5 * math.sqrt(len(sample))
    assert_rows_equal(jobs.sample_preview_rows(spark, data.folder), sample)
