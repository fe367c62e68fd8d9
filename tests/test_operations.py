"""Test cleanup, publishing, salvage and foreign keys against a reference parser and fixed rows."""

import re
from collections import Counter
from itertools import permutations

import pytest

from quayside.operators import links
from quayside.plans.columns import discover_foreign_keys
from tests.made_up import day
from tests.plain_reader import (
    WHITESPACE,
    detect_delimiter,
    infer_type,
    normalize_column_names,
    read_records,
    text_value,
)
from tests.support import assert_rows_equal, make_landing_df


def compute_expected_salvage(delivery):
    parsed_files = []
    for file_bytes in dict.fromkeys(file.data for file in delivery.files):
        try:
            text, invalid_chars = file_bytes.decode("utf-8-sig"), ()
        except UnicodeDecodeError:
            text, invalid_chars = file_bytes.decode("cp1251", "replace"), "\ufffd"
        records = [
            record
            for record in read_records(text, detect_delimiter(text))
            if not record.blank
        ]
        rows = [
            None if r.bad_quote or set(invalid_chars) & set(r.text) else r.cells
            for r in records
        ]
        if rows and rows[0] is not None:
            parsed_files.append(rows)
    if not parsed_files:
        return delivery.table, 0, len(delivery.files), 0, None, None, None, None

    [(header, n_valid_files)] = Counter(
        tuple(rows[0]) for rows in parsed_files
    ).most_common(1)
    valid_rows, n_input_rows = [], 0
    for _, *rows in (rows for rows in parsed_files if tuple(rows[0]) == header):
        n_input_rows += len(rows)
        footer_label = (
            rows[-1][0].strip(WHITESPACE + ":").lower() if rows and rows[-1] else ""
        )
        rows = rows[:-1] if footer_label in ("итого", "всего", "total") else rows
        valid_rows += [
            row
            for row in rows
            if row and len(row) <= len(header) and tuple(row) != header
        ]
    columns = [
        [text_value(dict(enumerate(r)).get(i)) for r in valid_rows]
        for i in range(len(header))
    ]
    counts = (
        n_valid_files,
        len(delivery.files) - n_valid_files,
        n_input_rows - len(valid_rows),
        len(valid_rows),
    )
    n_null = sum(column.count(None) for column in columns)
    types = list(map(infer_type, columns))
    return delivery.table, *counts, n_null, normalize_column_names(header), types


def test_discover_foreign_keys(spark, data):
    columns = []
    for delivery in data.landing.current_sound:
        for name, values in zip(delivery.names, delivery.values):
            candidates = [
                v
                for v in values
                if not re.search(r"[.,]|\A\d{4}-\d\d-\d\d", v, re.ASCII)
            ]
            if len(set(candidates)) >= 20:
                columns.append((delivery.table, name, set(candidates), len(candidates)))
    expected = [
        (table, name, key_table, key_name, len(fk_values), len(fk_values & key_values))
        for (table, name, fk_values, _), (
            key_table,
            key_name,
            key_values,
            n_key_rows,
        ) in permutations(columns, 2)
        if table != key_table
        and 10 * len(key_values) >= 9 * n_key_rows
        and 5 * len(fk_values & key_values) >= 4 * len(fk_values)
    ]
    assert_rows_equal(discover_foreign_keys(spark, data.folder), expected)


def test_infer_foreign_keys_at_thresholds_and_across_tiles(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(links, "_TILE", 2)
    key_tables = {
        "a": "1 2 3 4 5",
        "b": "1 2 3 4 6",
        "c": "1 2 3 7 8",
        "d": "01 02 3 4 5",
    }
    non_key_tables = {"uses": "1 1 2 3 4 9 1.5 2024-01-01", "few": "1 2 3 4"}
    files = [
        (name, 2, "\n".join(["k", *v.split()]))
        for name, v in (key_tables | non_key_tables).items()
    ]
    result_df = links.infer_foreign_keys(
        make_landing_df(spark, *files, ("few", 1, files[0][2])), min_distinct=5
    )
    expected_pairs = [("a", "b"), ("b", "a"), ("uses", "a"), ("uses", "b")]
    assert_rows_equal(
        result_df,
        [(table, "k", key_table, "k", 5, 4) for table, key_table in expected_pairs],
    )
