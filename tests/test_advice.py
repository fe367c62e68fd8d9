"""Tests for column type suggestions, delimiter suggestions and trailer count validation."""

import datetime
import re
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.operators.advice import recommend_types
from quayside.operators.snapshots import apply_declared_schema
from quayside.operators.trailers import extract_trailer_counts
from quayside.plans.columns import suggest_column_types
from quayside.plans.deliveries import suggest_delimiters
from quayside.plans.files import check_trailer_counts
from tests.plain_reader import Delivery, read_as
from tests.support import assert_rows_equal, frame, make_landing_df, collect_rows


def test_every_value_casts_to_its_suggested_type(spark):
    cases = {
        "gaps": ("7", "NA", "bigint"),
        "code": ("007", "12", "string"),
        "dotted_code": ("01.11", "02.20", "string"),
        "mangled_account": ("40817810099910004312", "4.08178E+19", "string"),
        "huge": ("1e999", "1", "string"),
        "account": ("40817810099910004312", "1", "string"),
        "money": ("-1200,5", " 3.125", "decimal(7,3)"),
        "endless": ("0." + "3" * 40, "1", "string"),
        "ratio": ("1e-3", "2.5", "double"),
        "day": ("2024-02-29", "01.03.2024", "date"),
        "no_day": ("2023-02-29", "2023-03-01", "string"),
        "flag": ("true", "", "boolean"),
        "unused": ("", "null", "string"),
    }
    *rows, expected = zip(*cases.values())
    files = make_landing_df(
        spark, *(("t", 1, f"{';'.join(cases)}\n{';'.join(r)}") for r in rows)
    )
    suggestions = recommend_types(files).select("column_name", "suggested_type")
    assert_rows_equal(suggestions, zip(cases, expected))

    raw_df = frame(spark, rows, ", ".join(f"{name} string" for name in cases))
    typed_df = apply_declared_schema(
        raw_df, ", ".join(map(" ".join, zip(cases, expected)))
    )
    assert typed_df.filter(F.size("bad_columns") > 0).isEmpty()


def is_lossless_cast(value, data_type):
    """Return whether the string can be cast to ``data_type`` without losing information."""
    if data_type in ("string", "boolean"):
        return read_as(value, data_type) is not None
    if data_type == "date":
        return bool(
            datetime.datetime.strptime(
                value, "%d.%m.%Y" if "." in value else "%Y-%m-%d"
            )
        )
    exact = Decimal(value.strip().replace(",", "."))
    if re.match(r"[+-]?0[0-9]", value.strip()):
        return False
    if data_type in ("bigint", "double"):
        return Decimal(repr(read_as(value, data_type))) == exact
    precision, scale = map(int, re.findall("[0-9]+", data_type))
    return exact.adjusted() < precision - scale and -exact.as_tuple().exponent <= scale


def test_suggested_types_are_lossless_for_current_values(spark, data):
    columns = {
        (*d.key, i, name, d.types[i]): d.values[i]
        for d in data.landing.current_sound
        for i, name in enumerate(d.names)
    }
    suggested = {
        row[:-1]: row[-1]
        for row in collect_rows(suggest_column_types(spark, data.folder))
    }
    assert suggested.keys() == columns.keys()
    for key, values in columns.items():
        assert not [
            value for value in values if not is_lossless_cast(value, suggested[key])
        ], key


def test_suggest_delimiters(spark, data):
    expected = []
    for d in data.landing.current.values():
        candidates = {
            best.sep
            for file in d.files
            if (best := file.best_reading()).sep != file.sep
        }
        reparsed = {
            sep: Delivery([file.with_sep(sep) for file in d.files])
            for sep in candidates
        }
        valid = [
            (len(r.names), sep, len(r.rows))
            for sep, r in reparsed.items()
            if not r.fault
        ]
        if valid:
            n_columns, sep, n_rows = max(valid)
            expected.append((*d.key, sep, n_columns, n_rows))
    assert_rows_equal(suggest_delimiters(spark, data.folder), expected)


def test_trailers_are_detected_and_validated(spark):
    cases = {
        'a;b;c\n1;"x\ny"\n\nИТОГО ;;1\n\n': (1, 1, True),
        "a,b\n1,x\nTotal,3": (3, 1, False),
        "a,b\nВсего,0\n": (0, 0, True),
        "a,b\n1,x\nВсего,0\n": (0, 1, False),
        "a;b;c\nx;y;10\nx;y;20\nИтого;2;30": (2, 2, True),
        "a;b;c\nx;10;y\nx;20;y\nИтого;30;3": (3, 2, False),
        "a;b\nx;10,5\nx;19,5\nИтого;30": (None, 2, None),
        'a;b\nx;y\n"Итого:";1': (1, 1, True),
        "a;b;c\nx;y;z\nИтого;NULL;1": (1, 1, True),
        "a;sum, rub\nx;y\nИтого;1": (1, 1, True),
        'a;sum, rub\nx;"y\n"\nИтого;1': (1, 1, True),
        "a\nx\nИтого": (None, 1, None),
        "a,b\n1,x\nИтого,много\n": (None, 1, None),
        "total,5\n": None,
        "a,b\nИтого,1\n2,x\n": None,
        "a,b\nTotal Energy,1\n": None,
        "": None,
    }
    trailers = extract_trailer_counts(
        make_landing_df(spark, *(("t", 1, text) for text in cases))
    )
    expected = [
        (file_id, *counts) for file_id, counts in enumerate(cases.values(), 1) if counts
    ]
    assert_rows_equal(trailers.drop("table_name", "extract_date"), expected)


def test_check_trailer_counts_finds_every_file_with_a_trailer(spark, data):
    last_lines = {
        file.id: file.text.strip().rpartition("\n")[2] for file in data.landing.files
    }
    trailers = {
        row.file_id: row for row in check_trailer_counts(spark, data.folder).collect()
    }
    assert trailers.keys() == {
        key for key, line in last_lines.items() if re.match('"?Итого', line)
    }
    for file_id, row in trailers.items():
        declared_counts = [] if row.n_stated is None else [str(row.n_stated)]
        assert re.findall("[0-9]+", last_lines[file_id]) == declared_counts
