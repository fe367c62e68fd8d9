"""Tests for cell parsing, using Python's numeric and date types as the reference."""

import datetime
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.functions import values
from quayside.functions.declared import parse_date, parse_decimal
from tests import plain_reader as plain
from tests.support import assert_rows_equal, frame

CELL_SCHEMA = "cell string"


def generate_random_cells(tokens, count=6000, max_tokens=5):
    rng = random.Random(1)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))
            for _ in range(count)
        }
    )


def test_parses_cells_as_each_type(spark):
    tokens = [
        *"0123+-.eE d\t\n\v\x1f\xa0_",
        "inf",
        "inity",
        "INF",
        "NA",
        "true",
        "9" * 18,
        "٣",
    ]
    cells = generate_random_cells(tokens)
    df = frame(spark, zip(cells), CELL_SCHEMA)
    cell_col = F.col("cell")
    for data_type in ("bigint", "double", "boolean", "string"):
        expected = [(text, plain.read_as(text, data_type)) for text in cells]
        assert_rows_equal(
            df.select(cell_col, values.try_parse_as(cell_col, data_type)), expected
        )
        valid_df = df.filter(values.try_parse_as(cell_col, data_type).isNotNull())
        cast_df = valid_df.select(cell_col, values.cast_validated(cell_col, data_type))
        assert_rows_equal(cast_df, [row for row in expected if row[1] is not None])


def test_detects_integers_not_exactly_representable_as_double(spark):
    boundary_values = [2**53 - 1, 2**53 + 1, 3, 10**22, 10**23]
    numbers = [
        number << shift for number in boundary_values for shift in range(0, 1100, 7)
    ]
    cells = [f" -00{number + offset} " for number in numbers for offset in (0, 1)]
    df = frame(spark, zip(cells), CELL_SCHEMA)
    result = df.select("cell", values.is_inexact_as_double(F.col("cell")))
    assert_rows_equal(result, [(cell, float(cell) != int(cell)) for cell in cells])


def test_parse_decimal(spark):
    def get_expected_decimal(cell):
        if not re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", cell.strip(plain.WHITESPACE)):
            return None
        exact = Decimal(cell.replace(",", "."))
        rounded = exact.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=999))
        return rounded if abs(rounded) < 10**16 else None

    cells = generate_random_cells(
        [*"0145+-.,e \n", "9" * 16, "995", "0" * 40, "4" + "9" * 40]
    )
    decimal_col = parse_decimal(F.col("cell"), DecimalType(18, 2))
    df = frame(spark, zip(cells), CELL_SCHEMA)
    assert_rows_equal(
        df.select("cell", decimal_col), zip(cells, map(get_expected_decimal, cells))
    )


def test_parse_date(spark):
    def get_expected_date(year, month, day):
        try:
            date = datetime.date.fromisoformat(f"{year}-{month}-{day}")
        except ValueError:
            return None
        return date if date.year >= 1900 else None

    cases = [
        (text, get_expected_date(year, month, day))
        for year in ("0000", "1899", "1900", "2000", "2023", "9999", "20240", " 2024")
        for month in ("00", "02", "2", "12", "13")
        for day in ("00", "1", "28", "29", "31", "01\n", "01T")
        for text in (f"{year}-{month}-{day}", f"{day}.{month}.{year}")
    ]
    df = frame(spark, cases, f"{CELL_SCHEMA}, date date")
    assert_rows_equal(df.select("cell", parse_date(F.col("cell"))), cases)
