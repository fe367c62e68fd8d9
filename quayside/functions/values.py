"""Cell value parsing: null tokens, type flags, column type inference and casting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.caching import built_once

# Tokens that represent a missing value. Matched case-sensitively against the whole, untrimmed cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Accepted boolean literals.
TRUE_TOKENS = ("True", "TRUE", "true")
FALSE_TOKENS = ("False", "FALSE", "false")

NUMERIC_TYPES = ("bigint", "double")

# Bit flags for value types. Their bitwise OR over a column determines its type, and can be
# aggregated in any order: per file, per partition or per streaming batch.
INTEGER = 1
WIDE_INTEGER = 2
OTHER_NUMBER = 4
BOOLEAN = 8
TEXT = 16

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_AT_MOST_19_DIGITS = r"\A\s*[+-]?0*\d{1,19}\s*\z"
_NUMBER_PATTERN = (
    r"\A(?i)\s*[+-]?(?:(?>\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"
)


def is_null_token(cell: Column) -> Column:
    """Check whether a cell exactly matches a null token."""
    return cell.isin(*NULL_TOKENS)


def text_value(cell: Column) -> Column:
    """Return the cell's text, or null for a null token."""
    return F.when(~is_null_token(cell), cell)


def resembles_null_token(cell: Column) -> Column:
    """Check whether a cell matches a null token, ignoring surrounding whitespace and ASCII case."""
    token_pattern = "|".join(rf"\Q{token}\E" for token in NULL_TOKENS if token)
    return cell.rlike(rf"\A(?i)\s*+(?:{token_pattern})?\s*\z")


def is_integer(cell: Column) -> Column:
    """Check whether a cell is an integer, allowing a sign and surrounding whitespace."""
    return cell.rlike(_INTEGER_PATTERN)


def is_number(cell: Column) -> Column:
    """Check whether a cell is an integer, a float with an optional exponent, or infinity."""
    return cell.rlike(_NUMBER_PATTERN)


def is_boolean(cell: Column) -> Column:
    """Check whether a cell exactly matches one of the six boolean literals."""
    return cell.isin(*TRUE_TOKENS, *FALSE_TOKENS)


def value_type_flag(value: Column) -> Column:
    """Return the type flag of a string value, or 0 for null."""
    return (
        F.when(value.isNull(), 0)
        .when(
            is_integer(value),
            F.when(_fits_64_bits(value), INTEGER).otherwise(WIDE_INTEGER),
        )
        .when(is_boolean(value), BOOLEAN)
        .when(is_number(value), OTHER_NUMBER)
        .otherwise(TEXT)
    )


def common_form(values: Column) -> Column:
    """Return the common type flag of a string array, short-circuiting on the first text value."""
    integer_flag = F.when(F.forall(values, _fits_64_bits), INTEGER).otherwise(
        WIDE_INTEGER
    )
    return (
        F.when(F.size(values) == 0, 0)
        .when(F.forall(values, is_integer), integer_flag)
        .when(F.forall(values, is_boolean), BOOLEAN)
        .when(F.forall(values, is_number), OTHER_NUMBER)
        .otherwise(TEXT)
    )


def _fits_64_bits(integer: Column) -> Column:
    return (F.octet_length(integer) < 19) | try_parse_as(integer, "bigint").isNotNull()


def infer_column_type(type_flags: Column, n_rows: Column, n_null: Column) -> Column:
    """Infer a column's type from the bitwise OR of its values' type flags.

    Integer columns containing nulls and all-null columns are inferred as double. Integers that
    overflow 64 bits remain strings, so that account numbers lose no digits.
    """
    return (
        F.when(
            (n_rows == 0) | type_flags.isin(WIDE_INTEGER, INTEGER | WIDE_INTEGER),
            "string",
        )
        .when((type_flags == INTEGER) & (n_null == 0), "bigint")
        .when(type_flags.bitwiseAND(BOOLEAN | TEXT) == 0, "double")
        .when(type_flags == BOOLEAN, "boolean")
        .otherwise("string")
    )


def try_parse_as(cell: Column, data_type: str) -> Column:
    """Parse a cell as ``bigint``, ``double``, ``boolean`` or ``string``; return null if invalid.

    The format is validated first, because Spark's casts also accept ``1d``, ``0x1p3`` and ``yes``.
    """
    if data_type == "bigint":
        return F.when(cell.rlike(_AT_MOST_19_DIGITS), cell.try_cast("bigint"))
    if data_type == "double":
        return F.when(is_number(cell), cell.try_cast("double"))
    if data_type == "boolean":
        return F.when(cell.isin(*TRUE_TOKENS), True).when(
            cell.isin(*FALSE_TOKENS), False
        )
    if data_type == "string":
        return text_value(cell)
    raise ValueError(f"cells can't be read as {data_type}")


def cast_validated(cell: Column, data_type: str) -> Column:
    """Cast a cell to its column's inferred type, skipping the checks in :func:`try_parse_as`."""
    return text_value(cell).try_cast(data_type)


@built_once
def read_column(name: str, data_type: str = "string") -> Column:
    """Apply :func:`try_parse_as` to a column, preserving its name."""
    return try_parse_as(F.col(name), data_type).alias(name)


def cast_from_stored_type(
    cell: Column, stored_type: Column, target_type: str
) -> Column:
    """Cast a cell from a column inferred as ``stored_type`` to ``target_type``.

    Like :func:`try_parse_as`, but preserves whole numbers in a double column, such as ``7.0``.
    """
    value = try_parse_as(cell, target_type)
    if target_type != "bigint":
        return value
    return F.coalesce(
        value, F.when(stored_type == "double", whole(try_parse_as(cell, "double")))
    )


def whole(number: Column) -> Column:
    """Cast a double to bigint, returning null if the cast would be lossy."""
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def has_leading_zero(cell: Column) -> Column:
    """Check whether a cell is an integer of two or more digits that starts with 0."""
    return cell.rlike(r"\A\s*[+-]?0\d+\s*\z")


def is_inexact_as_double(cell: Column) -> Column:
    """Check whether a cell is an integer that cannot be represented exactly as a double.

    No Spark type can hold every such integer, so the digit string and the nearest double are
    compared by their remainders, which are exact for both. The least common multiple of the 25
    divisors exceeds the largest double, so equal remainders imply equal values.
    """
    nearest_double = F.abs(cell.try_cast("double"))
    digits = F.regexp_extract_all(cell, F.lit(r"\d"), 0).cast("array<bigint>")
    zero = F.lit(0).cast("bigint")

    def remainders_differ(divisor: Column) -> Column:
        exact_remainder = F.aggregate(
            digits, zero, lambda acc, digit: (acc * 10 + digit) % divisor
        )
        return exact_remainder != nearest_double % divisor

    divisors = F.sequence(F.lit(10**15), F.lit(10**15 + 24))
    return (
        (F.octet_length(cell) > 15)
        & is_integer(cell)
        & F.exists(divisors, remainders_differ)
    )
