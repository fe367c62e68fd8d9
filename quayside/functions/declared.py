"""Parsers for types that are never inferred and require a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

from quayside.functions.values import try_parse_as

MIN_YEAR = 1900


def is_decimal(cell: Column) -> Column:
    """Check whether a cell is digits with an optional sign and fraction (after ``.`` or ``,``)."""
    return cell.rlike(r"\A\s*[+-]?\d+(?:[.,]\d+)?\s*\z")


def parse_decimal(cell: Column, data_type: DecimalType) -> Column:
    """Parse a number with an optional decimal point or comma, rounding half away from zero.

    Returns null if the cell is malformed or overflows the type.
    """
    # Rounding needs only one digit beyond the scale, and Spark's cast rejects very long fractions.
    pattern = (
        rf"\A\s*([+-]?)0*(\d{{1,38}})(?:[.,](\d{{1,{data_type.scale + 1}}}+)\d*)?\s*\z"
    )
    normalized = F.regexp_replace(cell, pattern, "$1$2.$3")
    return F.when(cell.rlike(pattern), normalized.try_cast(data_type))


def parse_date(cell: Column) -> Column:
    """Strictly parse ``YYYY-MM-DD`` or ``DD.MM.YYYY``; return null if invalid or before 1900."""
    iso_date = F.regexp_replace(cell, r"\A(\d\d)\.(\d\d)\.(\d{4})\z", "$3-$2-$1")
    is_well_formed = iso_date.rlike(r"\A\d{4}-\d\d-\d\d\z") & (
        iso_date >= str(MIN_YEAR)
    )
    return F.when(is_well_formed, iso_date.try_cast("date"))


def parse_declared_type(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as its declared type, returning null if it is invalid."""
    if isinstance(data_type, DecimalType):
        return parse_decimal(cell, data_type)
    if isinstance(data_type, DateType):
        return parse_date(cell)
    return try_parse_as(cell, data_type.simpleString())
