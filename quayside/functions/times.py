"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(period: datetime.timedelta) -> int:
    """Return the length of a period in microseconds."""
    return period // datetime.timedelta(microseconds=1)


def period_start(timestamp: Column, period: datetime.timedelta) -> Column:
    """Floor a timestamp to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(period)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = period_start(timestamp, datetime.timedelta(days=1))
    return F.date_from_unix_date((F.unix_seconds(midnight) / 86_400).cast("int"))
