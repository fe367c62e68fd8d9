"""Detect trailer records (end-of-file totals) and validate their row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.arrays import let
from quayside.functions.values import try_parse_as
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.files import file_records, decode_files, require_whole_files
from quayside.operators.frames import with_columns_once

# Labels that mark the start of a trailer record.
TRAILER_LABELS = ("Итого", "Всего", "Total")


def is_trailer_label(cell: Column, labels: Sequence[str] = TRAILER_LABELS) -> Column:
    """Check whether a cell matches a label, ignoring case and surrounding whitespace or colons."""
    return cell.rlike(rf"\A[\s:]*+{_labels_pattern(labels)}[\s:]*+\z")


def extract_trailer_counts(
    files: DataFrame, labels: Sequence[str] = TRAILER_LABELS
) -> DataFrame:
    """Return the declared and actual row counts for each file that ends in a trailer record.

    A trailer loads as a spurious staging row, and a count mismatch indicates missing or duplicate
    rows. The declared count is the trailer value that matches the actual count or, failing that,
    the first non-negative integer that isn't its column's sum. If neither exists, ``n_stated`` and
    ``agrees`` are null. The trailer's delimiter may differ from the one detected in the header.
    """
    sep, text = F.col("sep"), F.col("text")

    def has_trailer(candidate_sep: Column) -> Column:
        last_record = F.try_element_at(
            delimited.split_records(text, candidate_sep), F.lit(-1)
        )
        return is_trailer_label(
            let(last_record, lambda r: delimited.split_cells(r, candidate_sep))[0],
            labels,
        )

    # Exclude space and colon, which could simply follow the first word of a name.
    fallback_seps = [
        F.lit(delimiter) for delimiter in delimited.DELIMITERS if delimiter not in " :"
    ]
    candidates = decode_files(require_whole_files(files)).filter(
        text.rlike(_labels_pattern(labels))
    )
    with_trailer_sep = with_columns_once(
        candidates, sep=F.get(F.filter(F.array(sep, *fallback_seps), has_trailer), 0)
    )
    reparsed = with_columns_once(
        with_trailer_sep.filter(sep.isNotNull()), records=file_records()
    )

    rows = F.transform("records", lambda record: delimited.split_cells(record, sep))
    n_rows = F.size("rows").cast("bigint") - 2
    trailer_files = with_columns_once(reparsed.filter(F.size("records") > 1), rows=rows)
    return with_columns_once(
        trailer_files, n_stated=_declared_row_count(F.col("rows"), n_rows)
    ).select(
        "file_id",
        *DELIVERY_KEY,
        "n_stated",
        n_rows.alias("n_rows"),
        (F.col("n_stated") == n_rows).alias("agrees"),
    )


def _labels_pattern(labels: Sequence[str]) -> str:
    return "(?iu:" + "|".join(rf"\Q{label}\E" for label in labels) + ")"


def _declared_row_count(rows: Column, n_rows: Column) -> Column:
    def sum_column(position: Column) -> Column:
        def add(acc: Column, cells: Column) -> Column:
            number = try_parse_as(
                F.translate(F.get(cells, position), ",", "."), "double"
            )
            return acc + F.zeroifnull(number)

        return F.aggregate(F.slice(rows, 2, n_rows.cast("int")), F.lit(0.0), add)

    def parse_count(cell: Column, position: Column) -> Column:
        number = try_parse_as(cell, "bigint")
        is_column_sum = (number != 0) & (F.abs(sum_column(position) - number) <= 0.5)
        return F.when((number == n_rows) | ((number >= 0) & ~is_column_sum), number)

    def select_count(counts: Column) -> Column:
        return F.when(F.array_contains(counts, n_rows), n_rows).otherwise(
            F.get(counts, 0)
        )

    return let(
        F.array_compact(F.transform(F.element_at(rows, -1), parse_count)), select_count
    )
