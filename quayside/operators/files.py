"""Parse files into records and cells using narrow transformations, without shuffling their content.

*Raw* files have ``file_id`` and ``file_bytes``. *Decoded* files have ``text`` and ``sep`` instead
of the bytes, and *validated* files also have ``header``, ``records`` and ``fault``. Other columns
are passed through.

A file too large for one task is split into chunks, one row each, holding the header and complete
records. ``CHUNK_COLUMNS`` keep row numbers and file counts the same as for an unchunked read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.arrays import let, padded
from quayside.functions.caching import built_once
from quayside.functions.encoding import WINDOWS_1251, enable_java_charsets, decode_text
from quayside.functions.headers import column_names
from quayside.functions.values import is_null_token, cast_validated, text_value
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable

# The total file size, and the number of chunks, invalid chunks and rows that precede a chunk.
CHUNK_COLUMNS = ("file_size", "pieces_before", "faulty_before", "rows_before")


def is_chunked(files: DataFrame) -> bool:
    """Return whether ``files`` has the chunk columns, meaning some files span several rows."""
    return set(CHUNK_COLUMNS) <= set(files.columns)


def get_first_chunks(files: DataFrame) -> DataFrame:
    """Return one row per file: the whole file, or its first chunk."""
    return (
        files.filter(F.zeroifnull("pieces_before") == 0) if is_chunked(files) else files
    )


def require_whole_files(files: DataFrame) -> DataFrame:
    """Return ``files``, or raise if any is chunked. Guards operations that need a whole file."""
    if is_chunked(files):
        raise ValueError(
            "this needs every file whole; read them with a greater whole_file_limit"
        )
    return files


def decode_files(files: DataFrame, encoding: str = WINDOWS_1251) -> DataFrame:
    """Decode each file and detect its delimiter, unless a ``sep`` column already provides one."""
    enable_java_charsets(files.sparkSession)
    decoded_df = with_columns_once(files, **_decoded_columns(encoding)).drop(
        "file_bytes"
    )
    return with_columns_once(
        decoded_df, sep=_resolve_delimiter(may_be_given="sep" in files.columns)
    )


@built_once
def _decoded_columns(encoding: str) -> dict[str, Column]:
    file_bytes = F.col("file_bytes")
    return {
        "text": decode_text(file_bytes, encoding),
        "n_bytes": F.length(file_bytes).cast("bigint"),
    }


@built_once
def _resolve_delimiter(may_be_given: bool) -> Column:
    detected_sep = delimited.detect_delimiter(F.col("text"))
    return F.coalesce("sep", detected_sep) if may_be_given else detected_sep


def with_header(decoded_df: DataFrame) -> DataFrame:
    """Add ``header``: the cells of the first non-blank record, or null if there is none."""
    return with_columns_once(decoded_df, header=_parse_header())


@built_once
def _parse_header() -> Column:
    return delimited.extract_header_cells(F.col("text"), F.col("sep"))


@built_once
def header_names() -> Column:
    """Return the column names derived from ``header``."""
    return column_names(F.col("header"))


def check_files(decoded_df: DataFrame) -> DataFrame:
    """Validate files, adding ``header``, ``fault`` (null if valid) and ``records`` (header first)."""
    return with_columns_once(
        with_columns_once(with_header(decoded_df), records=_split_valid_records()),
        **_validation_columns(),
    )


@built_once
def _split_valid_records() -> Column:
    width = F.coalesce(F.array_size("header"), F.lit(1))
    return delimited.split_valid_records(F.col("text"), F.col("sep"), width)


@built_once
def _validation_columns() -> dict[str, Column]:
    stopped_early = F.try_element_at("records", F.lit(-1)) == ""
    return {
        "fault": delimited.detect_first_error(
            F.col("text"), F.col("sep"), F.col("records")
        ),
        "records": F.when(stopped_early, file_records()).otherwise(F.col("records")),
    }


def get_valid_files(files: DataFrame) -> DataFrame:
    """Decode and validate files, returning those without a file-level error."""
    validated_df = check_files(decode_files(files))
    if is_chunked(files):
        invalid_chunks_df = validated_df.filter(
            F.isnotnull("pieces_before") & F.isnotnull("fault")
        )
        invalid_file_lookup = LookupTable(
            invalid_chunks_df.groupBy("file_id").agg(F.lit(True).alias("spoiled")),
            ["file_id"],
        )
        validated_df = invalid_file_lookup.attach(
            validated_df, "pieces_before", "left", origins=files
        )
        validated_df = validated_df.filter(F.isnull("spoiled")).drop("spoiled")
    return validated_df.filter(F.isnull("fault"))


@built_once
def file_records() -> Column:
    """Return a decoded file's header record and data rows as an array of strings."""
    return delimited.split_records(F.col("text"), F.col("sep"))


@built_once
def data_records() -> Column:
    """Return a validated file's records without the header."""
    return F.slice("records", 2, F.size("records"))


@built_once
def file_row_count() -> Column:
    """Return the number of data rows in a validated file, including invalid rows."""
    return F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint")


def explode_records(
    decoded_df: DataFrame, is_sound: bool = False, **extra_columns: Column
) -> DataFrame:
    """Explode files into one row per record, with ``record_no``, ``record_text`` and ``cells``.

    The header is record 0. A file without records yields one row, numbered 0, with null text and
    cells. ``extra_columns`` may use ``record_no`` to index into a large per-file array, which
    avoids copying the array to every row.
    """
    records = F.col("records") if "records" in decoded_df.columns else file_records()
    exploded_df = decoded_df.select(
        "*", F.posexplode_outer(records).alias("record_no", "record_text")
    )
    record_columns = _split_record(is_sound, is_chunked(decoded_df))
    return with_columns_once(
        exploded_df.withColumns(extra_columns).drop("text", "records"), **record_columns
    )


@built_once
def _split_record(is_sound: bool, in_pieces: bool) -> dict[str, Column]:
    record_no = F.zeroifnull("record_no").cast("bigint")
    if in_pieces:
        record_no += F.when(record_no > 0, F.zeroifnull("rows_before")).otherwise(0)
    return {
        "record_no": record_no,
        "cells": delimited.split_cells(F.col("record_text"), F.col("sep"), is_sound),
    }


def explode_data_rows(valid_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Explode valid, decoded files into data rows, numbered from 1 in each file."""
    return explode_records(valid_df, is_sound=True, **extra_columns).filter(
        F.col("record_no") > 0
    )


@built_once
def record_fault() -> Column:
    """Return the error for one record of a validated file. Valid files aren't rechecked."""
    has_extra_cells = F.size("cells") > F.size("header")
    error = delimited.detect_record_error(
        F.col("record_text"), F.col("sep"), has_extra_cells
    )
    return F.when(F.isnotnull("fault"), error)


@built_once
def row_values() -> Column:
    """Return a data row's ``width`` string values. Null tokens and missing cells become null."""
    return padded(F.transform("cells", text_value), F.col("width"))


def row_digest() -> Column:
    """Return the 16-byte MD5 digest of a data row's :func:`row_values`."""
    return F.unhex(F.md5(F.to_json(row_values())))


def explode_values(
    df: DataFrame, *id_columns: str, **column_arrays: Column
) -> DataFrame:
    """Return one row per non-null ``value``, with ``column_no`` and that element of each array."""
    cells_df = df.select("*", F.posexplode("cells").alias("column_no", "value"))
    elements = (
        array[F.col("column_no")].alias(name) for name, array in column_arrays.items()
    )
    non_null_df = cells_df.filter(~is_null_token(F.col("value")))
    return non_null_df.select(*id_columns, "column_no", "value", *elements)


def typed_columns(names: Sequence[str], types: Sequence[str]) -> list[Column]:
    """Cast a data row's ``cells`` to their inferred types and return them as named columns."""
    return [
        _cast_cell(position, types[position]).alias(name)
        for position, name in enumerate(names)
    ]


@built_once
def _cast_cell(position: int, data_type: str) -> Column:
    return cast_validated(F.get("cells", position), data_type)


def column_positions(names: Column, target_names: Sequence[str]) -> Column:
    """Return each target column's index in ``names``, or -1, for which ``F.get`` returns null."""
    targets = F.lit(list(target_names)).cast("array<string>")
    positions = let(
        names,
        lambda source_names: F.transform(
            targets, lambda n: F.array_position(source_names, n) - 1
        ),
    )
    return positions.cast("array<int>")


def map_columns(
    records: Column, header: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each column's non-null string values in ``records`` from a valid file."""

    def parse_record(record: Column) -> Column:
        return delimited.split_cells(record, F.col("sep"), is_sound=True)

    def get_non_null_values(rows: Column, position: Column) -> Column:
        cells = F.transform(rows, lambda row: F.get(row, position))
        return F.filter(cells, lambda cell: ~is_null_token(cell))

    return let(
        F.transform(records, parse_record),
        lambda rows: F.transform(
            header, lambda _, position: let(get_non_null_values(rows, position), func)
        ),
    )
