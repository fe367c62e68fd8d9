"""Recover a loadable table from a delivery that a strict load would reject or corrupt."""

from __future__ import annotations

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.encoding import (
    REPLACEMENT_CHAR,
    enable_java_charsets,
    decode_text,
)
from quayside.functions.values import infer_column_type, value_type_flag
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.files import (
    explode_records,
    file_records,
    header_names,
    row_values,
    require_whole_files,
)
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable
from quayside.operators.trailers import is_trailer_label
from quayside.workspace import checkpoint


class SalvageResult(NamedTuple):
    """File and record validation results, each with a rejection ``reason`` (null if accepted).

    ``files`` has every file with its ``header``. ``records`` has the data rows of the accepted
    files, both as raw ``record_text`` and as ``cells`` of string values.
    """

    files: DataFrame
    records: DataFrame


def salvage_deliveries(files: DataFrame) -> SalvageResult:
    """Accept or reject each delivery's files and rows, decoding files as UTF-8 where valid.

    A file is skipped if it is a duplicate (``resent``), or if its header is missing
    (``no_header``), malformed (``faulty_header``) or not the most common (``other_header``). A row
    is rejected if it is malformed, repeats the header (``stray_header``) or is the file's trailer
    (``totals``).
    """
    cells = F.col("cells")
    digest = F.sha2("file_bytes", 256)
    file_results_df = checkpoint(
        _validate_files(
            _decode_with_header(require_whole_files(files).withColumn("digest", digest))
        )
    )
    accepted_lookup = LookupTable(
        file_results_df.filter(F.isnull("reason")).select("file_id"), ["file_id"]
    )
    parsed_df = with_columns_once(
        _decode_with_header(accepted_lookup.attach(files, None)), records=file_records()
    )
    rows_df = explode_records(parsed_df.withColumn("last_no", F.size("records") - 1))

    is_trailer = (F.col("record_no") == F.col("last_no")) & is_trailer_label(cells[0])
    reason = (
        F.when(_has_bad_byte(F.col("record_text")), "bad_byte")
        .when(delimited.has_bad_quote(F.col("record_text"), F.col("sep")), "bad_quote")
        .when(F.size(cells) > F.size("header"), "long_record")
        .when(cells == F.col("header"), "stray_header")
        .when(is_trailer, "totals")
    )
    validated_df = with_columns_once(
        rows_df.filter("record_no > 0"), reason=reason, width=F.size("header")
    )
    record_key = (*DELIVERY_KEY, "file_id", "record_no")
    record_results_df = validated_df.select(
        *record_key, "reason", "record_text", row_values().alias("cells")
    )
    return SalvageResult(file_results_df, record_results_df)


def describe_salvage(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_null_cells``, ``column_names`` and ``column_types`` per delivery.

    ``files`` and ``records`` are the accepted files and records of a :class:`SalvageResult`.
    """
    headers_df = files.groupBy(*DELIVERY_KEY).agg(F.min("header").alias("header"))
    columns_df = headers_df.select(
        *DELIVERY_KEY, F.posexplode(header_names()).alias("column_no", "name")
    )
    cells_df = records.select(
        *DELIVERY_KEY, F.posexplode("cells").alias("column_no", "value")
    )
    column_stats_df = cells_df.groupBy(*DELIVERY_KEY, "column_no").agg(
        F.bit_or(value_type_flag(F.col("value"))).alias("forms"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_null"),
    )
    data_type = infer_column_type(
        F.col("forms"), F.col("n_rows"), F.col("n_null")
    ).alias("type")
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("column_no", "name", data_type))
    )
    return (
        columns_df.join(column_stats_df, [*DELIVERY_KEY, "column_no"], "left")
        .fillna(0)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sum("n_null").alias("n_null_cells"),
            sorted_columns["name"].alias("column_names"),
            sorted_columns["type"].alias("column_types"),
        )
    )


def _decode_with_header(files: DataFrame) -> DataFrame:
    enable_java_charsets(files.sparkSession)
    file_bytes = F.col("file_bytes")
    text = F.col("text")
    sep = F.col("sep")
    bom_length = F.startswith(file_bytes, F.lit(codecs.BOM_UTF8)).cast("int") * len(
        codecs.BOM_UTF8
    )
    utf8_text = F.substr(file_bytes, bom_length + 1).cast("string")
    files = with_columns_once(files, is_utf8=F.is_valid_utf8(file_bytes.cast("string")))
    files = with_columns_once(
        files,
        text=F.when(F.col("is_utf8"), utf8_text).otherwise(decode_text(file_bytes)),
    )
    files = with_columns_once(
        files.drop("file_bytes"), sep=delimited.detect_delimiter(text)
    )
    files = with_columns_once(
        files, header_text=delimited.extract_header_record(text, sep)
    )
    return with_columns_once(
        files, header=delimited.split_cells(F.col("header_text"), sep)
    )


def _has_bad_byte(record: Column) -> Column:
    return ~F.col("is_utf8") & record.contains(REPLACEMENT_CHAR)


def _validate_files(decoded_df: DataFrame) -> DataFrame:
    header = F.col("header_text")
    file_id = F.col("file_id")
    is_malformed = _has_bad_byte(header) | delimited.has_bad_quote(header, F.col("sep"))
    header_error = (
        F.when(header.isNull(), "no_header")
        .when(is_malformed, "faulty_header")
        .alias("flaw")
    )
    headers_df = checkpoint(
        decoded_df.select(*DELIVERY_KEY, file_id, "digest", "header", header_error)
    )

    by_content = headers_df.groupBy(*DELIVERY_KEY, "digest", "header", "flaw")
    first_file_lookup = LookupTable(
        by_content.agg(F.min(file_id).alias("first_id")), [*DELIVERY_KEY, "digest"]
    )
    by_header = first_file_lookup.frame.filter(F.isnull("flaw")).groupBy(
        *DELIVERY_KEY, "header"
    )
    ranked_df = by_header.agg(F.struct(-F.count("*"), F.min("first_id")).alias("rank"))
    expected_headers_df = ranked_df.groupBy(*DELIVERY_KEY).agg(
        F.min_by("header", "rank").alias("usual")
    )

    joined_df = first_file_lookup.attach(headers_df, file_id, columns=["first_id"])
    joined_df = LookupTable(expected_headers_df, DELIVERY_KEY).attach(
        joined_df, file_id, "left", origins=headers_df
    )
    header_mismatch = F.when(F.col("header") != F.col("usual"), "other_header")
    reason = F.coalesce(
        F.when(file_id != F.col("first_id"), "resent"), "flaw", header_mismatch
    )
    return joined_df.select(*DELIVERY_KEY, file_id, "header", reason.alias("reason"))
