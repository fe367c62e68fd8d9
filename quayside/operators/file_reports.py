"""Per-file reports on landing files: delimiter, header, records, encoding and parse errors."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.arrays import padded
from quayside.functions.encoding import (
    BAD_BYTE,
    enable_java_charsets,
    decode_text,
    decode_latin1,
)
from quayside.functions.values import is_null_token, resembles_null_token
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.files import (
    check_files,
    data_records,
    explode_data_rows,
    explode_records,
    file_records,
    get_first_chunks,
    header_names,
    is_chunked,
    decode_files,
    record_fault,
    get_valid_files,
    require_whole_files,
    with_header,
)
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint


def report_delimiters(files: DataFrame) -> DataFrame:
    """Return each file's delimiter and line ending names, both null for whitespace-only files."""
    line = F.col("line")
    line_end = F.when(line.endswith("\r\n"), "CRLF").when(line.endswith("\n"), "LF")
    decoded_df = decode_files(get_first_chunks(files))
    return with_columns_once(
        decoded_df, line=delimited.first_line(F.col("text"))
    ).select(
        "file_id",
        F.when(line != "", delimited.delimiter_name(F.col("sep"))).alias("sep_name"),
        line_end.when(line != "", "none").alias("line_end"),
    )


def extract_header_columns(files: DataFrame) -> DataFrame:
    """Return each raw header cell with the column name derived from it."""
    pairs = F.zip_with(
        "header",
        header_names(),
        lambda cell, name: F.struct(
            cell.alias("header_text"), name.alias("column_name")
        ),
    )
    cells = F.posexplode(pairs).alias("column_no", "names")
    headers_df = with_header(decode_files(get_first_chunks(files)))
    return headers_df.select("file_id", cells).select("file_id", "column_no", "names.*")


def parse_data_rows(files: DataFrame) -> DataFrame:
    """Parse the data rows of valid files into untyped cells, padded to the header's width."""
    valid_df = get_valid_files(files).withColumn("width", F.size("header"))
    cells = padded(F.col("cells"), F.col("width"))
    return explode_data_rows(valid_df).select(
        "file_id", "record_no", cells.alias("cells")
    )


def count_record_shapes(files: DataFrame) -> DataFrame:
    """Count each file's blank records and its short, long and all-null data rows."""
    sep, width = F.col("sep"), F.size("header")

    def get_row_shape(cells: Column) -> Column:
        return F.struct(
            F.size(cells).alias("width"), F.forall(cells, is_null_token).alias("null")
        )

    def count_rows_where(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("shapes", condition)).cast("bigint")

    parsed_df = with_columns_once(
        with_header(decode_files(files)), records=file_records()
    )
    rows = F.transform(
        data_records(), lambda record: delimited.split_cells(record, sep)
    )
    n_records = F.size(delimited.split_raw_records(F.col("text"), sep))
    counts_df = with_columns_once(
        parsed_df, shapes=F.transform(rows, get_row_shape)
    ).select(
        "file_id",
        F.coalesce(F.array_size("header"), F.lit(0)).alias("n_columns"),
        (n_records - F.size("records")).cast("bigint").alias("n_blank"),
        F.size("shapes").cast("bigint").alias("n_rows"),
        count_rows_where(lambda row: row["width"] < width).alias("n_short"),
        count_rows_where(lambda row: row["width"] > width).alias("n_long"),
        count_rows_where(lambda row: row["null"]).alias("n_all_null"),
    )
    if not is_chunked(files):
        return counts_df
    totals = (F.sum(name).alias(name) for name in counts_df.columns[2:])
    return counts_df.groupBy("file_id", "n_columns").agg(*totals)


def validate_records(files: DataFrame) -> DataFrame:
    """Return every data row and invalid header with its record-level ``fault``, null if valid."""
    records_df = explode_records(check_files(decode_files(files)))
    validated_df = with_columns_once(records_df, fault=record_fault())
    is_first_chunk = (
        F.zeroifnull("pieces_before") == 0 if is_chunked(files) else F.lit(True)
    )
    return validated_df.filter(
        (F.col("record_no") > 0) | (F.isnotnull("fault") & is_first_chunk)
    )


def count_null_token_spellings(files: DataFrame) -> DataFrame:
    """Count the null token spellings in each table's valid files, including near matches."""

    def extract_null_like_cells(record: Column) -> Column:
        cells = delimited.split_cells(record, F.col("sep"), is_sound=True)
        return F.filter(cells, resembles_null_token)

    null_like_cell = F.explode(
        F.flatten(F.transform(data_records(), extract_null_like_cells))
    )
    return (
        get_valid_files(files)
        .select("table_name", "file_id", null_like_cell.alias("cell_text"))
        .groupBy("table_name", "cell_text")
        .agg(
            is_null_token(F.col("cell_text")).alias("becomes_null"),
            F.count("*").alias("n_cells"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )


def detect_mismatched_files(files: DataFrame) -> DataFrame:
    """Find files whose delimiter or header differs from their delivery's most common layout."""
    layouts_df = checkpoint(
        with_header(decode_files(get_first_chunks(files)))
        .filter(F.isnotnull("header"))
        .select("file_id", *DELIVERY_KEY, F.struct("sep", "header").alias("layout"))
    )
    rank = F.struct(-F.col("n_files"), "usual_file_id")
    expected_layouts_df = (
        layouts_df.groupBy(*DELIVERY_KEY, "layout")
        .agg(F.count("*").alias("n_files"), F.min("file_id").alias("usual_file_id"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.min_by(F.struct("usual_file_id", "layout.*"), rank).alias("usual"),
            F.count("*").alias("n_layouts"),
        )
        .filter(F.col("n_layouts") > 1)
    )
    return (
        LookupTable(expected_layouts_df, DELIVERY_KEY)
        .attach(layouts_df, "file_id")
        .select(
            "file_id",
            *DELIVERY_KEY,
            "usual.usual_file_id",
            (F.col("layout.sep") != F.col("usual.sep")).alias("sep_differs"),
            (F.col("layout.header") != F.col("usual.header")).alias("header_differs"),
        )
        .filter(F.col("sep_differs") | F.col("header_differs"))
    )


def detect_misread_delimiters(files: DataFrame) -> DataFrame:
    """Find files where another delimiter gives a higher, or the only, consistent column count."""
    text, best_sep = F.col("text"), F.col("best.sep")
    return (
        with_columns_once(
            decode_files(require_whole_files(files)),
            best=delimited.infer_best_delimiter(text),
        )
        .filter(best_sep != F.col("sep"))
        .select(
            "file_id",
            delimited.delimiter_name(F.col("sep")).alias("detected_sep"),
            delimited.delimiter_name(best_sep).alias("best_sep"),
            F.col("best.width").alias("n_columns"),
            (F.size(delimited.split_records(text, best_sep)) - 1)
            .cast("bigint")
            .alias("n_rows"),
        )
    )


def utf8_files(files: DataFrame) -> DataFrame:
    """Find files that are valid UTF-8 and not plain ASCII."""
    file_bytes = F.col("file_bytes")
    text = file_bytes.cast("string")
    has_bom = F.startswith(file_bytes, F.lit(codecs.BOM_UTF8))
    n_non_ascii = F.length(F.regexp_replace(text, r"\p{ASCII}+", ""))
    is_utf8 = F.is_valid_utf8(text) & (F.length(text) < F.length(file_bytes))
    return (
        require_whole_files(files)
        .filter(is_utf8)
        .select(
            "file_id",
            "table_name",
            has_bom.alias("has_bom"),
            (n_non_ascii - has_bom.cast("bigint")).alias("n_garbled"),
            F.contains(file_bytes, F.lit(BAD_BYTE)).alias("has_bad_byte"),
        )
    )


def convert_files_to_utf8(files: DataFrame) -> DataFrame:
    """Decode Windows-1251 files to ``text`` with its UTF-8 size and hash, or report bad bytes."""
    enable_java_charsets(files.sparkSession)
    file_bytes = F.col("file_bytes")
    text = F.col("text")
    raw_text = decode_latin1(file_bytes)
    bad_char = F.lit(BAD_BYTE.decode("latin-1"))
    is_decodable = ~F.contains(file_bytes, F.lit(BAD_BYTE))
    decoded_df = with_columns_once(
        require_whole_files(files), text=F.when(is_decodable, decode_text(file_bytes))
    )
    n_bad_bytes = F.when(text.isNull(), F.regexp_count(raw_text, bad_char)).otherwise(0)
    return decoded_df.select(
        "file_id",
        F.length(file_bytes).cast("bigint").alias("n_bytes"),
        n_bad_bytes.cast("bigint").alias("n_bad_bytes"),
        F.when(text.isNull(), F.position(bad_char, raw_text) - 1)
        .cast("bigint")
        .alias("first_bad_offset"),
        F.octet_length(text).cast("bigint").alias("utf8_size"),
        F.sha2(text, 256).alias("utf8_sha256"),
        text,
    )
