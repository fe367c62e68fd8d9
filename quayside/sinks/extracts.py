"""Export rows as delimited extracts in a legacy encoding."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.delimited import validate_delimiter, quote_if_needed
from quayside.functions.encoding import (
    WINDOWS_1251,
    enable_java_charsets,
    unencodable_pattern,
)
from quayside.operators.frames import with_columns_once, create_report_df


def write_extracts(
    rows: DataFrame,
    columns: Sequence[str],
    folder: str,
    sep: str = ";",
    encoding: str = WINDOWS_1251,
    rows_per_file: int = 200_000,
) -> int:
    """Write string ``columns`` to a new ``folder``, partitioned by ``extract_date``.

    Each file has a header and CRLF line endings, and nulls are written as empty cells. Unencodable
    characters are replaced with ``?``. Returns the number of characters replaced.

    Records are formatted manually because Spark's CSV writer would alter line endings inside cells.
    """
    enable_java_charsets(rows.sparkSession)
    validate_delimiter(sep)
    file_ranges, n_files = _allocate_files_per_day(rows, rows_per_file)
    if n_files == 0:
        return 0

    first_file = F.col("first_file")
    file_count = F.col("n_files")
    headers = file_ranges.select(
        "extract_date",
        F.explode(F.sequence(first_file, first_file + file_count - 1)).alias("file_no"),
        F.lit(False).alias("is_data"),
        _format_record(map(F.lit, columns), sep).alias("record"),
    )
    records = rows.join(F.broadcast(file_ranges), "extract_date").select(
        "extract_date",
        first_file + F.pmod(F.hash("row_id"), file_count),
        F.lit(True),
        _format_record(map(F.col, columns), sep),
    )
    lines = headers.union(records).repartitionById(n_files, "file_no")

    unencodable = F.lit(unencodable_pattern(encoding))
    observation = Observation()
    text = F.when(
        F.col("n_replaced") > 0, F.regexp_replace("record", unencodable, F.lit("?"))
    )
    (
        with_columns_once(lines, n_replaced=F.regexp_count("record", unencodable))
        .observe(observation, F.sum("n_replaced").alias("total"))
        .sortWithinPartitions("extract_date", "is_data")
        .select(
            "extract_date",
            F.encode(F.coalesce(text, "record"), encoding).cast("string"),
        )
        .write.partitionBy("extract_date")
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="none", lineSep="\r\n")
    )
    return observation.get["total"]


def _format_record(cells: Iterable[Column], sep: str) -> Column:
    return F.array_join(
        F.array(*(quote_if_needed(cell, sep) for cell in cells)), sep, ""
    )


def _allocate_files_per_day(
    rows: DataFrame, rows_per_file: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each day's file number range, and the total file count."""
    file_ranges, n_files = [], 0
    for day, n_rows in rows.groupBy("extract_date").count().collect():
        n_day_files = math.ceil(n_rows / rows_per_file)
        file_ranges.append((day, n_files, n_day_files))
        n_files += n_day_files
    schema = "extract_date date, first_file int, n_files int"
    return create_report_df(rows.sparkSession, file_ranges, schema), n_files
