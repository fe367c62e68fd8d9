"""Prune rows that cannot affect type inference.

Most rows in an extract resemble the first few, and one regex match per row is much cheaper than
splitting it and classifying each cell. Every row is still checked, so inferred types are unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import values
from quayside.functions.arrays import let
from quayside.functions.delimited import DELIMITERS, matches_regex, build_record_pattern
from quayside.operators.files import map_columns

_PATTERN_SAMPLE_ROWS = 48

# Per type flag, a regex for simple values that cannot change the type of a column with that flag.
_TYPE_PRESERVING_PATTERNS = {
    0: "(?!)",
    values.INTEGER: r"-?\d{1,18}",
    values.WIDE_INTEGER: r"\d+",
    values.OTHER_NUMBER: r"-?\d++\.?+\d*",
    values.BOOLEAN: "|".join(values.TRUE_TOKENS + values.FALSE_TOKENS),
}
_NULL_TOKEN_PATTERN = "|".join(
    rf"\Q{token}\E" for token in values.NULL_TOKENS if " " not in token
)


def prune_rows_for_inference(records: Column, header: Column) -> Column:
    """Return a subset of a valid file's ``records`` that yields the same inferred column types."""
    sep = F.col("sep")
    sample = F.slice(records, 1, _PATTERN_SAMPLE_ROWS)
    unmatched_records = let(
        build_record_pattern(
            map_columns(sample, header, _type_preserving_pattern), sep
        ),
        lambda pattern: F.filter(
            records, lambda record: ~matches_regex(record, pattern)
        ),
    )
    # None of the patterns above can match across a standard delimiter.
    should_prune = (F.size(records) > 3 * _PATTERN_SAMPLE_ROWS) & sep.isin(*DELIMITERS)
    return F.when(should_prune, F.array_union(sample, unmatched_records)).otherwise(
        records
    )


def _type_preserving_pattern(seen: Column) -> Column:
    """Build a regex for values that preserve the type inferred from ``seen``; null if all do."""
    patterns = F.map_from_arrays(
        F.lit(list(_TYPE_PRESERVING_PATTERNS)),
        F.lit(list(_TYPE_PRESERVING_PATTERNS.values())),
    )

    def build_pattern(type_flag: Column) -> Column:
        null_changes_type = (type_flag == values.INTEGER) & (
            F.size(seen) == _PATTERN_SAMPLE_ROWS
        )
        return F.concat(
            patterns[type_flag],
            F.when(null_changes_type, "").otherwise(f"|{_NULL_TOKEN_PATTERN}"),
        )

    return let(values.common_form(seen), build_pattern)
