"""Delimited text parsing: delimiter detection, record and cell splitting, and error detection.

Spark's CSV reader requires a single delimiter and column count per scan, and silently ignores
unclosed quotes and extra cells. These expressions take the delimiter as a column, so one job can
read any mix of layouts, and they classify every parse error.

A cell is quoted only if it starts with ``"``. Inside it, ``""`` is an escaped quote, and delimiters
and line endings are literal. Any other quote is also literal. Text after a closing quote and an
unclosed quote are *bad quotes*; parsing continues after them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.functions.encoding import REPLACEMENT_CHAR

# Auto-detected delimiters and their names, in priority order.
DELIMITERS = {
    ",": "comma",
    "\t": "tab",
    ";": "semicolon",
    "|": "pipe",
    " ": "space",
    ":": "colon",
}
# A record never contains an unquoted line feed, so this delimiter always yields a single cell.
NO_DELIMITER = "\n"

# Error codes in order of precedence: record-level, then file-level, then delivery-level.
RECORD_ERRORS = ("bad_byte", "bad_quote", "long_record")
PARSE_ERRORS = (*RECORD_ERRORS, "empty", "mismatch")

# In these patterns ~ is a placeholder for the delimiter. Every repeated group is possessive, which
# the JVM runs as a loop, so matching takes linear time and constant stack depth on any input.
_LINE_END = r"(?:\r?\n|\z)"
# Zero or more blank records, each a single whitespace-only cell, quoted or unquoted.
_BLANK_RECORDS = rf'(?:(?:"\s*"|[\s&&[^\n~]]*){_LINE_END})*+'
# From one quote to the next, or to the end of the text. The cell "a""b" has two such segments.
_QUOTED_SEGMENT = r'"[^"]*"?'
# A segment's unescaped content: its text, plus one quote if another segment follows immediately.
_QUOTED_SEGMENT_CONTENT = r'"([^"]*)"?(?=("?))'
# Plain text, the quoted segments at the start of a cell, a bare quote, or a CR without LF.
_RECORD_PART = rf'(?:[^"\r\n]+|(?<![^\n~])(?:{_QUOTED_SEGMENT})++|"|\r(?!\n))'
_NON_BLANK_RECORD = rf"{_BLANK_RECORDS}({_RECORD_PART}++){_LINE_END}"
_QUOTED_CELL = r'"(?:[^"]+|"")*+"'
# A cell without a bad quote. An unquoted cell does not consume the CR of a CRLF line ending.
_VALID_CELL = rf'(?>{_QUOTED_CELL}|(?!")[^\n~]*(?!(?=\n)(?<=\r)))'


def _escape_delimiter(sep: Column) -> Column:
    return F.concat(F.lit("\\"), sep)


def _build_pattern(
    template: str, sep: Column, n_columns: Column | None = None
) -> Column:
    """Replace ``~`` with the delimiter and ``#`` with the delimiter count, ``n_columns - 1``."""
    pattern = F.lit(template)
    if n_columns is not None:
        pattern = F.replace(pattern, F.lit("#"), (n_columns - 1).cast("string"))
    return F.replace(pattern, F.lit("~"), _escape_delimiter(sep))


def matches_regex(text: Column, pattern: Column) -> Column:
    """Match like ``regexp_like``, without recompiling a non-constant pattern for every row."""
    return F.regexp_instr(text, pattern) > 0


def validate_delimiter(sep: str) -> str:
    """Return a user-supplied delimiter, or raise ``ValueError`` if it is invalid."""
    if len(sep) != 1 or sep.isalnum() or sep in '"\r\n':
        raise ValueError(
            f"a delimiter is one punctuation or space character, not {sep!r}"
        )
    return sep


def _detection_sample(text: Column) -> Column:
    """Return the first line if it determines delimiter and header (usual), else the full text."""
    line = F.substring_index(text, "\n", 1)
    is_plain = line.rlike(r'\A\s*+[^"]++\z')
    return F.when(is_plain, F.left(text, F.length(line) + 1)).otherwise(text)


def first_line(text: Column) -> Column:
    """Return the first non-blank line with its line ending, or an empty string if there is none."""
    return F.regexp_extract(
        _detection_sample(text), r"\A(?:[^\S\n]*\n)*+([^\S\n]*\S[^\n]*\n?)", 1
    )


def detect_delimiter(text: Column) -> Column:
    """Return the highest-priority delimiter found outside quotes in the first line."""
    unquoted = F.regexp_replace(first_line(text), '"[^"]*"', "")
    candidates = F.regexp_extract_all(unquoted, F.lit(f"[{''.join(DELIMITERS)}]"), 0)
    ranked_candidates = F.array_intersect(F.lit(list(DELIMITERS)), candidates)
    return F.coalesce(F.get(ranked_candidates, 0), F.lit(NO_DELIMITER))


def delimiter_name(sep: Column) -> Column:
    """Return the name of a detected delimiter, or ``none``."""
    names = {**DELIMITERS, NO_DELIMITER: "none"}
    return F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))[sep]


def split_records(text: Column, sep: Column) -> Column:
    """Split text into non-blank records, header first, without trailing line endings."""
    return F.regexp_extract_all(text, _build_pattern(rf"\G{_NON_BLANK_RECORD}", sep), 1)


def split_valid_records(text: Column, sep: Column, n_columns: Column) -> Column:
    """Validate and split text in a single pass.

    Like :func:`split_records`, but emits ``''`` and stops at the first record with a bad quote or
    too many cells.
    """
    record_pattern = rf"({_VALID_CELL}(?:~{_VALID_CELL}){{0,#}}+){_LINE_END}"
    pattern = _build_pattern(
        rf"\G{_BLANK_RECORDS}(?!\z)(?:{record_pattern}|(?s:.+))", sep, n_columns
    )
    return F.regexp_extract_all(text, pattern, 1)


def extract_header_record(text: Column, sep: Column) -> Column:
    """Return the first non-blank record, or null."""
    return F.get(
        F.regexp_extract_all(
            _detection_sample(text), _build_pattern(rf"\A{_NON_BLANK_RECORD}", sep), 1
        ),
        0,
    )


def extract_header_cells(text: Column, sep: Column) -> Column:
    """Return the cells of the first non-blank record, or null."""
    return let(
        extract_header_record(text, sep), lambda record: split_cells(record, sep)
    )


def split_raw_records(text: Column, sep: Column) -> Column:
    """Split text into records losslessly, preserving blank records and line endings."""
    return F.regexp_extract_all(
        text, _build_pattern(rf"(?!\z){_RECORD_PART}*+{_LINE_END}", sep), 0
    )


def is_blank(record: Column, sep: Column) -> Column:
    """Check whether a record is a single whitespace-only cell, quoted or unquoted."""
    return matches_regex(record, _build_pattern(rf"\A{_BLANK_RECORDS}\z", sep))


def reopen_quoted_cell(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted cell can be parsed independently."""
    return F.concat(F.lit('"'), text)


def record_continuation(text: Column, sep: Column) -> Column:
    """Return the rest of the current record from text that starts inside a quoted cell."""
    first_record_pattern = _build_pattern(rf"\A{_RECORD_PART}*+{_LINE_END}", sep)
    return F.substr(
        F.regexp_extract_all(reopen_quoted_cell(text), first_record_pattern, 0)[0],
        F.lit(2),
    )


def ends_inside_quotes(text: Column, sep: Column) -> Column:
    """Check whether the text ends inside an unclosed quoted cell."""
    closed_quotes_pattern = rf'\A(?:[^"]+|(?<=[^\n~])"|{_QUOTED_CELL})*+\z'
    return ~matches_regex(text, _build_pattern(closed_quotes_pattern, sep))


def split_ignoring_quotes(record: Column, sep: Column) -> Column:
    """Split on every delimiter, treating all quotes as literal characters."""
    return F.split(record, _escape_delimiter(sep))


def split_cells(record: Column, sep: Column, is_sound: bool = False) -> Column:
    """Split a record into cells and unquote them.

    Set ``is_sound`` if the record is known to be valid. That path avoids higher-order functions,
    so Spark can use code generation and runs faster.
    """
    prefixed = F.concat(sep, record)
    raw_cells = F.regexp_extract_all(
        prefixed, _build_pattern(f"~((?:{_QUOTED_SEGMENT})*+[^~]*)", sep), 1
    )
    cells = F.when(~record.contains('"'), split_ignoring_quotes(record, sep))
    if not is_sound:
        return cells.otherwise(F.transform(raw_cells, unquote))

    contents = F.regexp_extract_all(
        prefixed, _build_pattern('~"?((?<=")[^"]*|[^~]*)', sep), 1
    )
    # Valid records never contain U+FFFD, so it is a safe separator for unquoting all cells at once.
    segment_pattern = rf"(?:\G|(?<={REPLACEMENT_CHAR})){_QUOTED_SEGMENT_CONTENT}"
    unquoted = F.regexp_replace(
        F.array_join(raw_cells, REPLACEMENT_CHAR), segment_pattern, "$1$2"
    )
    return cells.when(~record.contains('""'), contents).otherwise(
        F.split(unquoted, REPLACEMENT_CHAR)
    )


def split_cells_lenient(record: Column, sep: Column) -> Column:
    """Split a record into cells, treating quotes as literal unless they enclose a whole cell."""
    cell = _build_pattern(rf"~({_QUOTED_CELL}(?![^~])|[^~]*)", sep)
    return F.transform(
        F.regexp_extract_all(F.concat(sep, record), cell, 1),
        lambda text: F.when(
            text.rlike(rf"\A{_QUOTED_CELL}\z"), unquote(text)
        ).otherwise(text),
    )


def unquote(cell: Column) -> Column:
    """Strip a raw cell's enclosing quotes and unescape the doubled quotes inside them."""
    content = F.regexp_replace(cell, rf"\G{_QUOTED_SEGMENT_CONTENT}", "$1$2")
    return F.when(cell.startswith('"'), content).otherwise(cell)


def quote_if_needed(cell: Column, sep: str) -> Column:
    """Quote a cell for output only if it contains a delimiter, quote or line ending."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(rf'[\{sep}"\r\n]'), quoted).otherwise(cell)


def has_bad_quote(text: Column, sep: Column) -> Column:
    """Check whether any record in the text has a bad quote."""
    valid_pattern = rf"\A(?:{_VALID_CELL}(?:~{_VALID_CELL})*+{_LINE_END})*+\z"
    return ~matches_regex(text, _build_pattern(valid_pattern, sep))


def detect_first_error(text: Column, sep: Column, valid_records: Column) -> Column:
    """Return the highest-precedence parse error in the text, or null.

    ``valid_records`` is the result of :func:`split_valid_records` for the same text.
    """
    return (
        F.when(F.size(valid_records) == 0, "empty")
        .when(text.contains(REPLACEMENT_CHAR), "bad_byte")
        .when(F.element_at(valid_records, -1) != "", None)
        .when(has_bad_quote(text, sep), "bad_quote")
        .otherwise("long_record")
    )


def detect_record_error(record: Column, sep: Column, has_extra_cells: Column) -> Column:
    """Return the highest-precedence parse error in a record, or null."""
    return (
        F.when(record.contains(REPLACEMENT_CHAR), "bad_byte")
        .when(has_bad_quote(record, sep), "bad_quote")
        .when(has_extra_cells, "long_record")
    )


def build_record_pattern(cell_patterns: Column, sep: Column) -> Column:
    """Build a record regex from one pattern per raw cell; a null pattern matches any cell."""
    any_cell = _build_pattern(_VALID_CELL, sep)
    cell_groups = F.transform(
        cell_patterns, lambda p: F.format_string("(?:%s)", F.coalesce(p, any_cell))
    )
    return F.format_string(
        r"\A%s\z", F.call_function("array_join", cell_groups, _escape_delimiter(sep))
    )


def is_rectangular(text: Column, sep: Column, n_columns: Column) -> Column:
    """Check for a header and at least one row, all with ``n_columns`` correctly quoted cells."""
    record_pattern = rf"{_VALID_CELL}(?:~{_VALID_CELL}){{#}}+{_LINE_END}"
    return matches_regex(
        text,
        _build_pattern(
            rf"\A(?:{_BLANK_RECORDS}{record_pattern}){{2,}}+{_BLANK_RECORDS}\z",
            sep,
            n_columns,
        ),
    )


def infer_best_delimiter(text: Column) -> Column:
    """Return the ``sep`` with the highest consistent column count and that ``width``, or null."""

    def build_candidate(sep: Column, priority: Column) -> Column:
        n_columns = F.when(
            text.contains(sep), F.array_size(extract_header_cells(text, sep))
        )
        return F.struct(
            n_columns.alias("width"), (-priority).alias("rank"), sep.alias("sep")
        )

    def is_valid_candidate(candidate: Column) -> Column:
        return (candidate["width"] > 1) & is_rectangular(
            text, candidate["sep"], candidate["width"]
        )

    return F.array_max(
        F.filter(
            F.transform(F.lit(list(DELIMITERS)), build_candidate), is_valid_candidate
        )
    )
