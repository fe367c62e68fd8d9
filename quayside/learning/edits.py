"""Candidate edits that turn a malformed record into a row with the expected column count.

However the surplus cells are removed, each column gets one of only four values: its original cell,
the cell shifted left into its position, or the consecutive cells starting at its position, joined
with or without delimiters. Each value is scored once, and a row's score is the sum over its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.encoding import REPLACEMENT_CHAR
from quayside.functions.shapes import shape

# Cost of each edit, in bits. Edits that discard or impute text cost the most.
EDIT_COSTS = {
    "closed_quote": 1,
    "quotes_as_text": 3,
    "dropped_empty_cells": 1,
    "joined_cells": 3,
    "dropped_surplus": 8,
    "dropped_byte": 1,
    "restored_byte": 4,
}

_OWN, _MOVED, _JOINED, _TIDIED = range(4)
# One representative of each character class that ``shape`` distinguishes.
_FILL_CHARS = "0аА .,-/:"


def generate_parse_candidates(records: DataFrame) -> DataFrame:
    """Return one row per candidate parse of a record, with ``reading``, ``cost`` and ``cells``."""
    record, sep = F.col("record_text"), F.col("sep")

    def build_candidate(edit_name: str | None, cells: Column) -> Column:
        cost = F.lit(EDIT_COSTS.get(edit_name, 0)).alias("cost")
        return F.struct(
            F.lit(edit_name).cast("string").alias("reading"), cost, cells.alias("cells")
        )

    strict_cells = delimited.split_cells(record, sep)
    quote_repairs = F.array(
        build_candidate("closed_quote", strict_cells),
        build_candidate("quotes_as_text", delimited.split_cells_lenient(record, sep)),
    )
    candidates = F.when(delimited.has_bad_quote(record, sep), quote_repairs)
    return records.select(
        "*",
        F.inline(candidates.otherwise(F.array(build_candidate(None, strict_cells)))),
    )


def cell_candidates(cells: Column, sep: Column, header: Column) -> Column:
    """Return each column's candidates as (``place``, ``role``, ``column``, ``text``) structs."""
    n_surplus = F.size(cells) - F.size(header)

    def build_column_candidates(name: Column, position: Column) -> Column:
        cell_slice = F.slice(cells, position + 1, n_surplus + 1)
        compacted = F.when(
            F.size(F.array_remove(cell_slice, "")) <= 1, F.array_join(cell_slice, "")
        )
        joined = F.call_function("array_join", cell_slice, sep)
        original = F.get(cells, position)
        texts = F.when(
            n_surplus > 0,
            F.array(original, cells[position + n_surplus], joined, compacted),
        )
        return F.transform(
            texts.otherwise(F.array(original)),
            lambda text, role: F.struct(
                position.alias("place"),
                role.alias("role"),
                name.alias("column"),
                text.alias("text"),
            ),
        )

    return F.flatten(F.transform(header, build_column_candidates))


def surplus_cell_edits(candidates: Column, n_columns: Column) -> Column:
    """Return the edits that remove surplus cells by merging, or by dropping empty or trailing ones.

    Each has an ``edit`` name, a ``cost``, and the ``place`` and ``role`` of the candidate that
    absorbs the surplus. A record without surplus cells gets a single no-op edit.
    """

    def build_edit(edit_name: str | None, position: Column, role: int = _OWN) -> Column:
        return F.struct(
            F.lit(edit_name).cast("string").alias("edit"),
            F.lit(EDIT_COSTS.get(edit_name, 0)).alias("cost"),
            position.alias("place"),
            F.lit(role).alias("role"),
        )

    def build_edits_at(position: Column) -> Column:
        can_drop_empty = candidates[4 * position + _TIDIED]["text"].isNotNull()
        drop_empty_edit = F.when(
            can_drop_empty, build_edit("dropped_empty_cells", position, _TIDIED)
        )
        return F.array(build_edit("joined_cells", position, _JOINED), drop_empty_edit)

    column_edits = F.array_compact(
        F.flatten(F.transform(F.sequence(F.lit(0), n_columns - 1), build_edits_at))
    )
    all_edits = F.array_append(column_edits, build_edit("dropped_surplus", n_columns))
    return F.when(F.size(candidates) > n_columns, all_edits).otherwise(
        F.array(build_edit(None, n_columns))
    )


def apply_surplus_cell_edit(
    candidates: Column, n_columns: Column, edit: Column
) -> Column:
    """Select one candidate per column according to an edit from :func:`surplus_cell_edits`."""
    n_per_column = (F.size(candidates) / n_columns).cast("int")

    def select_candidate(position: Column) -> Column:
        role = F.when(position < edit["place"], _OWN).when(
            position > edit["place"], _MOVED
        )
        return candidates[n_per_column * position + role.otherwise(edit["role"])]

    return F.transform(F.sequence(F.lit(0), n_columns - 1), select_candidate)


def imputation_candidates(text: Column) -> Column:
    """Return candidate values for text with undecodable bytes, trying each character class.

    The bytes are all dropped, all replaced by the same character, or all dropped except for one
    that is replaced. The number of candidates is therefore linear in the number of bad bytes.
    """
    stripped = F.replace(text, F.lit(REPLACEMENT_CHAR), F.lit(""))
    n_bad_bytes = F.length(text) - F.length(stripped)

    def impute_with(fill_char: Column) -> Column:
        def impute_at(occurrence: Column) -> Column:
            prefix = F.call_function(
                "substring_index", text, F.lit(REPLACEMENT_CHAR), occurrence
            )
            return F.overlay(
                stripped, fill_char, F.length(prefix) - occurrence + 2, F.lit(0)
            )

        single_fills = F.transform(F.sequence(F.lit(1), n_bad_bytes), impute_at)
        return F.array_append(
            single_fills, F.replace(text, F.lit(REPLACEMENT_CHAR), fill_char)
        )

    imputed = F.array_distinct(
        F.flatten(F.transform(F.lit(list(_FILL_CHARS)), impute_with))
    )
    # Skip imputation for prose, since inserting characters wouldn't change its shape.
    return F.array_append(
        F.when(shape(stripped) != "prose", imputed).otherwise(F.array()), stripped
    )
