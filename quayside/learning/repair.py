"""Propose repairs for malformed records based on the valid rows of the same table.

Some errors come from reading the whole file with the wrong encoding or delimiter, and are fixed by
reparsing it. For the rest, each plausible edit produces a candidate row with the header's column
count. The candidate whose cells are most likely in their columns, after edit penalties, is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.arrays import let
from quayside.functions.encoding import BAD_BYTE, decode_text, decode_latin1
from quayside.learning.cells import score_cells
from quayside.learning.edits import (
    cell_candidates,
    apply_surplus_cell_edit,
    surplus_cell_edits,
    generate_parse_candidates,
)
from quayside.operators.files import (
    check_files,
    explode_records,
    decode_files,
    record_fault,
)
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint

_PART_KEYS = ["file_id", "record_no", "part_no"]
# Each parse candidate of a part has a distinct cost, so cost completes the key.
_PARSE_CANDIDATE_KEYS = [*_PART_KEYS, "cost"]
_COLUMN_KEYS = ["table_name", "column"]


def propose_repairs(files: DataFrame) -> DataFrame:
    """Return the proposed ``cells`` for each malformed record, along with the ``edits`` applied.

    ``confidence`` is the proposal's likelihood normalized over all of the record's candidates. Rows
    merged into a record by an unclosed quote are split out and returned as additional parts.
    """
    records = checkpoint(generate_parse_candidates(_get_malformed_records(files)))
    candidate_cols = F.inline(
        cell_candidates(F.col("cells"), F.col("sep"), F.col("header"))
    )
    candidates = records.select(*_PARSE_CANDIDATE_KEYS, "table_name", candidate_cols)
    score_lookup = LookupTable(
        score_cells(candidates, _get_valid_cells(records, files)),
        [*_COLUMN_KEYS, "damaged"],
    )
    with_join_key = candidates.withColumn("damaged", F.coalesce("text", F.lit("")))
    scored = score_lookup.attach(with_join_key, F.struct(*_PART_KEYS))
    repaired_text = F.when(F.isnotnull("text"), F.col("mended")).alias("text")
    candidate = F.struct("place", "role", repaired_text, "bits", "share", "byte_edits")
    grouped = scored.groupBy(*_PARSE_CANDIDATE_KEYS).agg(
        F.sort_array(F.collect_list(candidate)).alias("options")
    )
    return (
        _add_best_candidates(records.join(grouped, _PARSE_CANDIDATE_KEYS))
        .groupBy(*_PART_KEYS)
        .agg(
            F.min("best").alias("best"),
            F.flatten(F.collect_list("rivals")).alias("rivals"),
        )
        .select(
            *_PART_KEYS, "best.proposal.*", _repair_confidence().alias("confidence")
        )
    )


def _add_best_candidates(records: DataFrame) -> DataFrame:
    """Add each parse's ``best`` candidate, and every candidate's hash and score as ``rivals``."""
    candidates = F.col("options")
    n_columns = F.size("header")

    def score_edit(edit: Column) -> Column:
        def score_row(row: Column) -> Column:
            cost = (F.col("cost") + edit["cost"]).cast("double")
            bits = F.round(F.aggregate(row["bits"], cost, lambda acc, x: acc + x), 3)
            row_hash = F.xxhash64(row["text"])
            return F.struct(
                bits.alias("bits"), edit.alias("way"), row_hash.alias("hash")
            )

        return let(apply_surplus_cell_edit(candidates, n_columns, edit), score_row)

    scored = with_columns_once(
        records, ways=F.transform(surplus_cell_edits(candidates, n_columns), score_edit)
    )
    scored = with_columns_once(scored, winner=F.array_min("ways"))
    scored = with_columns_once(
        scored, row=apply_surplus_cell_edit(candidates, n_columns, F.col("winner.way"))
    )
    structural_edits = F.array_compact(F.array("reading", "winner.way.edit"))
    edits = F.concat(
        "edits", structural_edits, F.array_distinct(F.flatten("row.byte_edits"))
    )
    cells = F.col("row.text").alias("cells")
    proposal = F.struct(
        "table_name", "fault", "record_text", edits.alias("edits"), cells
    )
    likelihood_share = F.aggregate("row.share", F.lit(1.0), lambda acc, x: acc * x)
    return scored.withColumns(
        {
            "best": F.struct(
                "winner.bits",
                proposal.alias("proposal"),
                likelihood_share.alias("share"),
            ),
            "rivals": F.transform(
                "ways", lambda edit: F.struct(edit["hash"], edit["bits"])
            ),
        }
    )


def _repair_confidence() -> Column:
    """Compute the best repair's confidence, counting duplicate rows once at their lowest cost."""

    def sum_relative_likelihoods(candidates: Column) -> Column:
        deduplicated = F.filter(
            candidates,
            lambda c, i: ~c["hash"].eqNullSafe(F.get(candidates, i - 1)["hash"]),
        )
        likelihoods = F.transform(
            deduplicated, lambda c: F.pow(2.0, F.col("best.bits") - c["bits"])
        )
        return F.aggregate(likelihoods, F.lit(0.0), lambda acc, x: acc + x)

    confidence = F.col("best.share") / let(
        F.sort_array("rivals"), sum_relative_likelihoods
    )
    return F.format_string("%.3e", confidence).cast("double")


def _get_malformed_records(files: DataFrame) -> DataFrame:
    """Return malformed records with their re-decoded text and inferred ``sep`` and ``header``."""
    checked = check_files(decode_files(files.withColumn("raw", F.col("file_bytes"))))
    malformed_files = with_columns_once(
        checked.filter(F.col("fault") != "empty"),
        recoded=_decode_with_fallback_charset(F.col("raw")),
    )
    text = F.coalesce("recoded", "text")
    sep = F.col("sep")
    inferred_sep = F.col("real_sep")
    file_edits = F.array(
        F.when(F.isnotnull("recoded"), "other_encoding"),
        F.when(inferred_sep != sep, "other_delimiter"),
    )
    reparsed = with_columns_once(
        with_columns_once(
            malformed_files,
            real_sep=F.coalesce(delimited.infer_best_delimiter(text)["sep"], sep),
        ),
        real_header=delimited.extract_header_cells(text, inferred_sep),
        edits=F.array_compact(file_edits),
        # These encodings are ASCII-compatible, so both decodings have the same record boundaries.
        real_records=delimited.split_records(text, sep),
    )
    records = explode_records(reparsed, real_text=F.get("real_records", "record_no"))
    return (
        with_columns_once(records, fault=record_fault())
        .filter(F.isnotnull("fault"))
        .select(
            "file_id",
            "record_no",
            F.posexplode(_parts(F.col("real_text"), inferred_sep)).alias(
                "part_no", "record_text"
            ),
            "table_name",
            "fault",
            "edits",
            inferred_sep.alias("sep"),
            F.col("real_header").alias("header"),
        )
    )


def _decode_with_fallback_charset(file_bytes: Column) -> Column:
    """Decode a file containing byte 0x98 as UTF-8 or IBM866 if either fits; else return null."""
    latin1_text = decode_latin1(file_bytes)
    # Count lowercase Cyrillic bigrams in ranges where the other code page has almost no letters.
    n_ibm866_bigrams = F.regexp_count(latin1_text, F.lit(r"[\xa1-\xaf]{2}"))
    n_cp1251_bigrams = F.regexp_count(latin1_text, F.lit(r"[\xf2-\xff]{2}"))
    return (
        F.when(~F.contains(file_bytes, F.lit(BAD_BYTE)), None)
        .when(
            F.is_valid_utf8(file_bytes.cast("string")), decode_text(file_bytes, "utf-8")
        )
        .when(n_ibm866_bigrams > n_cp1251_bigrams, decode_text(file_bytes, "ibm866"))
    )


def _parts(record: Column, sep: Column) -> Column:
    """Split a record into rows, treating an unclosed quote as ending at the end of its line."""
    # All quotes after the unclosed one come in pairs.
    first_row = F.regexp_extract(record, r'\A((?s:.*)(?<!")"(?:"")*+(?!")[^\n]*)', 1)
    remaining_rows = delimited.split_records(
        F.substr(record, F.length(first_row) + 2), sep
    )
    parts = F.array_prepend(remaining_rows, F.regexp_replace(first_row, r"\r\z", ""))
    return F.when(delimited.ends_inside_quotes(record, sep), parts).otherwise(
        F.array(record)
    )


def _get_valid_cells(malformed_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the cells (``column``, ``text``) of valid rows in tables with malformed records."""
    affected_tables = LookupTable(
        malformed_records.select("table_name").distinct(), ["table_name"]
    )
    records = explode_records(
        check_files(decode_files(affected_tables.attach(files, "file_id")))
    )
    valid_records = records.filter((F.col("record_no") > 0) & record_fault().isNull())
    cells = F.inline(F.arrays_zip("header", "cells")).alias("column", "text")
    return valid_records.select("table_name", cells)
