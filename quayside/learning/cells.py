"""Score candidate values and impute their corrupt bytes using each column's valid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import matching_condition_names
from quayside.functions.delimited import matches_regex
from quayside.functions.encoding import REPLACEMENT_CHAR
from quayside.functions.shapes import shape
from quayside.functions.values import text_value
from quayside.learning.edits import EDIT_COSTS, imputation_candidates
from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint

_COLUMN_KEYS = ["table_name", "column"]

# Pseudocount for a shape that does not occur in any valid cell.
_UNSEEN_WEIGHT = 0.1
# A value seen in a valid cell is at least this many times more likely than others of its shape.
_KNOWN_VALUE_FACTOR = 16


def score_cells(proposed_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Score each distinct ``table_name``, ``column`` and ``text`` in ``proposed_df`` once.

    ``damaged`` holds the input text (empty for null), ``mended`` its most likely repair, and
    ``byte_edits`` the edits applied. ``bits`` is the repair's negative log likelihood in its
    column, and ``share`` is its fraction of the total likelihood of all candidate repairs. Counts
    serve as unnormalized likelihoods, since all candidates for a column share the same row count.
    """
    value_counts_df = checkpoint(
        valid_df.groupBy(*_COLUMN_KEYS, _normalize_value(F.col("text"))).count()
    )
    texts_df = proposed_df.select(
        *_COLUMN_KEYS, F.coalesce("text", F.lit("")).alias("damaged")
    ).distinct()
    damaged = F.col("damaged")
    repaired = F.col("mended")
    is_damaged = damaged.contains(REPLACEMENT_CHAR)
    imputed = F.explode(
        F.when(is_damaged, imputation_candidates(damaged)).otherwise(F.array(damaged))
    )
    known_matches_df = _match_known_values(texts_df.filter(is_damaged), value_counts_df)
    candidates_df = (
        texts_df.withColumn("mended", imputed)
        .union(known_matches_df)
        .distinct()
        .select("*", _normalize_value(repaired))
    )
    candidates_df = checkpoint(
        candidates_df.join(value_counts_df, [*_COLUMN_KEYS, "value"], "left").fillna(0)
    )

    value_shape = shape(F.col("value")).alias("shape")
    shape_counts_df = value_counts_df.groupBy(*_COLUMN_KEYS, value_shape).agg(
        F.sum("count").alias("n_alike")
    )
    shape_lookup = LookupTable(shape_counts_df, [*_COLUMN_KEYS, "shape"])
    candidates_df = shape_lookup.attach(
        candidates_df.select("*", value_shape), "value", "left"
    )

    n_dropped = F.length(damaged) - F.length(repaired)
    edit_flags = {
        "dropped_byte": n_dropped > 0,
        "restored_byte": n_dropped < F.regexp_count(damaged, F.lit(REPLACEMENT_CHAR)),
    }
    edit_cost = sum(
        EDIT_COSTS[name] * is_applied.cast("int")
        for name, is_applied in edit_flags.items()
    )
    frequency_boost = 1 + _KNOWN_VALUE_FACTOR * F.log2(1 + F.col("count"))
    bits = edit_cost - F.log2(
        _UNSEEN_WEIGHT + F.zeroifnull("n_alike") * frequency_boost
    )
    best_candidate = F.min(
        F.struct(
            bits.alias("bits"),
            repaired,
            matching_condition_names(edit_flags).alias("byte_edits"),
        )
    )
    likelihood_share = F.pow(2.0, -F.min(bits)) / F.sum(F.pow(2.0, -bits))
    scores_df = candidates_df.groupBy(*_COLUMN_KEYS, damaged).agg(
        best_candidate.alias("best"), likelihood_share.alias("share")
    )
    return scores_df.select(*_COLUMN_KEYS, damaged, "best.*", "share")


def _normalize_value(text: Column) -> Column:
    return F.coalesce(text_value(text), F.lit("")).alias("value")


def _match_known_values(damaged_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Match damaged text to valid values, treating each corrupt byte as zero or one character.

    The join keys include the prefix before the first corrupt byte and the suffix after the last.
    Each valid value is sliced only at the prefix and suffix lengths required by damaged text of a
    compatible length in the same column.
    """
    damaged, value = F.col("damaged"), F.col("value")
    prefix, suffix = (
        F.substring_index(damaged, REPLACEMENT_CHAR, direction) for direction in (1, -1)
    )
    min_length = F.length(damaged) - F.regexp_count(damaged, F.lit(REPLACEMENT_CHAR))
    lengths = F.explode(F.sequence(min_length, F.length(damaged))).alias("length")
    damaged_keys_df = damaged_df.select(
        "*", prefix.alias("head"), suffix.alias("tail"), lengths
    )

    affix_lengths = F.length("head").alias("n_head"), F.length("tail").alias("n_tail")
    affix_lookup = LookupTable(
        damaged_keys_df.select(*_COLUMN_KEYS, "length", *affix_lengths).distinct(),
        [*_COLUMN_KEYS, "length"],
    )
    affixes = {"head": F.left(value, "n_head"), "tail": F.right(value, "n_tail")}
    value_keys_df = affix_lookup.attach(
        values_df.withColumn("length", F.length(value)), "value"
    ).withColumns(affixes)

    escaped = F.regexp_replace(damaged, r"\p{Punct}", r"\\$0")
    pattern = F.format_string(
        r"(?s)\A%s\z", F.replace(escaped, F.lit(REPLACEMENT_CHAR), F.lit(".?"))
    )
    joined_df = damaged_keys_df.join(
        value_keys_df, [*_COLUMN_KEYS, "length", "head", "tail"]
    )
    return joined_df.filter(matches_regex(value, pattern)).select(
        *_COLUMN_KEYS, damaged, value
    )
