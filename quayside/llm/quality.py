"""Document quality filtering: compute metrics once, then evaluate any policy against them.

The metrics table holds each document's metrics and a bitmask of its failed rules. A policy is a
few bitmasks, so evaluating another policy or running a rule ablation never rescans the text.
Most rules come from Rae et al., "Scaling Language Models" (2021), excluding the English-specific
ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    Batches,
    get_string_buffers,
    iter_chunks,
    document_id,
    map_batches,
    offsets_to_segment_ids,
    segment_sums,
    sanitize_text,
)
from quayside.llm.words import EncodedWords, split_words

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with capitals and no small letters",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end in an ellipsis",
}

# Failure condition for each rule. A rule's position determines its bit, so append new rules.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦", "▪"))
_ELLIPSES = (b"...", "…".encode())


def rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the given rules. Raises ValueError for an unknown rule name."""
    return sum(1 << list(RULES).index(name) for name in set(rule_names))


class QualityPolicy(NamedTuple):
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        is_fatal = failures.bitwiseAND(rule_mask(self.fatal)) != 0
        n_minor = F.bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return ~is_fatal & (n_minor <= self.tolerance)


BASIC_POLICY = QualityPolicy("basic-1", ("few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=(*BASIC_POLICY.fatal, "symbols", "few_letter_words", "shouting"),
    minor=(
        "short_words",
        "long_words",
        "repeated_lines",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.fatal, *STANDARD_POLICY.minor)
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` columns and a ``failures`` bitmask for each row.

    Null text is treated as empty and fails only ``few_words``. Long texts are not truncated, and
    a value exactly at a threshold passes. Duplicate rows and rows with a null id are preserved.
    Other columns are ignored, and empty input returns no rows.
    """

    def compute_metrics(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            texts = chunk["text"]
            yield {
                "doc_id": chunk["doc_id"],
                **_compute_word_metrics(texts),
                **_compute_line_metrics(texts),
            }

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *MEASUREMENTS))
    metrics_df = map_batches(
        docs.select(document_id(), sanitize_text()), compute_metrics, schema
    )
    bit_exprs = (
        f"if({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` to each document."""
    failed_rules = (
        F.when(_fails_rule(F.col("failures"), rule_mask([name])), name)
        for name in RULES
    )
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(F.col("failures")),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def ablate_rules(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the effect of removing each ``rule`` from a policy. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the additional documents and words that would be kept without it. ``implied`` is the
    bitmask of the rules failed by every document that fails this one.
    """
    rules = (
        F.struct(F.lit(name), F.lit(rule_mask([name])).cast("bigint")) for name in RULES
    )
    by_rule_df = _aggregate_by_failure_mask(metrics_df).select(
        "*", F.inline(F.array(*rules)).alias("rule", "bit")
    )
    failures, bit = F.col("failures"), F.col("bit")
    is_regained = policy.keeps(failures.bitwiseAND(F.bitwise_not(bit))) & ~policy.keeps(
        failures
    )
    return by_rule_df.groupBy("rule").agg(
        _sum_where(_fails_rule(failures, bit), "n_docs").alias("n_failed"),
        _sum_where(is_regained, "n_docs").alias("n_regained"),
        _sum_where(is_regained, "n_words").alias("words_regained"),
        F.bit_and(F.when(_fails_rule(failures, bit), failures)).alias("implied"),
    )


def compare_policies(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Sum ``n_docs`` and ``n_words`` by ``kept_by``, the policy versions that keep a document."""
    versions = (
        F.when(policy.keeps(F.col("failures")), policy.version) for policy in policies
    )
    grouped = _aggregate_by_failure_mask(metrics_df).groupBy(
        F.array_compact(F.array(*versions)).alias("kept_by")
    )
    return grouped.agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _aggregate_by_failure_mask(metrics_df: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return metrics_df.groupBy("failures").agg(*agg_exprs)


def _fails_rule(failures: Column, bit: Column | int) -> Column:
    return failures.bitwiseAND(bit) != 0


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocab_bytes, offsets = get_string_buffers(words.vocabulary)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    return {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(segment_sums(is_symbol[vocab_bytes], offsets)),
        "n_repeat_words": segment_sums(_in_repeated_trigram(words), words.offsets),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
    }


def _in_repeated_trigram(words: EncodedWords) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in the same text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # Dictionary-encode at each step so the n-gram codes fit in 64 bits without collisions.
    ngram_codes = text_ids[starts] * vocab_size + words.codes[starts]
    for step in (1, 2):
        encoded = pc.dictionary_encode(
            ngram_codes * vocab_size + words.codes[starts + step]
        )
        ngram_codes = encoded.indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_line_metrics(texts: pa.Array) -> dict[str, tuple[int, ...]]:
    def count_lines(text: bytes) -> tuple[int, ...]:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(lines),
            len(lines) - len(set(lines)),
            sum(line.lstrip().startswith(_BULLETS) for line in lines),
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        )

    columns = zip(*map(count_lines, texts.cast(pa.large_binary()).to_pylist()))
    return dict(
        zip(("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"), columns)
    )
