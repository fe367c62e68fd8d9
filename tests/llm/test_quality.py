"""Test quality metrics against a reference implementation and policies against known bitmasks."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from quayside.llm import quality
from quayside.llm.queries import judge_document_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, frame, collect_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measure(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_judge_document_quality(spark, corpus_dir, corpus):
    result_df = judge_document_quality(spark, corpus_dir).cache()
    reference_metrics = [(doc["doc_id"], *measure(doc["text"])) for doc in corpus]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in reference_metrics]
    assert_rows_equal(result_df.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()

    predictions = dict(
        collect_rows(result_df.filter("n_words >= 50").select("doc_id", "kept"))
    )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    label_matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_edge_case_rows_match_reference(spark, odd_docs):
    assert_rows_equal(
        quality.compute_quality_metrics(odd_docs)[BASE_COLUMNS],
        [(doc_id, *measure(t)) for doc_id, t in EDGE_CASE_ROWS],
    )
    rows = list(
        enumerate(["a a a a", "a a a", "a b", "c a b c", "x\nx\r\nx\n \n \nx", "a b"])
    )
    metrics_df = quality.compute_quality_metrics(
        create_documents_df(spark, rows).coalesce(1)
    )
    assert_rows_equal(
        metrics_df[BASE_COLUMNS], [(doc_id, *measure(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_distinct_failure_bit(spark):
    words = split_on_whitespace(generate_prose(1, 100))
    text_by_rule = {
        "few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
        "long_words": " ".join(word * 7 for word in words),
        "symbols": "## ".join(words),
        "few_letter_words": " ".join(
            f"{word} {n + 1000}" for n, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "".join(
            f"{word}{n}\nagain\n" for n, word in enumerate(words)
        ),
        "bullet_lines": "".join(f"•{word}{n}\n" for n, word in enumerate(words)),
        "ellipsis_lines": "".join(f"{word}{n}...\n" for n, word in enumerate(words)),
    }
    rows = [*enumerate(text_by_rule.values()), (-1, " ".join(words[:50]))]
    result_df = quality.apply_policy(
        quality.compute_quality_metrics(create_documents_df(spark, rows))
    )
    expected = [
        (n, 1 << n, [rule], rule in quality.STANDARD_POLICY.minor)
        for n, rule in enumerate(text_by_rule)
    ]
    expected.append((-1, 0, [], True))
    assert_rows_equal(result_df["doc_id", "failures", "failed_rules", "kept"], expected)


def test_policy_comparison_and_ablation_use_precomputed_bitmasks(spark):
    rule_names = ("few_words", "symbols", "short_words", "bullet_lines")
    few_words, symbols, short_words, bullet_lines = (
        quality.rule_mask([name]) for name in rule_names
    )
    rows = [
        (0, 100),
        (few_words, 10),
        (few_words, 20),
        (few_words | symbols, 30),
        (short_words, 70),
        (short_words | bullet_lines, 80),
    ]
    metrics_df = frame(spark, rows, "failures bigint, n_words bigint")
    assert_rows_equal(
        quality.ablate_rules(metrics_df).filter("n_failed > 0"),
        [
            ("few_words", 3, 2, 30, few_words),
            ("symbols", 1, 0, 0, few_words | symbols),
            ("short_words", 2, 1, 80, short_words),
            ("bullet_lines", 1, 1, 80, short_words | bullet_lines),
        ],
    )
    assert_rows_equal(
        quality.compare_policies(
            metrics_df, [quality.STANDARD_POLICY, quality.STRICT_POLICY]
        ),
        [(["standard-1", "strict-1"], 1, 100), (["standard-1"], 1, 70), ([], 4, 140)],
    )
    with pytest.raises(ValueError):
        quality.rule_mask(["no_such_rule"])


def test_handles_empty_input(no_docs):
    metrics_df = quality.compute_quality_metrics(no_docs)
    assert_rows_equal(quality.apply_policy(metrics_df), [])
    assert_rows_equal(quality.ablate_rules(metrics_df), [])
