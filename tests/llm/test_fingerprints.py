"""Test fingerprints against a reference implementation and check their algebraic properties."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm import fingerprints
from quayside.llm.fingerprints import add_fingerprints, fingerprint, likeness
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_rows_equal, frame, get_executed_plan, collect_rows


def plain_fingerprint(text):
    lanes = [0] * 64
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(64)
    ]
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane, seed in enumerate(seeds):
            lane_hash = xxhash.xxh64_intdigest(digest, seed)
            lanes[lane] += count * (
                (lane_hash >> 16 << 16) + (1 if lane_hash & 2 else -1)
            )
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def combine_pairs(spark, pairs, combine_fn):
    pairs_df = frame(spark, pairs, "a string, b string").coalesce(1)
    combined_df = pairs_df.select(
        combine_fn(fingerprint(F.col("a")), fingerprint(F.col("b")))
    )
    return [value for (value,) in collect_rows(combined_df)]


def test_edge_case_rows_match_reference(odd_docs):
    expected = [(doc_id, plain_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(add_fingerprints(odd_docs)["doc_id", "fingerprint"], expected)


def test_fingerprints_corpus_without_python_udfs_or_shuffle(spark, corpus_dir, corpus):
    result_df = add_fingerprints(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    expected = [(doc["doc_id"], plain_fingerprint(doc["text"])) for doc in corpus]
    assert_rows_equal(result_df["doc_id", "fingerprint"], expected)


def test_fingerprint_ignores_paragraph_order_but_not_counts(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\nb", "a\nb\nb"),
        ("a\n" * 65_536, ""),
        ("ab", "a\nb"),
    ]
    assert combine_pairs(spark, pairs, lambda a, b: a == b) == [
        True,
        False,
        False,
        False,
    ]


def test_insert_and_delete_update_fingerprints_incrementally(spark):
    pairs = [("a\nb\nc", "b"), ("a\nb", "b\na"), ("a", None)]
    after_insert = ["a\nb\nc\nb", "a\na\nb\nb", "a"]
    after_delete = ["a\nc", "", "a"]
    assert combine_pairs(spark, pairs, fingerprints.insert) == list(
        map(plain_fingerprint, after_insert)
    )
    assert combine_pairs(spark, pairs, fingerprints.delete) == list(
        map(plain_fingerprint, after_delete)
    )


@pytest.mark.parametrize("n_shared", [4, 10, 18])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, n_shared):
    def make_text(trial, start):
        return "\n".join(
            f"paragraph {trial}.{index}" for index in range(start, start + 20)
        )

    scores = combine_pairs(
        spark,
        [(make_text(n, 0), make_text(n, 20 - n_shared)) for n in range(100)],
        likeness,
    )
    assert (
        np.mean(scores) == pytest.approx(n_shared / 20, abs=0.04)
        and np.std(scores) < 0.14
    )


def test_similarity_of_equivalent_and_empty_texts(spark):
    assert combine_pairs(
        spark, [("a\nb", "b\na"), (None, ""), ("", "a")], likeness
    ) == [1, 1, 0]


def test_combined_fingerprint_matches_concatenated_group_text(spark, no_docs):
    docs_df = add_fingerprints(
        create_documents_df(spark, [(1, "a\nb"), (1, "b"), (None, "c"), (None, None)])
    )
    expected = [(1, plain_fingerprint("b\nb\na")), (None, plain_fingerprint("c"))]
    assert_rows_equal(fingerprints.combine_fingerprints(docs_df, "doc_id"), expected)
    assert_rows_equal(
        fingerprints.combine_fingerprints(add_fingerprints(no_docs), "doc_id"), []
    )
