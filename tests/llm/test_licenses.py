"""Tests for license matching by TF-IDF cosine similarity and inheritance in a source tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from quayside.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from quayside.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, with_conflicting_columns
from tests.support import assert_rows_equal, frame, collect_rows

FILES_SCHEMA = "doc_id bigint, path string, text string"
MIT = "Released under the MIT License."
GPL = "Licensed under the GNU General Public License v3"


def run_license_scan(spark, files, **options):
    return scan_licenses(
        frame(
            spark, [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
        ),
        **options,
    )


def test_detects_every_template_in_rewrapped_comment_header(spark):
    files = []
    for name, variants in TEMPLATES.items():
        for index, variant in enumerate(
            [*variants, f"SPDX-License-Identifier: {name}"]
        ):
            wrapped = textwrap.wrap(" ".join(variant.split()), 57)
            lines = ["Copyright 2019 Example Ltd", "", *wrapped]
            header = "".join(
                f"{('#', '//', ' *')[index % 3]} {line}\n" for line in lines
            )
            files.append((name, f"{header}\nmain()\n"))
    assert_rows_equal(
        run_license_scan(spark, files)["path", "license"],
        [(name, name) for name, _ in files],
    )


def test_cosine_similarity_matches_reference(spark):
    templates = {
        "A": ["use this licence freely, use it"],
        "B": ["this licence forbids use"],
    }
    texts = [
        "Use this licence",
        "licence forbids use, says Ann",
        "licence licence freely",
    ]

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_normalized_tfidf(text):
        weights = {}
        for term, count in count_terms(text).items():
            n_licenses = (
                sum(term in count_terms(template) for (template,) in templates.values())
                or 2
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(2 / n_licenses))
        return Counter(
            {t: weight / math.hypot(*weights.values()) for t, weight in weights.items()}
        )

    result_df = run_license_scan(
        spark, [("f", text) for text in texts], templates=templates, min_cosine=0
    )
    for text, row in zip(texts, sorted(result_df.collect())):
        cosine, name = max(
            (
                sum(
                    weight * compute_normalized_tfidf(template)[term]
                    for term, weight in compute_normalized_tfidf(text).items()
                ),
                name,
            )
            for name, (template,) in templates.items()
        )
        assert (row.license, row.cosine) == (name, pytest.approx(cosine, abs=1e-6))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_inherits_from_nearest_license_file(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcast")
    bsd_text = (
        "Copyright (c) 2020 Example Ltd\nAll rights reserved.\n"
        + TEMPLATES["BSD-3-Clause"][0]
    )
    cases = [
        ("app/LICENSE", TEMPLATES["MIT"][0], "MIT", "app/LICENSE", "own"),
        ("app/a/b/c.py", "main()", "MIT", "app/LICENSE", "inherited"),
        (
            "app/a/own.py",
            f"{generate_prose(1, 5000)}\n{GPL}",
            "GPL-3.0",
            "app/a/own.py",
            "own",
        ),
        (
            "app/a/note",
            f"{generate_prose(2, 9)}. {GPL}. More words follow",
            "GPL-3.0",
            "app/a/note",
            "own",
        ),
        ("app/a/license.py", GPL, "GPL-3.0", "app/a/license.py", "own"),
        (
            "app/a/LICENSE.md",
            "Ask us for a license.",
            "MIT",
            "app/LICENSE",
            "inherited",
        ),
        ("app/lib/COPYING.txt", bsd_text, "BSD-3-Clause", "app/lib/COPYING.txt", "own"),
        ("app/lib/x/y.c", None, "BSD-3-Clause", "app/lib/COPYING.txt", "inherited"),
        ("app/library/z.c", "", "MIT", "app/LICENSE", "inherited"),
        (
            "apple/z.c",
            "My driving license was issued under the old rules.",
            None,
            None,
            "none",
        ),
        ("tie/LICENSE-2", MIT, "MIT", "tie/LICENSE-2", "own"),
        ("tie/LICENSE-1", MIT, "MIT", "tie/LICENSE-1", "own"),
        (
            "tie/LICENSE-0",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "tie/LICENSE-0",
            "own",
        ),
        ("tie/f", "text", "MIT", "tie/LICENSE-1", "inherited"),
        (None, MIT, "MIT", None, "own"),
    ]
    result_df = run_license_scan(spark, [row[:2] for row in cases])[
        "path", "license", "declared_in", "origin"
    ]
    assert_rows_equal(result_df, [(path, *expected) for path, _, *expected in cases])


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, f"deep//er/{doc_id}" if doc_id else None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(20, "LICENSE", MIT)] * 2
    result_df = scan_licenses(
        with_conflicting_columns(frame(spark, rows, FILES_SCHEMA))
    )
    assert_rows_equal(
        result_df["doc_id", "license"],
        [(doc_id, path and "MIT") for doc_id, path, _ in rows],
    )


def test_handles_empty_input(spark):
    assert collect_rows(run_license_scan(spark, [])) == []
