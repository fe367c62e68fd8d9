"""Test generic operators against brute-force results, with skewed keys, long chains and tiny pages."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.headers import column_names
from quayside.operators import similarity
from quayside.operators.changes import diff_snapshots
from quayside.operators.components import connected_components
from quayside.operators.deliveries import get_typed_valid_deliveries
from quayside.operators.file_reports import parse_data_rows
from quayside.operators.keys import detect_duplicate_keys
from quayside.operators.lookup import LookupTable
from quayside.operators.scan import Fold, exclusive_prefix_scan
from tests.made_up import COLUMN_NAMES, day, encode, render_delimited_text
from tests.plain_reader import Delivery, ParsedFile, normalize_column_names, text_value
from tests.support import assert_rows_equal, frame, make_landing_df, get_executed_plan

CELLS = st.text('ab Я,;|\t"\\\r\n', max_size=6)
TABLES = st.lists(st.lists(CELLS, min_size=3, max_size=3), max_size=8)
SNAPSHOT_SCHEMA = "row_id bigint, extract_date date, id string, b string, a string"


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(TABLES, st.sampled_from(",;|\t :")), min_size=10, max_size=20)
)
def test_parse_data_rows_round_trips_cell_values(spark, tables):
    texts = [
        render_delimited_text(random.Random(1), [list("xyz"), *rows], sep)
        for rows, sep in tables
    ]
    expected = [
        (file_id, row_number, row)
        for file_id, (rows, _) in enumerate(tables, 1)
        for row_number, row in enumerate(rows, 1)
    ]
    assert_rows_equal(
        parse_data_rows(make_landing_df(spark, *(("t", 1, text) for text in texts))),
        expected,
    )


def test_column_names_normalizes_colliding_names(spark):
    rng = random.Random(1)
    name_pool = COLUMN_NAMES[:6] + ["A.2", "a.1.1", "unnamed: 2", "Ё", "ё"]
    headers = [rng.choices(name_pool, k=rng.randint(1, 14)) for _ in range(500)]
    headers_df = frame(spark, [(header,) for header in headers], "header array<string>")
    result_df = headers_df.select("header", column_names(F.col("header")))
    assert_rows_equal(
        result_df, [(header, normalize_column_names(header)) for header in headers]
    )


def test_type_inference_accounts_for_single_outlier_late_in_file(spark):
    typical_values = ["7", "1.5", "true", "x", "NA", str(2**64)]
    outlier_values = [
        *typical_values,
        "",
        '""',
        "1e3",
        " 7",
        "7.",
        "-",
        "tRue",
        "#N/A N/A",
        str(2**63),
    ]
    texts = []
    for typical, outlier, sep in product(
        typical_values, [*outlier_values, None], "; |"
    ):
        rows = [f"1{sep}{typical}{sep}NA"] * 200
        rows[150] = "1" if outlier is None else f"1{sep}{outlier}"
        texts.append("\n".join([sep.join("abc"), *rows]))
    landing_df = make_landing_df(
        spark, *((str(i), 1, text) for i, text in enumerate(texts))
    )
    assert_rows_equal(
        get_typed_valid_deliveries(landing_df).select("table_name", "column_types"),
        [
            (str(i), Delivery([ParsedFile(0, None, None, None, encode(text))]).types)
            for i, text in enumerate(texts)
        ],
    )


def test_exclusive_prefix_scan_preserves_order_across_levels(spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-300, 300), 200))
    letters = "".join(rng.choices("abcdef", k=200))
    rows = [(key, *item) for key in "xy" for item in zip(positions, letters)]
    input_df = frame(spark, rows, "key string, position bigint, value string")
    assert_rows_equal(
        exclusive_prefix_scan(
            input_df,
            "key",
            Fold(lambda a, b: F.concat(a, b), F.lit("")),
            600,
            group_bits=3,
        ),
        [
            (key, position, letters[:i])
            for key in "xy"
            for i, position in enumerate(positions)
        ],
    )


def test_small_lookup_table_is_broadcast(spark):
    joined_df = LookupTable(spark.range(3), ["id"]).attach(spark.range(10**9), "id")
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_spreads_skewed_key_across_partitions(
    spark, without_broadcast, how
):
    rows = [(n, "hot") for n in range(3000)] + [
        (-1, "cold"),
        (-2, "unknown"),
        (-3, None),
    ]
    lookup_values = {"hot": 1, "cold": 2, "unused": 3}
    lookup = LookupTable(
        frame(spark, lookup_values.items(), "key string, fact int"), ["key"]
    )
    joined_df = lookup.attach(frame(spark, rows, "id int, key string"), "id", how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df,
        [
            (k, n, lookup_values.get(k))
            for n, k in rows
            if k in lookup_values or how == "left"
        ],
    )

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert max(size for _, size in partition_sizes) < 1000


def test_connected_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:698]
    pair = nodes[698:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
            if node != min(component)
        ],
    )


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    edges_df = spark.range(40).select("id", F.col("id") + 1)
    plan = connected_components(edges_df)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 10**6


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, without_broadcast, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_TILE", 3)
    rng = random.Random(1)
    bases = [rng.sample(range(60), rng.randint(4, 25)) for _ in range(12)]
    sets = [{-1, *rng.choice(bases)[rng.randint(0, 3) :]} for _ in range(150)]
    sets += [base | {1000 + i} for i, base in enumerate(sets[:30])]
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    eligible_sets = [
        (set_id, elements) for set_id, elements in enumerate(sets) if len(elements) >= 4
    ]
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    ]
    assert_rows_equal(
        similarity.find_similar_sets(
            frame(spark, members * 2, "set int, element int"), threshold, 4
        ),
        [pair for pair in pairs if pair[2] >= threshold],
    )


def test_large_sets_are_compared_by_signatures_of_bounded_size(spark):
    spans = [
        (0, 60_000),
        (0, 66_000),
        (6000, 66_000),
        (30_000, 90_000),
        (0, 2000),
        (0, 2300),
    ]
    bounds_df = frame(
        spark, [(n, *s) for n, s in enumerate(spans)], "set int, low int, high int"
    )
    members_df = bounds_df.selectExpr(
        "set", "high - low AS size", "explode(sequence(low + 1, high))"
    )
    members_df = members_df.withColumnRenamed("col", "element")
    pairs = similarity.find_similar_sets(members_df.drop("size"), 0.8).collect()
    estimated_jaccard = {(a, b): value for a, b, value in pairs}
    exact_jaccard = {(0, 1): 60 / 66, (0, 2): 54 / 66, (1, 2): 60 / 66, (4, 5): 20 / 23}
    assert estimated_jaccard == pytest.approx(exact_jaccard, abs=0.05)
    max_signature_size = (
        similarity._build_signatures(members_df, 0.8)
        .agg(F.max(F.size("hashes")))
        .first()[0]
    )
    assert max_signature_size < 1.1 * similarity.SIGNATURE_SIZE


@pytest.mark.parametrize("n_rows", [144, 146, 5000])
def test_type_inference_is_independent_of_row_count(spark, n_rows):
    rows = ["1;1.5;x;;7", "2;2.5;y;;8"] * (n_rows // 2 - 1) + [";;;;9", "3;4;z;;9"]
    landing_df = make_landing_df(spark, ("t", 1, "\n".join(["a;b;c;d;e", *rows])))
    expected_types = ["double", "double", "string", "double", "bigint"]
    result_df = get_typed_valid_deliveries(landing_df).select(
        "n_rows", "evidence", "column_types"
    )
    assert_rows_equal(result_df, [(n_rows, [33, 4, 16, 32, 1], expected_types)])


@pytest.mark.parametrize("copies", [1, 400], ids=["rare keys", "hot keys"])
def test_detect_duplicate_keys_handles_nulls_and_malformed_keys(spark, copies):
    # Synthetic data: malformed keys, missing values and dates, and the same row_id on every row.
    edge_case_rows = [
        *((day(1), "1", None, cell) for cell in (None, "", "NA")),
        *(
            (day(1), key, "x", cell)
            for key, cell in [("2", "y"), (" 02", None), ("+2", "y")]
        ),
        *(
            (day(2), "2", b, a)
            for b, a in [("x", None), (None, "x"), ("x", "x"), ("x ", "x")]
        ),
        *((None, "2", cell, "x") for cell in ("x", "X")),
        *(
            (day(1), key, "x", "y")
            for key in (None, None, "", "", "x", "x", "9" * 19, "9" * 19)
        ),
    ]
    unique_key_rows = [(day(n % 2), str(10 + n // 2), "x", None) for n in range(8000)]
    snapshots_df = frame(
        spark,
        [(0, *row) for row in edge_case_rows * copies + unique_key_rows],
        SNAPSHOT_SCHEMA,
    )
    assert_rows_equal(
        detect_duplicate_keys(snapshots_df, ["id"]),
        [
            (day(1), 1, 3 * copies, 1, []),
            (day(1), 2, 3 * copies, 2, ["a"]),
            (day(2), 2, 4 * copies, 4, ["a", "b"]),
            (None, 2, 2 * copies, 2, ["b"]),
        ],
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_detect_duplicate_keys_returns_empty_for_fewer_than_two_rows(spark, n_rows):
    snapshots_df = frame(spark, [(0, day(1), "1", "x", "y")] * n_rows, SNAPSHOT_SCHEMA)
    result_df = detect_duplicate_keys(snapshots_df, ["id"])
    assert_rows_equal(result_df, [])
    assert [dtype for _, dtype in result_df.dtypes] == [
        "date",
        *["bigint"] * 3,
        "array<string>",
    ]


@pytest.mark.parametrize("n_days", [0, 1, 2, 3, 13, 14, 25, 30])
def test_diff_snapshots_handles_varying_history_lengths(spark, n_days):
    # Synthetic data: missing values, rows that are deleted and reinserted, and a constant row_id.
    rng = random.Random(n_days)
    cells = [None, "", "NA", "1", " 1"]
    extract_dates = sorted(map(day, rng.sample(range(100), n_days)))
    rows_by_date = {
        d: [rng.choices(cells, k=3) for _ in range(rng.randint(1, 40))]
        for d in extract_dates
    }
    row_counts = {
        d: Counter(tuple(map(text_value, row)) for row in rows_by_date[d])
        for d in extract_dates
    }
    expected = [
        (
            curr_date,
            *values,
            row_counts[prev_date][values],
            row_counts[curr_date][values],
        )
        for prev_date, curr_date in pairwise(extract_dates)
        for values in row_counts[prev_date] | row_counts[curr_date]
        if row_counts[prev_date][values] != row_counts[curr_date][values]
    ]
    snapshots_df = frame(
        spark,
        [(0, d, *row) for d in extract_dates for row in rows_by_date[d]],
        SNAPSHOT_SCHEMA,
    )
    result_df = diff_snapshots(snapshots_df)
    assert_rows_equal(result_df, expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "date",
        *["string"] * 3,
        *["bigint"] * 2,
    ]
