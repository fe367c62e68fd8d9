"""Tests for foreign key inference across many synthetic tables whose values overlap by chance."""

import random
from itertools import permutations

import pytest

from quayside.operators.links import infer_foreign_keys
from tests.support import assert_rows_equal, make_landing_df


def make_single_column_tables(spark, columns):
    texts = ("\n".join(["k", *map(str, values)]) for values in columns)
    return make_landing_df(spark, *((f"t{i}", 1, text) for i, text in enumerate(texts)))


def compute_expected_links(columns, min_match_percent=80):
    value_sets = [
        (f"t{i}", set(values), len(values)) for i, values in enumerate(columns)
    ]
    return [
        (table, "k", key_table, "k", len(fk), len(fk & pk))
        for (table, fk, _), (key_table, pk, n_values) in permutations(value_sets, 2)
        if 10 * len(pk) >= 9 * n_values
        and 100 * len(fk & pk) >= min_match_percent * len(fk)
    ]


def count_shuffled_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    n_child_rows = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return n_child_rows + (metric.get().value() if metric.isDefined() else 0)


def test_pairs_with_incidental_overlap_are_not_shuffled(spark, monkeypatch):
    df_class, checkpointed = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed.append(df)
        return original_checkpoint(df)

    def measure_shuffled_rows(n_tables):
        rng = random.Random(0)
        columns = [rng.sample(range(200), 25) for _ in range(n_tables)]
        columns.append(columns[0])
        checkpointed.clear()
        result = infer_foreign_keys(
            make_single_column_tables(spark, columns)
        ).checkpoint()
        assert_rows_equal(result, compute_expected_links(columns))
        return sum(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            for df in checkpointed
        )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    assert 0 < measure_shuffled_rows(600) < 5 * measure_shuffled_rows(150)


@pytest.mark.parametrize("found_percent", [35, 80, 100])
def test_finds_all_foreign_keys_among_overlapping_columns(spark, found_percent):
    rng = random.Random(found_percent)
    columns = [rng.sample(range(60), rng.randint(1, 50)) for _ in range(60)]
    columns += [rng.choices(range(80), k=rng.randint(20, 90)) for _ in range(20)]
    columns += [range(rng.randrange(40), rng.randint(41, 400)) for _ in range(20)]
    columns += [rng.sample(range(5000), size) for size in (30, 300, 3000, 4000, 4001)]
    files = make_single_column_tables(spark, columns)
    result = infer_foreign_keys(files, min_distinct=1, found_percent=found_percent)
    assert_rows_equal(result, compute_expected_links(columns, found_percent))
