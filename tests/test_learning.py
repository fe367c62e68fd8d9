"""Evaluate the ML-based checks on held-out labels and synthetic corruption with known ground truth."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quayside.learning.charsets import CHARSETS, predict_charsets
from quayside.learning.edits import (
    cell_candidates,
    imputation_candidates,
    generate_parse_candidates,
)
from quayside.learning.kinds import (
    COLUMN_KINDS,
    extract_column_features,
    predict_column_kinds,
)
from quayside.learning.outliers import score_outliers
from quayside.learning.repair import propose_repairs
from quayside.plans import models as jobs
from quayside.sources.tables import SCHEMAS, read_table
from tests.support import (
    Dataset,
    assert_rows_equal,
    frame,
    make_landing_df,
    collect_rows,
)


def accuracy(labels, predicted):
    return sum(predicted[tuple(key)] == label for *key, label in labels) / len(labels)


def get_train_test_labels(data, table, classes, predicted):
    """Split the distinct, valid labels that have a prediction into training and held-out sets."""
    labels = {tuple(row.values()) for row in data.rows(table)}
    usable = [
        label for label in labels if label[-1] in classes and label[:-1] in predicted
    ]
    return [row for row in usable if row[0] % 5], [
        row for row in usable if not row[0] % 5
    ]


def test_learn_file_charset(spark, data):
    result = collect_rows(jobs.learn_file_charset(spark, data.folder))
    files = [file for file in data.landing.files if not file.data.isascii()]
    assert sorted(row[:2] for row in result) == sorted(
        (f.id, f.id % 5 == 0) for f in files
    )
    predicted = {row[:1]: row[-1] for row in result}
    assert set(predicted.values()) <= set(CHARSETS)
    training, held_out = get_train_test_labels(
        data, "charset_labels", CHARSETS, predicted
    )
    if len(training) >= 100:
        assert accuracy(held_out, predicted) >= 0.95
        assert (
            accuracy([row for row in held_out if row[-1] != CHARSETS[0]], predicted)
            >= 0.8
        )


def test_learn_column_kinds(spark, data):
    result = collect_rows(jobs.learn_column_kinds(spark, data.folder))
    assert sorted(row[:4] for row in result) == sorted(
        (file.id, position, name, file.id % 5 == 0)
        for file in data.landing.files
        if not file.fault
        for position, name in enumerate(file.names)
    )
    predicted = {row[:2]: row[-1] for row in result}
    assert set(predicted.values()) <= set(COLUMN_KINDS)
    training, held_out = get_train_test_labels(
        data, "column_labels", COLUMN_KINDS, predicted
    )
    if len(training) >= 200:
        assert accuracy(held_out, predicted) >= 0.88


def test_charset_classifier_tolerates_noisy_labels(spark):
    rng = random.Random(1)
    words = (
        "Вклад срочный остаток Дата закрытия счета договор Ставка клиент платеж".split()
    )
    truth = {file_id: rng.choice(CHARSETS) for file_id in range(1, 201)}
    texts = [
        " ".join(rng.choices(words, k=6)).encode(charset) for charset in truth.values()
    ]
    files = make_landing_df(
        spark, *(("t", 1, text) for text in [*texts, b"", b"ascii"])
    )
    noise = [
        (1, None),
        (2, "UTF-8"),
        (3, "ibm866"),
        (3, "koi8-r"),
        (202, "utf-8"),
        (999, "utf-8"),
    ]
    labels = frame(
        spark, [*truth.items(), *truth.items(), *noise], SCHEMAS["charset_labels"]
    )
    result = predict_charsets(files, labels)
    assert (result.n_held_out, result.accuracy) == (40, 1.0)
    assert_rows_equal(result.predictions.select("file_id", "predicted"), truth.items())


def test_column_classifier_uses_values_and_names(spark):
    rng = random.Random(1)
    generators = {
        "account": lambda: str(rng.randrange(10**19, 10**20)),
        "amount": lambda: f"{rng.uniform(0, 99999):.2f}",
        "date": lambda: f"2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        "flag": lambda: rng.choice(["да", "нет", "NA"]),
    }
    texts = []
    labels = [(1, 0, None), (1, 9, "date"), (2, 0, "Amount"), (2, 1, "rate")]
    for file_id in range(1, 61):
        kinds = rng.sample(list(generators), len(generators))
        # A third of the files have no data rows, and another third have blank column names.
        header = [""] * len(kinds) if file_id % 3 == 1 else kinds
        rows = [
            [generators[kind]() for kind in kinds]
            for _ in range(8 if file_id % 3 else 0)
        ]
        texts.append("\n".join(map(";".join, [header, *rows])))
        labels += [(file_id, position, kind) for position, kind in enumerate(kinds)]
    files = make_landing_df(spark, *(("t", 1, text) for text in texts))
    result = predict_column_kinds(files, frame(spark, labels, SCHEMAS["column_labels"]))
    assert (result.n_held_out, result.accuracy) == (48, 1.0)


def test_every_value_contributes_to_column_features(spark):
    text = "\n".join(["n", *map(str, range(1000, 1299)), "a.b"])
    features = dict(
        extract_column_features(make_landing_df(spark, ("t", 1, text))).first().traits
    )
    assert (features["shape:9"], features["shape:a.a"]) == pytest.approx((2.99, 0.01))


def test_held_out_labels_do_not_leak_into_training(spark):
    data = Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    files, labels = (
        read_table(spark, data.folder, n) for n in ("landing_files", "charset_labels")
    )
    corrupted_labels = labels.withColumn(
        "charset_name",
        F.when(F.col("file_id") % 5 == 0, "ibm866").otherwise(F.col("charset_name")),
    )
    baseline = predict_charsets(files, labels)
    corrupted = predict_charsets(files, corrupted_labels)
    assert_rows_equal(corrupted.predictions, collect_rows(baseline.predictions))
    assert corrupted.n_correct < baseline.n_correct / 2


def test_every_row_of_latest_deal_snapshot_is_ranked(spark, data):
    rows = data.rows("deal_rows")
    latest_date = max((row["extract_date"] for row in rows), default=None)
    result = jobs.score_unusual_deal_rows(spark, data.folder).collect()
    assert sorted(r.row_id for r in result) == sorted(
        row["row_id"] for row in rows if row["extract_date"] == latest_date
    )
    scores = sorted((row.score for row in result), reverse=True)
    assert all(row.rank == scores.index(row.score) + 1 for row in result)


def test_injected_outliers_rank_highest(spark):
    rng = random.Random(1)

    def make_normal_row(row_id):
        amount = rng.choice([f"{rng.uniform(100, 9000):.2f}"] * 9 + ["NA"])
        return [row_id, amount, f"2024-0{rng.randint(1, 9)}-11", rng.choice("ABC")]

    rows = [make_normal_row(row_id) for row_id in range(300)]
    outliers = [
        (1, "-250.00"),
        (1, "25000000"),
        (1, "12 руб."),
        (2, "1924-05-11"),
        (3, "Z"),
    ]
    for row, (position, cell) in zip(rows, outliers):
        row[position] = cell
    schema = "row_id bigint, amount string, opened string, product string"
    history = frame(spark, map(make_normal_row, range(1000, 4000)), schema)
    scores = score_outliers(history, frame(spark, rows, schema), ["product"])
    assert_rows_equal(
        scores.filter(F.col("rank") <= len(outliers)).select(
            "row_id", "unusual_columns"
        ),
        [
            (row_id, [history.columns[position]])
            for row_id, (position, _) in enumerate(outliers)
        ],
    )


def test_every_malformed_record_gets_a_repair_proposal(spark, data):
    result = jobs.repair_broken_records(spark, data.folder).collect()
    assert sorted(
        (r.file_id, r.record_no, r.fault) for r in result if r.part_no == 0
    ) == sorted(
        (file.id, record_no, file.fault_of(record))
        for file in data.landing.files
        for record_no, record in enumerate(file.records)
        if file.fault_of(record)
    )
    assert all(
        0 < row.confidence <= 1 and "\ufffd" not in str(row.cells) for row in result
    )


def test_corrupted_rows_are_repaired(spark):
    rng = random.Random(1)

    def make_row():
        note = rng.choice(["Вклад, срочный", "Карта", "Счёт, текущий", "Заём"])
        return [
            str(rng.randrange(10**6)),
            note,
            f"{rng.random():.3f}",
            rng.choice(["да", "нет"]),
        ]

    def to_csv_line(cells):
        return ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)

    # Synthetic corruptions that mimic the errors found in malformed exports.
    corruptions = [
        lambda cells: to_csv_line(cells) + ",",
        lambda cells: to_csv_line(cells).replace(",", ",,", 1),
        lambda cells: ",".join(cells) if "," in cells[1] else to_csv_line(cells) + ",,",
        lambda cells: to_csv_line(cells)[:-1] + "\ufffd",
        lambda cells: "\ufffd" + to_csv_line(cells),
        lambda cells: f'{to_csv_line(cells[:3])},"{cells[3][0]}"{cells[3][1:]}',
    ]
    originals = [make_row() for _ in range(120)]
    corrupted = [
        corruptions[i % len(corruptions)](cells) for i, cells in enumerate(originals)
    ]
    text = "\n".join(
        [
            "id,note,share,open",
            *corrupted,
            *(to_csv_line(make_row()) for _ in range(200)),
        ]
    )
    proposals = propose_repairs(make_landing_df(spark, ("t", 1, text))).collect()
    assert len(proposals) == len(originals)
    assert sum(p.cells == originals[p.record_no - 1] for p in proposals) >= 0.95 * len(
        originals
    )


def test_undecodable_bytes_are_repaired_independently(spark):
    valid_lines = [f"Карта (зп);2024-01-{i:02}" for i in range(50)]
    # Synthetic records with undecodable bytes.
    cases = {
        "К\ufffdр\ufffdа (зп);1999\ufffd12\ufffd31": ["Карта (зп)", "1999-12-31"],
        "Ка\ufffdр\ufffdа (зп);\ufffd1999-12\ufffd31": ["Карта (зп)", "1999-12-31"],
    }
    text = "\n".join(["kind;day", *cases, *valid_lines])
    proposals = propose_repairs(make_landing_df(spark, ("t", 1, text)))
    assert_rows_equal(
        proposals.select("record_no", "cells"), enumerate(cases.values(), 1)
    )


def test_repair_candidates_grow_additively_for_wide_records(spark):
    header = [f"c{i}" for i in range(70)]
    cells = ["12", "Вклад, срочный", "2024-01-01", "да", "1.5"] * 14
    valid = ",".join(f'"{cell}"' for cell in cells)
    corrupted = valid.replace('"Вклад, срочный"', "Вклад, сро\ufffdный", 1)
    files = make_landing_df(
        spark, ("t", 1, "\n".join([",".join(header), corrupted, *[valid] * 5]))
    )
    proposals = propose_repairs(files).select("edits", "cells")
    assert_rows_equal(proposals, [(["joined_cells", "restored_byte"], cells)])

    schema = "record_text string, sep string, header array<string>"
    candidates_col = cell_candidates(F.col("cells"), F.col("sep"), F.col("header"))
    candidates = generate_parse_candidates(
        frame(spark, [(corrupted, ",", header)], schema)
    ).select(F.inline(candidates_col))
    imputed = candidates.filter(F.col("text").contains("\ufffd")).select(
        F.explode(imputation_candidates(candidates.text))
    )
    assert (candidates.count(), imputed.count()) == (4 * 70, 4 * 10)


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ('a,b\n1,x\n2,"y\r\n3,z\n\n4,w\n', [["2", "y"], ["3", "z"], ["4", "w"]]),
        ('a;b, rub;c\n"1";"2";"3"\n', [["1", "2", "3"]]),
        ("a,b\n1,Иван\n".encode(), [["1", "Иван"]]),
        ("a,b\n1,Школа имени\n".encode("ibm866"), [["1", "Школа имени"]]),
    ],
    ids=["unclosed_quote", "misread_delimiter", "utf8", "ibm866"],
)
def test_file_level_errors_are_repaired(spark, content, rows):
    proposals = propose_repairs(make_landing_df(spark, ("t", 1, content)))
    assert_rows_equal(proposals.select("part_no", "cells"), enumerate(rows))
