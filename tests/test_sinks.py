"""Tests for safe table replacement in the catalog, database and archive sinks."""

import math
import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import CatalogStage, LoadError
from quayside.operators.deliveries import get_typed_valid_deliveries
from quayside.sinks.archive import DatedArchive
from quayside.sinks.extracts import write_extracts
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.merged import MergeOnReadTable
from quayside.sinks.packed import PackedStore
from quayside.sinks.versions import VersionedFolder
from tests.made_up import day, make_timestamp
from tests.support import assert_rows_equal, frame, make_landing_df

ALL_TYPES_SCHEMA = 'id bigint, `Сумма, руб.` double, `is "open"` boolean, `a``b` string'
ROWS = [
    (-(2**63), -math.inf, True, "я" * 70_000),
    (None,) * 4,
    (1, 0.1, False, " "),
] * 2


def make_failing_df(spark):
    return spark.range(0, 400, 1, 4).select(
        F.when(F.col("id") == 399, F.raise_error("cut off"))
        .otherwise(F.col("id"))
        .alias("n")
    )


def test_reader_keeps_its_snapshot_during_replace(spark, tmp_path):
    stage = CatalogStage(spark, str(tmp_path), f"stage_{uuid.uuid4().hex}")
    stage.ensure_schema()
    stage.replace("t", spark.range(1))
    snapshot_df = stage.read("t")
    stage.replace("t", spark.range(5, 6))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(stage.read("t"), [(5,)])
    assert len(stage.versions("t").superseded()) == 1


def test_table_names_do_not_collide_or_allow_path_traversal(spark, tmp_path):
    stage = CatalogStage(spark, f"{tmp_path}/stage", f"stage_{uuid.uuid4().hex}")
    stage.ensure_schema()
    names = ["t", "T", "../t", "t.", "_t", "t'`*", "Я", "я"]
    for i, name in enumerate(names):
        stage.replace(name, spark.range(i, i + 1))
    assert [stage.read(name).first().id for name in names] == list(range(len(names)))
    assert [path.name for path in tmp_path.iterdir()] == ["stage"]


def test_replace_together_creates_all_tables(spark, tmp_path):
    stage = CatalogStage(spark, str(tmp_path), f"stage_{uuid.uuid4().hex}")
    stage.ensure_schema()
    columns_by_table = dict.fromkeys(["first", "second", "unused"], ["id"])
    stage.replace_together(
        spark.range(2), F.expr("if(id = 0, 'first', 'second')"), columns_by_table
    )
    assert all(map(stage.holds, columns_by_table))
    stage.replace("first", spark.range(0))
    stage.free("first")
    assert_rows_equal(stage.read("second"), [(1,)])


def test_stage_deletes_only_its_own_superseded_and_aborted_versions(spark, tmp_path):
    schema = f"stage_{uuid.uuid4().hex}"
    previous_stage, stage = (
        CatalogStage(spark, str(tmp_path), schema) for _ in range(2)
    )
    previous_stage.ensure_schema()
    previous_stage.replace("t", spark.range(1))
    stage.free("t")
    for table in ("t", "t", "other", "other"):
        stage.replace(table, spark.range(5, 6))
    with pytest.raises(KeyboardInterrupt):
        with stage.versions("t").new_version(spark.range(1).schema) as folder:
            spark.range(7).write.parquet(folder)
            raise KeyboardInterrupt
    for _ in range(2):
        stage.free("t")
        assert [
            int(path.name[:6]) for path in sorted(tmp_path.glob("t.versions/*"))
        ] == [0, 2]
    assert len(list(tmp_path.glob("other.versions/*"))) == 2
    assert_rows_equal(stage.read("t"), [(5,)])


def test_replace_backs_up_existing_managed_table(spark, tmp_path):
    stage = CatalogStage(spark, str(tmp_path), f"stage_{uuid.uuid4().hex}")
    stage.ensure_schema()
    spark.range(1).write.saveAsTable(f"{stage.schema}.t")
    stage.replace("t", spark.range(5, 6))
    assert_rows_equal(stage.read("t"), [(5,)])
    (backup_table,) = spark.catalog.listTables(stage.schema, "t_replaced_*")
    assert_rows_equal(spark.table(f"{stage.schema}.{backup_table.name}"), [(0,)])


def test_uncommitted_files_from_aborted_write_are_ignored(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    versions.write(spark.range(1), 0)
    with pytest.raises(KeyboardInterrupt), versions.new_version(
        spark.range(1).schema, 1
    ) as folder:
        spark.range(7, 9).write.parquet(folder)
        raise KeyboardInterrupt
    assert_rows_equal(versions.read_parts(), [(0,)])
    for _ in range(2):
        versions.write(spark.range(1, 2), 1)
    assert_rows_equal(versions.read_parts(), [(0,), (1,)])
    assert_rows_equal(versions.read_latest(), [(1,)])


def test_merge_on_read_table_across_compactions_and_replays(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, str(tmp_path), sum_by_key, compact_every=2)
    assert table.read() is None
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.add(frame(spark, [("k", 10**batch_id)], "key string, n bigint"), batch_id)
        assert_rows_equal(table.read(), [("k", int("1" * (batch_id + 1)))])


def test_keyed_table_merge_is_idempotent(spark, tmp_path):
    def make_snapshot(day_no, *rows):
        rows_with_metadata = [
            (row_id, day(day_no), make_timestamp(day_no), *row)
            for row_id, row in enumerate(rows)
        ]
        metadata_schema = "row_id bigint, extract_date date, received_at timestamp"
        return frame(
            spark, rows_with_metadata, f"{metadata_schema}, id string, v string"
        ), day(day_no)

    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(*make_snapshot(1, ("1", "NA"), ("2", "a"), ("3", "a"), ("x", "a")))
    for _ in range(2):
        table.merge(
            *make_snapshot(
                2, ("01", ""), ("2", "a"), ("2", "b"), ("4", "a"), (None, "a")
            )
        )
        assert_rows_equal(
            table.read(),
            [
                (1, None, day(1), day(1)),
                (2, "b", day(1), day(2)),
                (4, "a", day(2), day(2)),
            ],
        )
        assert_rows_equal(
            table.rejects().select("id", "bad_columns"), [("x", ["id"]), (None, ["id"])]
        )
    with pytest.raises(LoadError):
        table.merge(*make_snapshot(1))


def test_packed_store_replaces_only_tables_with_valid_deliveries(spark, tmp_path):
    store = PackedStore(spark, str(tmp_path), key=["table_name"])
    for files_df in (
        make_landing_df(spark, ("a", 1, "x\n1"), ("b", 1, "x\n1"), ("c/..", 1, "x")),
        make_landing_df(spark, ("a", 2, "y;z\ntrue"), ("b", 2, 'x\n"')),
    ):
        store.replace(files_df, get_typed_valid_deliveries(files_df))
    assert store.read("a").dtypes == [("y", "boolean"), ("z", "double")]
    assert_rows_equal(store.read("a"), [(True, None)])
    assert_rows_equal(store.read("b"), [(1,)])
    assert_rows_equal(store.read_rows("b"), [(2, 1, ["1"])])
    assert_rows_equal(store.read("c/.."), [])
    with pytest.raises(KeyError):
        store.read("a", day(1))
    assert [Path(folder).parent.name for folder in store.superseded()] == ["index"]


def test_packed_store_splits_large_delivery_and_compacts_small_ones(spark, tmp_path):
    large_delivery = [("large", 1, f"x\n{i:08}") for i in range(200)]
    files_df = make_landing_df(
        spark, *large_delivery, *((f"t{i}", 1, "x\n12345678") for i in range(200))
    )
    store = PackedStore(spark, str(tmp_path), pack_size=500)
    store.replace(files_df, get_typed_valid_deliveries(files_df))
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == 8
    assert len(store.read("t7").inputFiles()) == 1
    assert len(store.read("large").inputFiles()) == 8
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("rows/*/*.parquet")
    ]
    assert max(row_counts) < 1.5 * sum(row_counts) / len(row_counts)
    assert_rows_equal(store.read("large"), [(i,) for i in range(200)])


def test_dated_archive_overwrites_individual_dates(spark, tmp_path):
    def read_archive(*dates):
        return archive.read(*dates).drop("file_id", "record_no")

    archive = DatedArchive(spark, str(tmp_path))
    first_file = ("t", 1, "id,v\n007,x")
    skipped_df = archive.load(
        make_landing_df(spark, first_file, ("t", 2, "V,id\ny,2"), ("t", 3, ""))
    )
    assert_rows_equal(skipped_df.select("extract_date", "fault"), [(day(3), "empty")])
    assert read_archive().columns == ["extract_date", "id", "v", "V"]

    archive.load(make_landing_df(spark, ("t", 2, "V,id\nz,3")), [day(2)])
    assert_rows_equal(read_archive(), [(day(1), 7, "x", None), (day(2), 3, None, "z")])
    assert_rows_equal(read_archive(day(1)), [(day(1), 7, "x", None)])

    type_change_file = ("t", 2, "id\nnone")
    with pytest.raises(LoadError):
        archive.load(make_landing_df(spark, type_change_file), [day(2)])
    archive.load(make_landing_df(spark, first_file, type_change_file), [day(2)])
    assert_rows_equal(read_archive(), [(day(1), "007", "x"), (day(2), "none", None)])


def test_every_exported_file_starts_with_one_header(spark, tmp_path):
    rows = [(row_id, day(row_id % 2), f"{row_id:08}") for row_id in range(200)]
    df = frame(spark, rows, "row_id bigint, extract_date date, v string")
    write_extracts(df, ["v"], f"{tmp_path}/out", rows_per_file=25)
    files = [path.read_bytes().split(b"\r\n") for path in tmp_path.glob("out/*/part-*")]
    assert [lines[0] for lines in files] == [b"v"] * 8
    assert sorted(int(line) for lines in files for line in lines[1:-1]) == list(
        range(200)
    )
