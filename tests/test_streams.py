"""Tests for streaming jobs: final results, intermediate state, and batch replay after a crash."""

import hashlib
import shutil
from collections import Counter
from pathlib import Path

import pytest

from quayside.plans import streams as jobs
from quayside.sinks.daily import DailyLog
from quayside.sources.tables import DEAL_KEY, SCHEMAS
from quayside.streaming.inbox import read_inbox
from quayside.streaming.ingest import IngestStream, TypedFileStream
from quayside.streaming.keyed import (
    DealProductJoinStream,
    FileDeduplicationStream,
    UpsertStream,
)
from quayside.streaming.live import LatestDeliveryStream
from quayside.streaming.monitors import (
    ArrivalBurstsStream,
    ColumnTypesStream,
    HourlyArrivalsStream,
)
from tests.made_up import copy_as_multi_file_tables, awkward_tables, day, make_timestamp
from tests.plain_reader import ERROR_TYPES, group_by, read_as
from tests.support import assert_rows_equal, frame, collect_rows


def test_stream_deal_files(spark, data, tmp_path):
    result = jobs.stream_deal_files(spark, data.folder, str(tmp_path))
    files = [file for file in data.landing.files if file.table == "deal_info"]
    expected = []
    for file in (file for file in files if not file.fault):
        for row_number, row in enumerate(file.rows, 1):
            cells = dict(zip(file.names, row.cells))
            typed_values = (
                read_as(cells.get(name), data_type)
                for name, data_type in result.dtypes[3:]
            )
            expected.append((file.id, row_number, file.day, *typed_values))
    assert_rows_equal(result, expected)
    job = TypedFileStream(
        spark, f"{tmp_path}/deals", "deal_info", jobs.STREAMED_DEAL_SCHEMA
    )
    assert_rows_equal(
        job.refused_files(), [(f.id, f.day, f.fault) for f in files if f.fault]
    )


def test_stream_ingest_with_quarantine(spark, data, tmp_path):
    expected = []
    for d in data.landing.deliveries:
        error_counts = Counter(
            file.fault_of(row) for file in d.files for row in file.rows
        )
        expected.append(
            (
                *d.key,
                len(d.files),
                *(error_counts[error] for error in [None, *ERROR_TYPES[:3]]),
            )
        )
    assert_rows_equal(
        jobs.stream_ingest_with_quarantine(spark, data.folder, str(tmp_path)), expected
    )

    rows = [
        ((file.table, file.day, file.id, row_number), file.fault_of(row), row)
        for file in data.landing.files
        for row_number, row in enumerate(file.rows, 1)
    ]
    job = IngestStream(spark, f"{tmp_path}/ingest")
    assert_rows_equal(
        job.stored_rows(), [(*key, row.cells) for key, error, row in rows if not error]
    )
    assert_rows_equal(
        job.quarantine(), [(*key, error, row.text) for key, error, row in rows if error]
    )


def test_stream_latest_valid_delivery(spark, data):
    latest_by_table = {delivery.table: delivery for delivery in data.landing.sound}
    expected = [
        (*d.key, len(d.files), len(d.rows), len(d.names))
        for d in latest_by_table.values()
    ]
    assert_rows_equal(jobs.stream_latest_valid_delivery(spark, data.folder), expected)


def test_stream_hourly_arrivals(spark, data):
    def get_group_key(file):
        return (
            file.arrived_at.replace(minute=0, second=0, microsecond=0),
            file.fault or "sound",
        )

    expected = [
        (
            *key,
            len(files),
            sum(len(f.data) for f in files),
            sum(len(f.rows) for f in files),
        )
        for key, files in group_by(data.landing.files, get_group_key).items()
    ]
    assert_rows_equal(jobs.stream_hourly_arrivals(spark, data.folder), expected)


def test_stream_drop_resent_files(spark, data):
    def get_dedup_key(file):
        return (
            file.table,
            file.day,
            hashlib.sha256(file.data).hexdigest(),
            len(file.data),
        )

    keys_by_file_id = {file.id: get_dedup_key(file) for file in data.landing.files}
    deduplicated_rows = collect_rows(jobs.stream_drop_resent_files(spark, data.folder))
    assert sorted(row[:4] for row in deduplicated_rows) == sorted(
        set(keys_by_file_id.values())
    )
    assert all(keys_by_file_id[row[4]] == row[:4] for row in deduplicated_rows)


def delete_last_commit(job_folder):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    last_commit = max(
        Path(job_folder).glob("checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    return last_commit


@pytest.mark.parametrize(
    "name", [name for name in dir(jobs) if name.startswith("stream_")]
)
def test_job_resumes_from_checkpoint_and_processes_new_files(spark, tmp_path, name):
    def run_job(input_dir, output_name):
        # Which duplicate is retained depends on arrival order.
        nondeterministic_cols = ["file_id"] * (name == "stream_drop_resent_files")
        return getattr(jobs, name)(
            spark, str(input_dir), str(tmp_path / output_name)
        ).drop(*nondeterministic_cols)

    def copy_part_files(pattern):
        for part in parts_dir.glob(f"*.parquet/{pattern}.parquet"):
            (incremental_dir / part.parent.name).mkdir(parents=True, exist_ok=True)
            shutil.copy(part, incremental_dir / part.parent.name)

    full_dir = awkward_tables(tmp_path / "whole")
    incremental_dir = tmp_path / "growing"
    parts_dir = Path(copy_as_multi_file_tables(full_dir, tmp_path))
    copy_part_files("0")
    initial_rows = collect_rows(run_job(incremental_dir, "out"))
    assert_rows_equal(run_job(incremental_dir, "out"), initial_rows)

    delete_last_commit(next(tmp_path.glob("out/*")))
    copy_part_files("[12]")
    full_run_rows = collect_rows(run_job(full_dir, "unbroken"))
    assert Counter(full_run_rows) != Counter(initial_rows)
    assert_rows_equal(run_job(incremental_dir, "out"), full_run_rows)
    assert_rows_equal(run_job(full_dir, "unbroken"), full_run_rows)


def test_stream_deal_files_uses_multiple_batches_and_copies_only_deal_files(
    spark, tmp_path
):
    expected = []
    for file_ids in (range(6), range(6, 9)):
        deal_files = [
            (n, "deal_info", day(1), make_timestamp(1), b"deal_id\n%d" % n)
            for n in file_ids
        ]
        other_file = (-file_ids[-1], "other", day(1), make_timestamp(1), b"")
        landing_df = frame(
            spark, [*deal_files, other_file], SCHEMAS["landing_files"]
        ).coalesce(1)
        landing_df.write.parquet(f"{tmp_path}/landing_files.parquet", mode="append")
        expected += [(n, n) for n in file_ids]
        deals_df = jobs.stream_deal_files(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows_equal(deals_df.select("file_id", "deal_id"), expected)
    assert len(list(tmp_path.glob("out/deals/checkpoint/commits/[0-9]"))) > 2
    assert spark.read.parquet(f"{tmp_path}/out/deals/inbox/files").count() == len(
        expected
    )


def run_with_new_rows(job, rows, schema=SCHEMAS["landing_files"]):
    """Append rows to the job's inbox and restart the job to process them."""
    frame(job.spark, rows, schema).write.parquet(f"{job.path}/inbox", mode="append")
    job.catch_up(read_inbox(job.spark, f"{job.path}/inbox", schema))


def test_live_table_tracks_latest_delivery_and_falls_back_when_invalid(spark, tmp_path):
    job = LatestDeliveryStream(spark, str(tmp_path))
    arrivals = [
        (2, b"a\n1", [(1,)]),
        (1, b"old\nx", [(1,)]),
        (2, b"a\n2.5", [(1.0,), (2.5,)]),
        (2, b"b\n3", [("x",)]),
    ]
    for file_id, (day_number, content, expected) in enumerate(arrivals):
        run_with_new_rows(
            job, [(file_id, "t", day(day_number), make_timestamp(9), content)]
        )
        assert_rows_equal(job.read("t"), expected)
    with pytest.raises(KeyError):
        job.read("other")


def test_live_table_scans_only_files_containing_its_delivery(spark, tmp_path):
    job = LatestDeliveryStream(spark, str(tmp_path), pack_size=100)
    for batch_id, day_number in enumerate([1, 2, 2]):
        files = [
            (f"t{n}", day(day_number), make_timestamp(9), b"a\n%d" % batch_id)
            for n in range(200)
        ]
        run_with_new_rows(
            job, [(1000 * batch_id + index, *file) for index, file in enumerate(files)]
        )
    run_with_new_rows(job, [(-1, "bare", day(1), make_timestamp(9), b"a,b")])
    df = job.read("t7")
    assert_rows_equal(df, [(1,), (2,)])
    assert len(df.inputFiles()) == 2 < len(list(tmp_path.glob("rows/*/*.parquet"))) / 5
    assert_rows_equal(job.read("bare").select("a", "b"), [])


def test_daily_log_reads_by_day_and_compacts_batches(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path), fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        days = [day(1), day(2)] if batch_id == 0 else [day(2)]
        batch_df = frame(
            spark, [(d, batch_id) for d in days], "extract_date date, n int"
        )
        log.append(batch_df, days, batch_id)
        assert_rows_equal(
            log.read([day(2)], batch_id), [(day(2), n) for n in range(batch_id + 1)]
        )
    for day_number, expected_batch_ids in [(1, {0}), (2, {3, 4})]:
        files = log.read([day(day_number)], 4).inputFiles()
        assert {int(Path(file).parts[-3][:6]) for file in files} == expected_batch_ids
    assert log.read([day(3)], 4) is None and log.read([day(1)], -1) is None


def test_deal_batch_does_not_read_previously_stored_deals(spark, tmp_path):
    schema = (
        "row_id bigint, extract_date date, received_at timestamp, product_id bigint,"
        " is_deal boolean, amount double, product_type string"
    )
    job = DealProductJoinStream(spark, str(tmp_path))
    for row_id, is_deal in enumerate([True, False, True]):
        if row_id == 2:
            for deal_file in tmp_path.glob("deals/*/day=*/*.parquet"):
                deal_file.write_bytes(b"unreadable")
        job.pair(
            frame(
                spark,
                [(row_id, day(1), make_timestamp(1), 7, is_deal, 1.0, "x")],
                schema,
            ),
            row_id,
        )
    assert_rows_equal(
        job.pairs().select("deal_row_id", "product_row_id"), [(0, 1), (2, 1)]
    )


def test_inferred_column_types_update_after_each_batch(spark, tmp_path):
    job = ColumnTypesStream(spark, str(tmp_path))
    for cells, expected_types in [
        (("1", "NA"), ("bigint", "double")),
        (("", "true"), ("double", "boolean")),
        (("x", None), ("string", "boolean")),
    ]:
        run_with_new_rows(
            job, [(day(1), *cells)], "extract_date date, a string, b string"
        )
        assert_rows_equal(
            job.latest().select("column_name", "data_type"), zip("ab", expected_types)
        )


def test_late_file_merges_two_bursts(spark, tmp_path):
    job = ArrivalBurstsStream(spark, str(tmp_path))
    run_with_new_rows(
        job,
        [
            (1, "t", day(1), make_timestamp(1, 0), b"a"),
            (2, "t", day(1), make_timestamp(1, 60), b""),
        ],
    )
    assert job.bursts().count() == 2
    run_with_new_rows(job, [(3, "t", day(2), make_timestamp(1, 30), b"abc")])
    assert_rows_equal(
        job.bursts(), [("t", make_timestamp(1, 0), make_timestamp(1, 60), 3, 4, day(2))]
    )


FILES, DEALS = ["landing_files"], ["deal_rows"]


@pytest.mark.parametrize(
    ("job_type", "arguments", "inputs", "outputs"),
    [
        (
            TypedFileStream,
            ("deal_info", "note string"),
            FILES,
            ["rows", "refused_files"],
        ),
        (IngestStream, (), FILES, ["stored_rows", "quarantine", "files"]),
        (LatestDeliveryStream, (), FILES, ["shown_deliveries"]),
        (HourlyArrivalsStream, (), FILES, ["latest"]),
        (ArrivalBurstsStream, (), FILES, ["bursts"]),
        (FileDeduplicationStream, (), FILES, ["files"]),
        (UpsertStream, (DEAL_KEY,), DEALS, ["table", "rejects"]),
        (DealProductJoinStream, (), [*DEALS, "product_rows"], ["pairs"]),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, job_type, arguments, inputs, outputs
):
    input_dir = copy_as_multi_file_tables(awkward_tables(tmp_path / "data"), tmp_path)
    input_streams = [
        read_inbox(spark, f"{input_dir}/{n}.parquet", SCHEMAS[n], 1) for n in inputs
    ]
    job = job_type(spark, f"{tmp_path}/job", *arguments)
    job.catch_up(*input_streams)
    rows_before_replay = {name: collect_rows(getattr(job, name)()) for name in outputs}

    last_commit = delete_last_commit(job.path)
    job.catch_up(*input_streams)

    assert last_commit.exists()
    for name, rows in rows_before_replay.items():
        assert rows
        assert_rows_equal(getattr(job, name)(), rows)
