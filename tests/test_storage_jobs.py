"""Test jobs that store or copy extracts in bulk against the reference parser."""

import hashlib
import logging
from collections import Counter

from quayside.plans import storage as jobs
from quayside.sinks.packed import PackedStore
from tests.made_up import DEAL_COLUMNS
from tests.plain_reader import (
    SEP_NAMES,
    Delivery,
    ParsedFile,
    group_by,
    infer_type,
    read_as,
    text_value,
)
from tests.support import assert_rows_equal


def read_bulk_files(data):
    """Yield each bulk file, reassembled and parsed in order, with its line sequence numbers."""
    for bulk_id, rows in group_by(
        data.rows("bulk_lines"), lambda row: row["bulk_id"]
    ).items():
        lines_by_seq = dict(
            sorted((row["line_seq"], row["line_bytes"] + b"\n") for row in rows)
        )
        yield ParsedFile(
            bulk_id, None, None, None, b"".join(lines_by_seq.values())
        ), list(lines_by_seq)


def test_load_listed_tables(spark, data, tmp_path):
    expected, loaded_deliveries = [], []
    for table_config in data.rows("batch_tables"):
        name, delivery = table_config["table_name"], data.landing.current.get(
            table_config["table_name"]
        )
        if delivery and table_config["sep"] in SEP_NAMES:
            delivery = Delivery(
                [file.with_sep(table_config["sep"]) for file in delivery.files]
            )
        if delivery is None:
            expected.append((name, "missing", None, None, None, None, None))
        elif delivery.fault:
            expected.append(
                (name, "failed", delivery.day, delivery.fault, None, None, None)
            )
        else:
            table_metadata = len(delivery.rows), delivery.names, delivery.types
            expected.append((name, "loaded", delivery.day, None, *table_metadata))
            loaded_deliveries.append(delivery)
    assert_rows_equal(
        jobs.load_listed_tables(spark, data.folder, str(tmp_path)), expected
    )

    store = PackedStore(spark, f"{tmp_path}/listed_tables")
    for delivery in loaded_deliveries[:8]:
        table_df = store.read(delivery.table)
        assert table_df.dtypes == list(zip(delivery.names, delivery.types))
        assert_rows_equal(table_df, delivery.typed_rows)


def test_compact_landing_files(spark, data, tmp_path):
    expected = [
        (
            *d.key,
            len(d.files),
            sum(len(file.data) for file in d.files),
            len(d.names),
            len(d.rows),
        )
        + (sum(map(len, d.values)), sum(len("".join(values)) for values in d.values))
        for d in data.landing.sound
    ]
    for _ in range(2):
        assert_rows_equal(
            jobs.compact_landing_files(spark, data.folder, str(tmp_path)), expected
        )

    store = PackedStore(spark, f"{tmp_path}/landing_archive")
    assert store.index().count() == len(expected)
    for delivery in data.landing.sound[:5]:
        assert_rows_equal(store.read(*delivery.key), delivery.rows)


def test_backfill_deal_archive(spark, data):
    deliveries = data.landing.by_table.get("deal_info", [])
    rows = [
        (*origin, d.day, dict(zip(d.names, row)))
        for d in deliveries
        if not d.fault
        for origin, row in zip(d.origins, d.rows)
    ]
    result_df = jobs.backfill_deal_archive(spark, data.folder)
    inferred_types = {
        name: dtype
        for name, dtype in result_df.dtypes[3:]
        if infer_type([row[3].get(name) for row in rows]) in (dtype, "string")
    }
    expected = [
        (
            *row[:3],
            *(
                read_as(row[3].get(name), dtype)
                for name, dtype in inferred_types.items()
            ),
        )
        for row in rows
    ]
    assert len(inferred_types) >= 11
    assert_rows_equal(
        result_df.select(*result_df.columns[:3], *inferred_types), expected
    )
    skipped_df = spark.table("stage.deal_archive_skipped").select(
        "extract_date", "fault"
    )
    assert_rows_equal(skipped_df, [(d.day, d.fault) for d in deliveries if d.fault])


def test_load_bulk_deal_files(spark, data):
    files = list(read_bulk_files(data))
    expected = [
        (file.id, line_seqs[record.first_line], *row)
        for file, line_seqs in files
        if not file.fault
        for record, row in zip(file.rows, Delivery([file]).select(DEAL_COLUMNS))
    ]
    assert_rows_equal(jobs.load_bulk_deal_files(spark, data.folder), expected)
    rejected_files = [(file.id, file.fault) for file, _ in files if file.fault]
    assert_rows_equal(spark.table("stage.bulk_deals_refused"), rejected_files)


def test_index_bulk_split_points(spark, data):
    expected = []
    for file, line_seqs in read_bulk_files(data):
        for start in range(0, len(file.rows), 7):
            chunk = file.rows[start : start + 7]
            line_bounds = line_seqs[chunk[0].first_line], line_seqs[chunk[-1].last_line]
            n_multiline = sum(row.first_line != row.last_line for row in chunk)
            expected.append(
                (file.id, start // 7, *line_bounds, len(chunk), n_multiline)
            )
    assert_rows_equal(
        jobs.index_bulk_split_points(spark, data.folder, rows_per_chunk=7), expected
    )


def test_quarantine_bad_records(spark, data):
    records = [
        (f, i, record) for f in data.landing.files for i, record in enumerate(f.records)
    ]
    invalid_rows = [
        (f.id, i, f.table, f.fault_of(r), r.text)
        for f, i, r in records
        if f.fault_of(r)
    ]
    valid_rows = [
        (f.id, i, f.table, r.cells) for f, i, r in records if i and not f.fault_of(r)
    ]
    assert_rows_equal(jobs.quarantine_bad_records(spark, data.folder), invalid_rows)
    assert_rows_equal(spark.table("stage.raw_rows"), valid_rows)


def test_transcode_to_utf8(spark, data):
    def build_expected_row(file):
        if 0x98 in file.data:
            return (
                file.id,
                len(file.data),
                file.data.count(0x98),
                file.data.index(0x98),
                None,
                None,
            )
        utf8_bytes = file.text.encode()
        return (
            file.id,
            len(file.data),
            0,
            None,
            len(utf8_bytes),
            hashlib.sha256(utf8_bytes).hexdigest(),
        )

    assert_rows_equal(
        jobs.transcode_to_utf8(spark, data.folder),
        map(build_expected_row, data.landing.files),
    )
    expected_files = [
        (file.id, file.text) for file in data.landing.files if 0x98 not in file.data
    ]
    assert_rows_equal(
        spark.table("stage.utf8_files").select("file_id", "text"), expected_files
    )


def test_export_deal_extracts(spark, data, tmp_path, caplog):
    def format_csv_field(cell):
        value = text_value(cell) or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(';"\r\n')
            else value
        )

    expected, n_replaced = [], 0
    for row in data.rows("deal_rows"):
        record = ";".join(format_csv_field(row[name]) for name in DEAL_COLUMNS)
        transcoded = record.encode("cp1251", "replace").decode("cp1251")
        expected.append((row["extract_date"], transcoded))
        n_replaced += transcoded.count("?") - record.count("?")
    with caplog.at_level(logging.INFO, jobs.log.name):
        assert_rows_equal(
            jobs.export_deal_extracts(spark, data.folder, str(tmp_path)), expected
        )
    assert [r.args for r in caplog.records if r.name == jobs.log.name] == [
        (n_replaced,)
    ]

    exported_counts = Counter()
    for path in tmp_path.glob("deal_extracts/*/part-*"):
        file = ParsedFile(None, None, None, None, path.read_bytes())
        assert file.header == DEAL_COLUMNS
        assert file.text == "".join(record.text + "\r\n" for record in file.records)
        exported_counts.update((path.parent.name, row.text) for row in file.rows)
    assert exported_counts == Counter(
        (f"extract_date={extract_date}", text) for extract_date, text in expected
    )
