"""Test jobs that have a SQL equivalent against the results of that query in DuckDB."""

import pytest

from quayside.plans import deliveries, snapshots, streams
from quayside.plans import equivalent_sql as sql
from tests.support import assert_rows_equal

SQL_EQUIVALENTS = {
    snapshots.normalize_null_tokens: sql.NORMALIZED_DEAL_ROWS,
    snapshots.load_declared_schema: sql.DEALS_UNDER_DECLARED_SCHEMA,
    snapshots.diff_deal_snapshots: sql.DEAL_SNAPSHOT_DIFFERENCES,
    snapshots.merge_deal_snapshots: sql.MERGED_DEALS,
    snapshots.build_product_history: sql.PRODUCT_HISTORY,
    snapshots.find_repeated_deal_keys: sql.REPEATED_DEAL_KEYS,
    snapshots.check_product_references: sql.UNMATCHED_PRODUCTS,
    deliveries.report_late_deliveries: sql.LATE_DELIVERIES,
    streams.stream_column_types: sql.DEAL_COLUMN_TYPES,
    streams.stream_arrival_bursts: sql.ARRIVAL_BURSTS,
    streams.stream_upsert_deals: sql.NEWEST_DEAL_LINES,
    streams.stream_join_deals_products: sql.DEAL_PRODUCT_PAIRS,
}


@pytest.mark.parametrize("job", SQL_EQUIVALENTS)
def test_job_matches_equivalent_sql(spark, data, job):
    assert_rows_equal(job(spark, data.folder), data.query(SQL_EQUIVALENTS[job]))
