"""Test helpers for comparing results and reading the input tables without Spark."""

from __future__ import annotations

import datetime
from collections import Counter
from functools import cached_property

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.operators.frames import create_report_df
from quayside.sources.tables import SCHEMAS
from tests.made_up import make_landing_rows
from tests.plain_reader import LandingZone


class Dataset:
    """A folder of Parquet tables, exposed as Python rows."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def query(self, sql: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(sql).fetchall()

    @cached_property
    def landing(self) -> LandingZone:
        return LandingZone(self.rows("landing_files"))


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return create_report_df(spark, rows, schema)


def make_landing_df(
    spark: SparkSession, *files: tuple[str, int, str | bytes]
) -> DataFrame:
    return frame(spark, make_landing_rows(*files), SCHEMAS["landing_files"])


def frozen(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [frozen(row) for row in zip(*columns)]


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(frozen, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}\nlacking: {missing[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            count_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan())
