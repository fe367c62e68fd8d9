"""Daily staging load jobs and replays of historical deliveries.

Each job restores the required deliveries as files in a landing directory, runs the loader on
that directory, and reports on the staged tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.loader import BatchFailed, Outcome, Scan, load_extracts, load_snapshot
from quayside.operators.frames import conform_to_schema, create_report_df, union_all
from quayside.operators.lookup import LookupTable
from quayside.operators.snapshots import get_first_and_last_snapshots
from quayside.operators.summaries import describe_columns, report_on_tables
from quayside.plans.places import Output, RestoredLanding, create_catalog_stage
from quayside.sinks.database import (
    SQL_TYPES,
    Database,
    DatabaseStage,
    database_or_stand_in,
)
from quayside.sinks.stage import Stage
from quayside.sources.tables import DEALS, PRODUCTS, read_table
from quayside.workspace import checkpoint

log = logging.getLogger(__name__)

DAILY_TABLES = (DEALS, PRODUCTS)

# Schemas expected by downstream consumers. These are not passed to the loader.
DEAL_SCHEMA = (
    "deal_id bigint, line_no bigint, product_id bigint, account_no string, branch_code bigint,"
    " amount double, rate string, term_months double, deal_date string, is_open boolean,"
    " note string, reserve double"
)
PRODUCT_CORE_SCHEMA = (
    "product_id bigint, product_name string, product_type string, price double"
)
PRODUCT_SCHEMA = f"{PRODUCT_CORE_SCHEMA}, valid_from string, is_active boolean"


def run_batch(stage: Stage, scans: Mapping[str, Scan]) -> dict[str, Outcome]:
    """Run one loader batch and return the outcome for each table.

    Failures caused by missing or invalid extracts are logged and returned for the job to report.
    Other failures are re-raised so that an outage isn't mistaken for an empty table.
    """
    try:
        outcomes = load_extracts(stage, scans)
    except BatchFailed as exc:
        if any(
            outcome.status == "failed" and not outcome.fault for outcome in exc.outcomes
        ):
            raise
        log.error("%s", exc)
        outcomes = exc.outcomes
    return {outcome.table: outcome for outcome in outcomes}


def read_staged_table(stage: Stage, table: str, schema: str) -> DataFrame:
    """Read a staged table conformed to ``schema``, or return an empty DataFrame if never loaded."""
    if not stage.holds(table):
        return create_report_df(stage.spark, [], schema)
    return conform_to_schema(stage.read(table), schema)


def _load_latest(
    spark: SparkSession, data_dir: str, tables: Sequence[str], output: Output
) -> Stage:
    stage = create_catalog_stage(spark, output)
    with RestoredLanding(spark, data_dir, tables) as landing:
        run_batch(stage, landing.scans())
    return stage


def daily_stage_load(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Overwrite the deal and product tables with their latest extracts and report load status."""
    stage = create_catalog_stage(spark, output)
    with RestoredLanding(spark, data_dir, DAILY_TABLES) as landing:
        outcomes = run_batch(stage, landing.scans())
    report_entries = []
    for table, outcome in outcomes.items():
        staged_df = stage.read(table) if outcome.status == "loaded" else None
        report_entries.append(
            ((table, outcome.status, landing.newest(table)), staged_df)
        )
    return report_on_tables(
        spark,
        report_entries,
        "table_name string, status string, extract_date date",
        ["n_rows", "column_names", "column_types", "n_null_cells"],
    )


def load_deal_info(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the latest deal extract, inferring delimiter and schema, and return the typed table."""
    return read_staged_table(
        _load_latest(spark, data_dir, [DEALS], output), DEALS, DEAL_SCHEMA
    )


def load_product_info(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the latest product extract, which contains Cyrillic text, and return the typed table."""
    return read_staged_table(
        _load_latest(spark, data_dir, [PRODUCTS], output), PRODUCTS, PRODUCT_SCHEMA
    )


def deal_totals_by_product_type(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stage both extracts and aggregate deals by product type, counting each row exactly once."""
    stage = _load_latest(spark, data_dir, DAILY_TABLES, output)
    deals = read_staged_table(
        stage, DEALS, "deal_id bigint, product_id bigint, amount double"
    )
    product_types = (
        read_staged_table(stage, PRODUCTS, "product_id bigint, product_type string")
        .groupBy("product_id")
        .agg(
            F.coalesce(F.min("product_type"), F.lit("(no type)")).alias("product_type")
        )
    )
    return (
        LookupTable(product_types, ["product_id"])
        .attach(deals, F.struct("deal_id", "amount"), "left")
        .groupBy(
            F.coalesce("product_type", F.lit("(no product)")).alias("product_type")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("deal_id").alias("n_deals"),
            F.sum("amount").alias("total_amount"),
        )
    )


def daily_database_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run the daily load into a database and return control totals for every stored column.

    If ``database`` is omitted, an embedded database is used in place of the warehouse.
    """
    with database_or_stand_in(spark, database) as target:
        stage = DatabaseStage(spark, target)
        with RestoredLanding(spark, data_dir, DAILY_TABLES) as landing:
            outcomes = run_batch(stage, landing.scans())
        loaded_tables = [
            name for name, outcome in outcomes.items() if outcome.status == "loaded"
        ]
        column_stats = union_all(
            spark,
            (
                describe_columns(stage.read(t)).withColumn("table_name", F.lit(t))
                for t in loaded_tables
            ),
            "table_name string, column_no int, column_name string, data_type string, n_rows bigint,"
            " n_null bigint, total double",
        )
        with_sql_types = column_stats.replace(SQL_TYPES, subset="data_type")
        return checkpoint(with_sql_types.withColumnRenamed("data_type", "sql_type"))


def refresh_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily load in date order and report each table's state after every run."""
    stage = create_catalog_stage(spark)
    with RestoredLanding(spark, data_dir, DAILY_TABLES, with_history=True) as landing:
        staged_dates, runs, staged_dfs = {}, [], []
        for run_date in landing.days():
            for table, outcome in run_batch(stage, landing.scans(run_date)).items():
                if outcome.status == "loaded":
                    staged_dates[table] = landing.newest(table, run_date)
                runs.append(
                    (
                        run_date,
                        table,
                        outcome.status,
                        outcome.fault,
                        staged_dates.get(table),
                    )
                )
                staged_dfs.append(stage.read(table) if stage.holds(table) else None)
    return report_on_tables(
        spark,
        zip(runs, staged_dfs),
        "run_date date, table_name string, status string, fault string, staged_date date",
        ["n_rows", "n_columns"],
    )


def refresh_changed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each product extract twice to simulate a retry, and report the columns for each date.

    Demonstrates that a reload leaves no stale rows, columns or types from a previous schema.
    """
    stage = create_catalog_stage(spark)
    with RestoredLanding(spark, data_dir, [PRODUCTS], with_history=True) as landing:
        schema_reports = []
        for run_date in landing.days():
            outcomes = (
                run_batch(stage, landing.scans(run_date))[PRODUCTS] for _ in range(2)
            )
            if all(outcome.status == "loaded" for outcome in outcomes):
                column_stats = describe_columns(stage.read(PRODUCTS))
                schema_reports.append(
                    column_stats.withColumn("extract_date", F.lit(run_date))
                )
    return union_all(
        spark,
        schema_reports,
        "extract_date date, column_no int, column_name string, data_type string, n_rows bigint,"
        " n_null bigint",
    )


def failed_load_keeps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product extracts in date order until one is rejected, then return the staged table."""
    stage = create_catalog_stage(spark)
    with RestoredLanding(spark, data_dir, [PRODUCTS], with_history=True) as landing:
        for run_date in landing.days():
            if run_batch(stage, landing.scans(run_date))[PRODUCTS].status != "loaded":
                break
    return read_staged_table(stage, PRODUCTS, PRODUCT_CORE_SCHEMA)


def replace_stage_table(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stage the earliest deal snapshot, overwrite it with the latest, and return the table."""
    stage = create_catalog_stage(spark, output)
    table = "deal_snapshot"
    for snapshot in get_first_and_last_snapshots(
        read_table(spark, data_dir, "deal_rows")
    ):
        load_snapshot(stage, table, snapshot)
    # Some snapshot product IDs are null, and integer columns with nulls are stored as doubles.
    return read_staged_table(
        stage, table, DEAL_SCHEMA.replace("product_id bigint", "product_id double")
    )
