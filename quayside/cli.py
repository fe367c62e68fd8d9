"""The command line: ``load`` runs the staging load on a landing folder, ``run`` any other job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.functions.encoding import WINDOWS_1251
from quayside.loader import BatchFailed, Retry, load_batch
from quayside.plans import (
    columns,
    deliveries,
    files,
    loads,
    models,
    operations,
    snapshots,
    storage,
    streams,
)
from quayside.session import build_session
from quayside.sinks.catalog import CatalogStage
from quayside.sinks.database import Database, DatabaseStage
from quayside.sinks.stage import STAGE_SCHEMA
from quayside.sources.folder import ReadOptions

log = logging.getLogger("quayside")

_JOB_MODULES = (
    columns,
    deliveries,
    files,
    loads,
    models,
    operations,
    snapshots,
    storage,
    streams,
)
# Read credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "QUAYSIDE_DB_USER", "password": "QUAYSIDE_DB_PASSWORD"}


class _LoadFailureTracker(logging.Handler):
    """Track whether an error was logged, since jobs report failed loads without raising."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.saw_error = False

    def emit(self, record: logging.LogRecord) -> None:
        self.saw_error = True


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if any table failed to load."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    failure_tracker = _LoadFailureTracker()
    log.addHandler(failure_tracker)
    try:
        arguments.command(arguments)
    except BatchFailed as exc:
        log.error("%s", exc)
    finally:
        log.removeHandler(failure_tracker)
    return int(failure_tracker.saw_error)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="replace staging tables with their extracts"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("landing_folder", help="the folder that holds <table>.csv")
    load_parser.add_argument("tables", nargs="*", default=loads.DAILY_TABLES)
    target_group = load_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--location", help="load into the Spark catalog, with the files here"
    )
    target_group.add_argument("--jdbc-url", help="load into this database")
    load_parser.add_argument("--schema", default=STAGE_SCHEMA)
    load_parser.add_argument(
        "--name",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXTRACT", "TABLE"),
        help="load an extract into a table of another name",
    )
    load_parser.add_argument(
        "--sep", help="use this delimiter instead of detecting one"
    )
    load_parser.add_argument("--encoding", default=WINDOWS_1251)
    load_parser.add_argument("--retries", type=int, default=Retry.times)
    load_parser.add_argument(
        "--retry-delay", type=float, default=Retry.delay, metavar="SECONDS"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job", choices=sorted(get_jobs()), metavar="job", help="one of: %(choices)s"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )
    return parser


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        stage = DatabaseStage(
            spark, Database(arguments.jdbc_url, credentials), arguments.schema
        )
    else:
        stage = CatalogStage(spark, arguments.location, arguments.schema)
    load_batch(
        stage,
        arguments.landing_folder,
        arguments.tables,
        options=ReadOptions(arguments.sep, arguments.encoding),
        retry=Retry(arguments.retries, arguments.retry_delay),
        table_names=dict(arguments.name),
    )


def _run(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    if arguments.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} takes no --output")
    options = {"output": arguments.output} if arguments.output else {}
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=60)
