"""Staging load for batches with too many tables to run one job per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.delimited import DELIMITERS
from quayside.operators.deliveries import get_latest_files, infer_delivery_types
from quayside.operators.files import check_files, decode_files
from quayside.sinks.packed import PackedStore
from quayside.workspace import checkpoint_with_totals


class WideBatchResult(NamedTuple):
    """A batch result: a ``report`` with one row per table, and the number of tables not loaded."""

    report: DataFrame
    n_unloaded: int

    @property
    def failed(self) -> bool:
        """Whether any table in the batch was not loaded."""
        return self.n_unloaded > 0


def load_wide_batch(
    store: PackedStore, files: DataFrame, tables: DataFrame
) -> WideBatchResult:
    """Store the latest delivery of each table in ``tables``, using two scans and one write in total.

    ``tables`` has ``table_name`` and ``sep``, which overrides delimiter detection if it is one of
    the six supported delimiters. A table whose delivery is missing or invalid keeps its existing
    rows and does not block other tables.
    """
    sep = F.when(F.col("sep").isin(*DELIMITERS), F.col("sep")).alias("sep")
    latest_files = get_latest_files(files, tables.select("table_name", sep))
    deliveries = infer_delivery_types(check_files(decode_files(latest_files)))
    status = (
        F.when(F.isnull("extract_date"), "missing")
        .when(F.isnotnull("fault"), "failed")
        .otherwise("loaded")
    )
    is_loaded = status == "loaded"
    results, totals = checkpoint_with_totals(
        tables.select("table_name").join(deliveries, "table_name", "left"),
        n_unloaded=F.count_if(~is_loaded),
    )
    store.replace(files, results.filter(is_loaded))

    metadata_columns = ("n_rows", "column_names", "column_types")
    report = results.select(
        "table_name",
        status.alias("status"),
        "extract_date",
        "fault",
        *(F.when(is_loaded, F.col(name)).alias(name) for name in metadata_columns),
    )
    return WideBatchResult(report, totals["n_unloaded"])
