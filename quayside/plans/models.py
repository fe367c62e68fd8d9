"""ML jobs: encoding detection, column classification, outlier scoring and record repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.learning.charsets import predict_charsets
from quayside.learning.kinds import predict_column_kinds
from quayside.learning.outliers import score_outliers
from quayside.learning.repair import propose_repairs
from quayside.operators.snapshots import get_snapshot
from quayside.sources.tables import (
    DEAL_KEY,
    landing_files,
    read_for_parsing,
    read_table,
)

# Categorical deal columns, where a previously unseen value is itself an outlier signal.
DEAL_CATEGORIES = ("product_id", "branch_code", "term_months", "is_open")


def learn_file_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each file's encoding from manually labeled files. Logs the held-out accuracy."""
    files, labels = (
        read_table(spark, data_dir, n) for n in ("landing_files", "charset_labels")
    )
    return predict_charsets(files, labels).predictions


def learn_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's semantic type, such as account or date. Logs the held-out accuracy."""
    labels = read_table(spark, data_dir, "column_labels")
    return predict_column_kinds(landing_files(spark, data_dir), labels).predictions


def score_unusual_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores for the latest deal snapshot, using earlier rows as the baseline."""
    rows = read_for_parsing(spark, data_dir, "deal_rows")
    day = rows.agg(F.max("extract_date")).first()[0]
    latest_df = get_snapshot(rows, day)
    scores = score_outliers(
        rows.filter(F.col("extract_date") < day), latest_df, DEAL_CATEGORIES
    )
    return latest_df.select("row_id", "extract_date", *DEAL_KEY).join(scores, "row_id")


def repair_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected cells for each quarantined record, with the edits that produce them."""
    return propose_repairs(landing_files(spark, data_dir))
