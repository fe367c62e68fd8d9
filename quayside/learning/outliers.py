"""Detect outliers by ranking new rows on the surprisal of their cells given historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.declared import parse_date
from quayside.functions.shapes import shape
from quayside.functions.values import try_parse_as
from quayside.operators.lookup import LookupTable
from quayside.operators.scan import sum_fold, exclusive_prefix_scan
from quayside.operators.snapshots import explode_cells
from quayside.workspace import checkpoint_with_totals

# Minimum surprisal for a cell to count towards its row's score; anything lower is normal variation.
_NOTABLE_BITS = 4
# Minimum surprisal for the cell's column to also be listed in ``unusual_columns``.
_REASON_BITS = 7


def score_outliers(
    history: DataFrame, new_rows: DataFrame, categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the outlier ``score``, 1-based ``rank`` and ``unusual_columns`` of each new row.

    The model is the per-column frequency of each feature in ``history``; for ``categorical_cols``
    the feature is the value itself. A cell scores n bits if 1 in 2 ** n historical cells had a
    feature at least as rare, so columns made up of rare features aren't flagged. A row's score is
    the sum over its cells, and tied rows share a rank.
    """
    feature = _value_feature(categorical_cols).alias("trait")
    feature_counts = explode_cells(history).groupBy("column_name", feature).count()
    count_lookup = LookupTable(
        feature_counts.withColumn("level", F.floor(F.log2("count"))),
        ["column_name", "trait"],
    )
    surprisal = F.zeroifnull(F.get("bits_by_level", F.zeroifnull("level").cast("int")))
    scaled_score = F.when(
        surprisal >= _NOTABLE_BITS, F.floor(100 * surprisal)
    ).otherwise(0)
    reason = F.when(surprisal >= _REASON_BITS, F.struct(-surprisal, "column_name"))
    scored = (
        count_lookup.attach(
            explode_cells(new_rows, "row_id").withColumn("trait", feature),
            "row_id",
            "left",
        )
        .join(
            F.broadcast(_surprisal_by_frequency_bucket(count_lookup.frame)),
            "column_name",
            "left",
        )
        .groupBy("row_id")
        .agg(
            F.sum(scaled_score).alias("hundredths"),
            F.sort_array(F.collect_list(reason))["column_name"].alias(
                "unusual_columns"
            ),
        )
    )
    score = (F.col("hundredths") / 100).alias("score")
    return _rank_by_score(scored).select("row_id", score, "rank", "unusual_columns")


def _surprisal_by_frequency_bucket(feature_counts: DataFrame) -> DataFrame:
    """Return one row per column with the surprisal of a feature seen about 1, 2, 4, ... times."""

    def compute_surprisal(level: Column) -> Column:
        tail_counts = F.filter("levels", lambda bucket: bucket["level"] <= level)[
            "n_cells"
        ]
        n_tail_cells = F.aggregate(tail_counts, F.lit(0.0), lambda acc, x: acc + x)
        return F.log2((F.col("n_cells") + 1) / (n_tail_cells + 1))

    buckets = F.collect_list(F.struct("level", "n_cells")).alias("levels")
    return (
        feature_counts.groupBy("column_name", "level")
        .agg(F.sum("count").alias("n_cells"))
        .groupBy("column_name")
        .agg(buckets, F.sum("n_cells").alias("n_cells"))
        .withColumn(
            "bits_by_level",
            F.transform(F.sequence(F.lit(0), F.lit(63)), compute_surprisal),
        )
        .select("column_name", "bits_by_level")
    )


def _value_feature(categorical_cols: Sequence[str]) -> Column:
    """Map numbers to sign and order of magnitude, dates to year, and other text to its shape."""
    value = F.col("value")
    number = try_parse_as(F.replace(value, F.lit(","), F.lit(".")), "double")
    magnitude = F.concat_ws(
        " ", F.lit("number"), F.signum(number), F.floor(F.log10(F.abs(number)))
    )
    return F.coalesce(
        F.when(value.isNull(), ""),
        F.when(F.col("column_name").isin(*categorical_cols), value),
        F.when(number.isNotNull(), magnitude),
        F.concat(F.lit("year "), F.year(parse_date(value))),
        F.concat(F.lit("text "), shape(value, prose_words=2)),
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank by ``hundredths`` using a prefix sum over the score histogram to avoid a global sort."""
    scored, totals = checkpoint_with_totals(scored, span=F.max("hundredths"))
    histogram = scored.groupBy(-F.col("hundredths")).count().toDF("position", "value")
    scan_input = histogram.withColumn("all", F.lit(0))
    ranks = exclusive_prefix_scan(
        scan_input, "all", sum_fold(), totals["span"] or 0
    ).select(
        (-F.col("position")).alias("hundredths"), (F.col("before") + 1).alias("rank")
    )
    return LookupTable(ranks, ["hundredths"]).attach(scored, "row_id")
