"""Infer foreign key relationships between tables from column values alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.deliveries import (
    DELIVERY_KEY,
    LatestDeliveries,
    explode_columns,
    get_valid_deliveries,
)
from quayside.operators.files import explode_data_rows, explode_values, decode_files
from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint

# Decimals and dates are not treated as key values.
_NON_KEY_PATTERN = r"[.,]|\A\d{4}-\d\d-\d\d"
_COLUMN_KEY = [*DELIVERY_KEY, "column_no"]
# Approximate number of key columns per salt bucket. Salting avoids join skew on common values.
_TILE = 1024
# A column's sketch is a bitmap stored in these 64-bit words. Each value sets one bit.
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(16)]
# A key must contain at least this many of a column's probe values, so one chance match won't pass.
_MIN_HITS = 3


def infer_foreign_keys(
    files: DataFrame,
    min_distinct: int = 20,
    min_unique_percent: int = 90,
    found_percent: int = 80,
) -> DataFrame:
    """Match each column of a latest, valid delivery to the keys it references in other tables.

    Only columns with at least ``min_distinct`` distinct values are considered. A column is a key
    if at least ``min_unique_percent`` of its values are distinct. Another column references it if
    the key contains at least ``found_percent`` of that column's distinct values.

    The number of pairs that share a value by chance is quadratic in the number of tables, so
    exact overlap is computed only for pairs that pass filters that never drop a true match.
    """
    latest_deliveries = LatestDeliveries(files)
    cells_df = explode_values(
        explode_data_rows(decode_files(latest_deliveries.candidates)), *DELIVERY_KEY
    )
    by_value = cells_df.filter(~F.col("value").rlike(_NON_KEY_PATTERN)).groupBy(
        *_COLUMN_KEY, "value"
    )
    value_counts_df = checkpoint(by_value.count())

    n_distinct = F.count("*")
    is_key = 100 * n_distinct >= min_unique_percent * F.sum("count")
    stats_df = value_counts_df.groupBy(*_COLUMN_KEY).agg(
        n_distinct.alias("n_distinct"), is_key.alias("is_key")
    )
    column_names_df = explode_columns(
        latest_deliveries.keep(get_valid_deliveries(latest_deliveries.candidates))
    )
    columns = checkpoint(
        column_names_df.join(
            stats_df.filter(F.col("n_distinct") >= min_distinct), _COLUMN_KEY
        ).select(
            *(*_COLUMN_KEY, "column_name", "n_distinct", "is_key"),
            F.ceil(found_percent * F.col("n_distinct") / 100).alias("n_needed"),
            F.monotonically_increasing_id().alias("column_id"),
        )
    )
    id_lookup = LookupTable(
        columns.select(*_COLUMN_KEY, "column_id", "is_key"), _COLUMN_KEY
    )
    shared_values_df = _find_shared_values(
        id_lookup.attach(value_counts_df, "value").select(
            "column_id", "is_key", "value"
        )
    )

    keys_df = columns.selectExpr(
        "column_id AS key_id", "table_name AS key_table", "column_name AS key_column"
    )
    return (
        _count_common_values(_candidates(shared_values_df, columns), shared_values_df)
        .join(columns, "column_id")
        .filter("n_found >= n_needed")
        .join(keys_df, "key_id")
        .select(
            "table_name",
            "column_name",
            "key_table",
            "key_column",
            "n_distinct",
            "n_found",
        )
    )


def _find_shared_values(members: DataFrame) -> DataFrame:
    """Keep rows whose value occurs in a key and another column, encoding values as integers.

    ``n_keys`` is the number of keys containing a value, and ``holders`` is a hash of that key set.
    Values with similar key sets, such as sequential IDs, get adjacent ``value_no`` codes.
    """
    key_hash = F.when(F.col("is_key"), F.xxhash64("column_id"))
    value_stats_df = members.groupBy("value").agg(
        F.count("*").alias("n_columns"),
        F.count(key_hash).alias("n_keys"),
        F.min(key_hash).alias("first_key"),
        F.bit_xor(key_hash).alias("holders"),
    )
    codes_df = checkpoint(
        value_stats_df.filter("n_keys > 0 AND n_columns > 1")
        .orderBy("first_key", "n_keys", "holders", "value")
        .select(
            "value",
            "n_keys",
            "holders",
            F.monotonically_increasing_id().alias("value_no"),
        )
    )
    return checkpoint(members.join(codes_df, "value").drop("value"))


def _candidates(shared_values_df: DataFrame, columns: DataFrame) -> DataFrame:
    """Generate candidate pairs of ``column_id`` and ``key_id``, with no false negatives.

    A key may be missing at most ``n_spare`` of a column's shared values, so it must overlap any
    larger subset. The rarest values are probed (prefix filtering). Each bit set in the column's
    sketch but not in the key's proves a missing value, which prunes most chance matches within
    the join, before they are shuffled. Hash collisions can only cause false positives.
    """
    profiles_df = checkpoint(
        _build_sketches(shared_values_df)
        .join(columns.select("column_id", "table_name", "n_needed"), "column_id")
        .withColumn("n_spare", F.col("n_shared") - F.col("n_needed"))
    )
    value_groups_df = checkpoint(
        shared_values_df.groupBy("column_id", "is_key", "holders", "n_keys").count()
    )
    probes_df = checkpoint(
        _select_probes(value_groups_df, profiles_df.filter("n_spare >= 0"))
    )
    probed_keys_df = value_groups_df.filter("is_key").join(
        probes_df.select("holders"), "holders", "left_semi"
    )

    n_salts = F.ceil(F.col("n_keys") / _TILE)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    key_salt = F.pmod(F.xxhash64("column_id"), n_salts)
    salted_probes_df = (
        probes_df.join(profiles_df, "column_id")
        .withColumn("tile", all_salts)
        .alias("own")
    )
    salted_keys_df = (
        probed_keys_df.join(profiles_df, "column_id")
        .withColumn("tile", key_salt)
        .alias("key")
    )
    n_missing_bits = sum(
        F.expr(f"bit_count(own.{word} & ~key.{word})") for word in _SKETCH_COLUMNS
    )
    return (
        salted_probes_df.join(salted_keys_df, ["holders", "tile"])
        .filter("key.n_shared >= own.n_needed AND key.table_name != own.table_name")
        .filter(n_missing_bits <= F.col("own.n_spare"))
        .groupBy("own.column_id", F.col("key.column_id").alias("key_id"), "min_hits")
        .agg(F.sum("own.count").alias("n_hits"))
        .filter("n_hits >= min_hits")
        .select("column_id", "key_id")
    )


def _build_sketches(shared_values_df: DataFrame) -> DataFrame:
    """Count each column's shared values and build their bitmap sketch."""
    bit_position = F.pmod(F.xxhash64("value_no"), F.lit(64 * len(_SKETCH_COLUMNS)))
    words = (
        F.bit_or(F.when(F.col("word") == word, F.col("bit")).otherwise(0)).alias(name)
        for word, name in enumerate(_SKETCH_COLUMNS)
    )
    bits_df = shared_values_df.select("column_id", *_word_and_bit(bit_position))
    return bits_df.groupBy("column_id").agg(F.count("*").alias("n_shared"), *words)


def _select_probes(value_groups_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Select each column's rarest value groups as probes.

    Any key that the column references contains at least ``min_hits`` of the probe values.
    Frequencies fall into a bounded number of buckets, so no task has to sort a whole large column.
    """
    frequency_bucket = 8 * F.floor(4 * F.log2("n_keys")) + F.pmod("holders", F.lit(8))
    bucketed_df = value_groups_df.withColumn("step", frequency_bucket)
    running_total = F.sum("n_values").over(
        Window.partitionBy("column_id").orderBy("step")
    )
    cutoffs_df = (
        bucketed_df.groupBy("column_id", "step")
        .agg(F.sum("count").alias("n_values"))
        .withColumn("n_so_far", running_total)
        .join(profiles_df, "column_id")
        .withColumn("n_hits", F.col("n_so_far") - F.col("n_spare"))
        .filter(F.col("n_hits") - F.col("n_values") < _MIN_HITS)
        .groupBy("column_id")
        .agg(F.max("step").alias("last_step"), F.max("n_hits").alias("min_hits"))
    )
    probes_df = bucketed_df.join(cutoffs_df, "column_id").filter("step <= last_step")
    return probes_df.select("column_id", "holders", "n_keys", "count", "min_hits")


def _count_common_values(pairs_df: DataFrame, shared_values_df: DataFrame) -> DataFrame:
    """Compute ``n_found``, each pair's exact value overlap, by intersecting 64-bit bitmap words."""
    bits_df = shared_values_df.select(
        "column_id", "is_key", *_word_and_bit(F.col("value_no"))
    )
    by_word = bits_df.groupBy("column_id", "is_key", "word")
    bitmaps_df = checkpoint(by_word.agg(F.bit_or("bit").alias("own")))
    key_bitmaps_df = bitmaps_df.filter("is_key").selectExpr(
        "column_id AS key_id", "word", "own AS held"
    )
    joined_df = LookupTable(key_bitmaps_df, ["key_id", "word"]).attach(
        pairs_df.join(bitmaps_df, "column_id"), None
    )
    return joined_df.groupBy("column_id", "key_id").agg(
        F.expr("sum(bit_count(own & held)) AS n_found")
    )


def _word_and_bit(position: Column) -> tuple[Column, Column]:
    """Split a bitmap position into its 64-bit ``word`` index and its ``bit`` mask."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int")
    )
    return F.shiftright(position, 6).alias("word"), mask.alias("bit")
