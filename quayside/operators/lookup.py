"""Broadcast or salted lookup joins for skewed data, where one key may account for most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workspace import checkpoint_with_totals

BROADCAST_LIMIT_SETTING = "spark.quayside.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
_SALTS_PER_PARTITION = 4


class LookupTable:
    """A keyed lookup table that is computed once and checkpointed, with an estimate of its size.

    ``frame`` is the checkpointed DataFrame and can be reused without recomputation. Any ``totals``
    aggregates over it are evaluated in the same pass.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], **totals: Column):
        self.on = list(on)
        text_size = F.octet_length(F.struct("*").cast("string"))
        estimated_size = F.sum(text_size + _BYTES_PER_FIELD * len(df.columns))
        self.frame, self.totals = checkpoint_with_totals(
            df, size_in_memory=estimated_size, **totals
        )
        broadcast_limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.fits_in_memory = (self.totals["size_in_memory"] or 0) <= int(
            broadcast_limit
        )

    def attach(
        self,
        df: DataFrame,
        salt_by: Column | str | None,
        how: str = "inner",
        columns: Sequence[str] | None = None,
        origins: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join ``df`` to the lookup table, or to selected ``columns`` of it.

        A table within the size limit is broadcast, so ``df`` isn't shuffled. Otherwise the join
        is salted by ``salt_by``, a column that varies within each key. Lookup rows are replicated
        only to the salts that occur for their key, so a hot key reaches every partition and a
        single-row key is not replicated. Pass None to skip salting if every key has just one row.

        Finding those salts takes a second pass over ``df``. Pass ``origins`` to scan a cheaper
        DataFrame with the same keys and ``salt_by`` values instead.
        """
        lookup_df = (
            self.frame if columns is None else self.frame.select(*self.on, *columns)
        )
        if self.fits_in_memory:
            return df.join(F.broadcast(lookup_df), self.on, how)
        if salt_by is None:
            return df.join(lookup_df, self.on, how)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64(salt_by), F.lit(n_partitions * _SALTS_PER_PARTITION))
        salted_df = df.withColumn("_salt", salt)
        salted_key = [*self.on, "_salt"]
        key_salts_df = (df if origins is None else origins).select(
            *self.on, salt.alias("_salt")
        )
        return salted_df.join(
            key_salts_df.distinct().join(lookup_df, self.on), salted_key, how
        ).drop("_salt")
