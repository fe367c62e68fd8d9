"""Normalize header cells into valid column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.functions.encoding import fold_case


def column_names(header: Column) -> Column:
    """Return column names that are non-empty and case-insensitively unique.

    An empty cell becomes ``Unnamed: <position>``. A duplicate name gets the suffix ``.n`` with the
    smallest unused n, so ``a, a, , a.1`` becomes ``a, a.2, Unnamed: 2, a.1``.
    """
    filled_names = F.transform(
        header,
        lambda cell, position: F.when(cell != "", cell).otherwise(
            F.concat(F.lit("Unnamed: "), position.cast("string"))
        ),
    )
    return let(
        filled_names,
        lambda names: let(
            F.transform(names, fold_case),
            lambda keys: _suffix_duplicate_names(names, keys),
        ),
    )


def _suffix_duplicate_names(names: Column, keys: Column) -> Column:
    """Append the k-th unused suffix to the k-th duplicate of each name.

    Suffixed versions of different names can't collide, so each duplicate is resolved independently.
    """

    def deduplicate_name(
        key: Column, position: Column, existing_suffixes: Column
    ) -> Column:
        duplicate_index = position - F.size(
            F.array_remove(F.slice(keys, 1, position), key)
        )
        used_suffixes = F.sort_array(
            F.filter(existing_suffixes, lambda entry: entry["stem"] == key)["suffix"]
        )
        next_suffix = F.aggregate(
            used_suffixes,
            duplicate_index,
            lambda acc, suffix: acc + (suffix <= acc).cast("int"),
        )
        return F.concat_ws(
            ".", names[position], F.when(duplicate_index > 0, next_suffix)
        )

    unique_names = let(
        _parse_existing_suffixes(keys),
        lambda suffixes: F.transform(
            keys, lambda key, i: deduplicate_name(key, i, suffixes)
        ),
    )
    return F.when(F.array_distinct(keys) == keys, names).otherwise(unique_names)


def _parse_existing_suffixes(keys: Column) -> Column:
    """Extract the ``stem`` and ``suffix`` of names that already have a numeric suffix."""
    pattern = r"(?s)\A(.*)\.([1-9]\d{0,8})\z"
    return F.transform(
        F.filter(F.array_distinct(keys), lambda key: key.rlike(pattern)),
        lambda key: F.struct(
            F.regexp_extract(key, pattern, 1).alias("stem"),
            F.regexp_extract(key, pattern, 2).cast("int").alias("suffix"),
        ),
    )
