"""Shape patterns that describe a value's format independently of its content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shape(value: Column, prose_words: int = 5) -> Column:
    """Replace each run of digits with ``9``, uppercase letters with ``A`` and lowercase with ``a``.

    ``12.03.2024`` becomes ``9.9.9`` and ``ООО «Ёлка»`` becomes ``A «Aa»``. Text with at least
    ``prose_words`` words becomes ``prose``, which keeps shape cardinality low even for long values.
    """
    masked = value
    for pattern, symbol in (
        (r"\d+", "9"),
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\s+", " "),
    ):
        masked = F.regexp_replace(masked, pattern, symbol)
    is_prose = value.rlike(rf"\A(?:\PL*+\pL++){{{prose_words}}}")
    return F.when(is_prose, "prose").otherwise(masked)
