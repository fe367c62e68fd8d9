"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a wide vector of 32-bit lanes, and a fingerprint is the sum of these
vectors modulo 2**32, written in hexadecimal (Bellare and Micciancio, EUROCRYPT 1997). So the order
of paragraphs doesn't matter, their multiplicity does, and inserting or deleting one needs only the
old fingerprint and that paragraph.

A paragraph's lane is 16 random high bits plus or minus one. The high bits make equality reliable.
The low bits add up to a random projection of the paragraph counts (Alon, Matias and Szegedy,
STOC 1996), so two fingerprints also tell how alike their texts are. The lanes are stretched from
SHA-256 by a fast hash, which guards against accidents and not against an adversary.

Everything here is a built-in expression. A null text or fingerprint counts as the empty text's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import let

LANES = 64
PARAGRAPH_BREAK = "\n"

_LANE_DIGITS = 8
_LANE_MASK = 0xFFFF_FFFF
_HIGH_BITS_MASK = 0xFFFF_0000
_INT16_OFFSET = 0x8000


def add_fingerprints(
    docs: DataFrame, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add the ``fingerprint`` of each whole ``text``, replacing any column of that name.

    A null or empty text has the fingerprint of all zeros. Rows are independent and nothing is
    shuffled, so repeated rows get equal fingerprints and an empty table gives no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), paragraph_break))


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """The fingerprint of the paragraphs between matches of a pattern. Empty ones don't count."""
    paragraphs = F.array_remove(
        F.split(F.coalesce(text, F.lit("")), paragraph_break), ""
    )
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        def add_lane(total: Column, lane: Column) -> Column:
            return total + F.xxhash64(lane, digest).bitwiseAND(_HIGH_BITS_MASK | 2) - 1

        return F.transform(sums, add_lane)

    return F.aggregate(digests, _zero_lanes(), add_paragraph, _to_hex)


def insert(base: Column, added: Column) -> Column:
    """The fingerprint of a text after it gains some paragraphs, given their fingerprint."""
    return _to_hex(F.zip_with(_to_lanes(base), _to_lanes(added), lambda a, b: a + b))


def delete(base: Column, removed: Column) -> Column:
    """The fingerprint of a text after it loses some paragraphs, given their fingerprint."""
    return _to_hex(F.zip_with(_to_lanes(base), _to_lanes(removed), lambda a, b: a - b))


def likeness(first: Column, second: Column) -> Column:
    """An estimate from 0 to 1 of the cosine between two fingerprints' paragraph counts.

    It is exactly 1 for equal fingerprints, and 0 between an empty text and any other. Its standard
    error is at most 1/8.
    """

    def cosine(pair: Column) -> Column:
        norms = F.sqrt(_dot(pair[0], pair[0])) * F.sqrt(_dot(pair[1], pair[1]))
        return F.try_divide(_dot(pair[0], pair[1]), norms)

    estimate = let(F.array(_project_to_int16(first), _project_to_int16(second)), cosine)
    clipped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    return F.when(
        _fill_null_fingerprint(first) == _fill_null_fingerprint(second), 1.0
    ).otherwise(clipped)


def combine_fingerprints(docs: DataFrame, *keys: str) -> DataFrame:
    """For each group, the ``fingerprint`` of all its documents' paragraphs together.

    Comparing these shows whether a shard or source is unchanged, whatever the order of its rows.
    Lanes are summed before the shuffle, so a group may be of any size.
    """
    group = F.struct(*keys).alias("group")
    lanes = docs.select(group, F.posexplode(_to_lanes(F.col("fingerprint"))))
    total = F.sum(F.col("col").cast("decimal(20, 0)")) % (_LANE_MASK + 1)
    sums = lanes.groupBy("group", "pos").agg(total.cast("bigint").alias("total"))
    in_order = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    combined = sums.groupBy("group").agg(_to_hex(in_order).alias("fingerprint"))
    return combined.select("group.*", "fingerprint")


def _zero_lanes() -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), LANES)


def _fill_null_fingerprint(digits: Column) -> Column:
    return F.coalesce(digits, F.lit("0" * _LANE_DIGITS * LANES))


def _to_hex(lanes: Column) -> Column:
    def digits(lane: Column) -> Column:
        return F.lpad(F.hex(lane.bitwiseAND(_LANE_MASK)), _LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lanes, digits), ""))


def _to_lanes(digits: Column) -> Column:
    lanes = F.regexp_extract_all(
        _fill_null_fingerprint(digits), F.lit(f".{{{_LANE_DIGITS}}}"), 0
    )
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))


def _project_to_int16(digits: Column) -> Column:
    """The low 16 bits of each lane, as a signed number."""
    return F.transform(
        _to_lanes(digits),
        lambda lane: (lane + _INT16_OFFSET) % (2 * _INT16_OFFSET) - _INT16_OFFSET,
    )


def _dot(first: Column, second: Column) -> Column:
    products = F.zip_with(first, second, lambda a, b: a * b)
    return F.aggregate(
        products, F.lit(0).cast("bigint"), lambda total, product: total + product
    )
