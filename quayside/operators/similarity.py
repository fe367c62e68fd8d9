"""Set similarity join using prefix filtering on bounded-size signatures.

A set's signature is a sample of its elements with the smallest hashes. The sampling rate is halved
until about ``SIGNATURE_SIZE`` elements remain (Broder, "On the Resemblance and Containment of
Documents", 1997). Small sets are compared exactly, and the cost per pair is bounded for large sets.

With elements ordered by ascending frequency, two signatures with Jaccard similarity t share an
element within the first ``1 - t`` of both lists (Chaudhuri et al., ICDE 2006). Only these prefixes
generate candidate pairs, which avoids joining on high-frequency elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint

SIGNATURE_SIZE = 2048

# Relative tolerance for estimates below the threshold; at least five standard errors at 0.8.
_ESTIMATE_TOLERANCE = 0.08
# Elements of similar frequency are ranked in this many hash buckets rather than individually.
_STEPS = 64
# Approximate number of sets on each side of a tile when generating pairs.
_TILE = 1024


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has the columns ``set`` and ``element``. If either set exceeds ``SIGNATURE_SIZE``,
    the similarity is estimated with a standard error under 0.016, and pairs slightly below the
    threshold may be included to avoid false negatives. Identical sets are deduplicated and
    compared once through a representative (``leader``).
    """
    members = checkpoint(members.distinct())
    content_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2))
    )
    sets = checkpoint(
        members.groupBy("set")
        .agg(F.count("*").alias("size"), content_hash.alias("content"))
        .filter(F.col("size") >= min_size)
    )
    dedup_key = ["size", "content"]
    distinct_sets = sets.groupBy(*dedup_key).agg(
        F.min("set").alias("leader"), F.count("*").alias("n_equals")
    )
    distinct_sets = LookupTable(distinct_sets, dedup_key)

    representatives = LookupTable(
        distinct_sets.frame.select(F.col("leader").alias("set"), "size"), ["set"]
    )
    pairs = _find_similar_pairs(representatives.attach(members, "element"), threshold)
    self_pairs = distinct_sets.frame.filter(F.col("n_equals") > 1).select(
        "leader", "leader", F.lit(1.0)
    )
    return _expand_representative_pairs(
        pairs.union(self_pairs), distinct_sets.attach(sets, "set")
    )


def _build_signatures(members: DataFrame, threshold: float) -> DataFrame:
    """Build each set's hash signature at every sampling level where it could match another set.

    The sampling rate is halved once per level, and two sets are compared at the larger set's level.
    ``set`` becomes a struct of ``name``, ``level`` and ``is_own``, which marks the set's own level.
    """

    def get_sampling_level(size: Column) -> Column:
        return F.greatest(F.ceil(F.log2(size / SIGNATURE_SIZE)), F.lit(0)).cast("int")

    levels = F.sequence(
        get_sampling_level(F.col("size")), get_sampling_level(F.col("size") / threshold)
    )
    sampled = members.withColumn("level", F.explode(levels))
    sampled = sampled.filter(
        "level = 0 OR shiftrightunsigned(xxhash64(element), 64 - level) = 0"
    )
    is_own_level = F.col("level") == get_sampling_level(F.col("size"))
    signature_key = F.struct(
        F.col("set").alias("name"), "level", is_own_level.alias("is_own")
    )
    hashes = F.collect_list(F.xxhash64("level", "element"))
    return sampled.groupBy(signature_key.alias("set")).agg(hashes.alias("hashes"))


def _find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    signatures = checkpoint(_build_signatures(members, threshold))
    min_similarity = threshold * F.when(F.col("set.level") == 0, 1).otherwise(
        1 - _ESTIMATE_TOLERANCE
    )
    elements = signatures.select(
        "set", min_similarity, F.size("hashes"), F.explode("hashes")
    )
    elements = elements.toDF("set", "least", "size", "element")
    frequencies = elements.groupBy("element").agg(F.count("*").alias("n_sets"))
    shared_elements = LookupTable(frequencies.filter(F.col("n_sets") > 1), ["element"])
    candidates = _candidates(
        _apply_prefix_filter(checkpoint(shared_elements.attach(elements, "set")))
    )

    similarity = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    return (
        candidates.join(signatures.toDF("set_a", "a"), "set_a")
        .join(signatures.toDF("set_b", "b"), "set_b")
        .filter(similarity >= F.col("least"))
        .select("set_a.name", "set_b.name", similarity)
        .toDF("set_a", "set_b", "similarity")
    )


def _apply_prefix_filter(shared_elements: DataFrame) -> DataFrame:
    """Keep the shared elements in each set's low-frequency prefix for candidate generation.

    Elements are ranked by log frequency and hash bucket, so each window partition has at most a
    few thousand ranks regardless of set size. Elements of equal rank are kept or dropped together.
    """
    rank = F.floor(F.log2("n_sets")) * _STEPS + F.pmod(
        F.xxhash64("element"), F.lit(_STEPS)
    )
    ranked = shared_elements.withColumn("rank", rank)
    suffix_size = F.sum("count").over(Window.partitionBy("set").orderBy(F.desc("rank")))
    cutoffs = (
        ranked.groupBy("set", "size", "least", "rank")
        .count()
        .withColumn("remaining", suffix_size)
        .filter(F.col("remaining") / F.col("size") >= F.col("least"))
        .groupBy("set")
        .agg(F.max("rank").alias("last_rank"))
    )
    with_cutoff = LookupTable(cutoffs, ["set"]).attach(ranked, "element")
    return with_cutoff.filter(F.col("rank") <= F.col("last_rank"))


def _candidates(prefix_elements: DataFrame) -> DataFrame:
    """Return candidate pairs of similarly sized sets that share a prefix element."""
    n_tiles = F.ceil(F.col("n_sets") / _TILE)
    tiled = prefix_elements.select(
        "element",
        F.pmod(F.xxhash64("set"), n_tiles),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)),
        "set",
        "size",
        "least",
    )
    left = tiled.toDF("element", "row", "column", "set_a", "size_a", "least")
    right = tiled.drop("least").toDF("element", "column", "row", "set_b", "size_b")
    has_similar_size = F.least("size_a", "size_b") / F.greatest(
        "size_a", "size_b"
    ) >= F.col("least")
    return (
        left.join(right, ["element", "row", "column"])
        .filter(
            F.expr("set_a < set_b AND (set_a.is_own OR set_b.is_own)")
            & has_similar_size
        )
        .select("set_a", "set_b", "least")
        .distinct()
    )


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of the original sets, partitioned by tile."""
    tile = F.pmod(F.xxhash64("set"), F.ceil(F.col("n_equals") / _TILE)).alias("tile")
    tiles = sets.groupBy("leader", tile).agg(F.collect_list("set"))
    return (
        pairs.join(tiles.toDF("set_a", "tile_a", "sets_a"), "set_a")
        .join(tiles.toDF("set_b", "tile_b", "sets_b"), "set_b")
        .repartition("set_a", "tile_a", "set_b", "tile_b")
        .withColumn("a", F.explode("sets_a"))
        .withColumn("b", F.explode("sets_b"))
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("set_a"),
            F.greatest("a", "b").alias("set_b"),
            "similarity",
        )
    )
