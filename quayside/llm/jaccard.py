"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Group documents with identical shingle sets into equivalence classes, one representative each.
2. Group similar classes into clusters of bounded size, identified by the ``family`` column.
3. Index the clusters' prefixes and probe the index with block skipping (see ``skip_index``).
4. Materialize full shingle sets only for clusters in a candidate pair. Member overlaps are derived
   from the overlaps of the clusters' anchors (see ``families``).

A link is an edge in the similarity graph: a pair that meets the threshold. A very large group of
near-duplicates is split into many clusters, which are compared pairwise across many tasks. Each
comparison emits link counts and a spanning forest, so the group's pairs are never materialized.
When link counts aren't needed, clusters known to be in the same connected component aren't compared.
Shingles are compared by 56-bit hash, and full sets by 128-bit hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.filesystem import HadoopPath
from quayside.llm.batches import (
    Batches,
    get_string_buffers,
    iter_chunks,
    batch_to_columns,
    document_id,
    map_batches,
    offsets_to_segment_ids,
    run_start_mask,
    sanitize_text,
)
from quayside.llm.families import ShingleCluster, cluster_key
from quayside.llm.shingles import SKETCH_BITS, Shingler, fit_shingler
from quayside.llm.skip_index import (
    SEGMENT_ENTRIES,
    find_candidate_pairs,
    min_overlap,
    prefix_length,
)
from quayside.operators.components import connected_components
from quayside.operators.lookup import LookupTable
from quayside.workspace import new_folder_path, materialize_table

CLUSTER_SIZE = 512

_CLUSTER_TOKENS = 1 << 19
_ROWS_PER_BATCH = 200_000
_MEMBER_FIELDS = ("digest", "doc_id", "checksum", "copies")


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``n_words`` words becomes a single shingle. A null or blank text has an empty shingle set and
    matches nothing. The threshold is inclusive.

    Duplicate rows match each other like any identical documents, and rows with the same id belong
    to the same component. A row with a null id can't be referenced, so it matches nothing and has a
    null component. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.

    ``family_size`` (the maximum cluster size), ``segment_entries`` and ``sketch_bits`` limit the
    work per step and never affect the result. The constructor runs the search eagerly and
    materializes it in the shared folder. When used as a context manager, the join deletes this data
    on exit, after which the results can no longer be read.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        *,
        family_size: int = CLUSTER_SIZE,
        segment_entries: int = SEGMENT_ENTRIES,
        sketch_bits: int = SKETCH_BITS,
    ):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold lies above 0 and up to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = docs.select(document_id(), sanitize_text()).withColumn(
            "checksum", F.xxhash64("text")
        )
        shingler = fit_shingler(texts, n_words, sketch_bits)

        self._folder = new_folder_path(docs.sparkSession, "jaccard")
        self._profiles = materialize_table(
            _profiles(texts, shingler, self._threshold), self._folder
        )
        self._families = materialize_table(
            _build_clusters(self._profiles, family_size), self._folder
        )
        entries = self._families.select("family", F.inline("entries"))
        cross_cluster_pairs = find_candidate_pairs(
            entries, self._threshold, self._folder, segment_entries
        )
        self_pairs = self._families.filter(F.size("members") > 1).select(
            "family", "family"
        )
        pairs = materialize_table(cross_cluster_pairs.union(self_pairs), self._folder)

        candidate_clusters = pairs.select(
            F.explode(F.array("left", "right")).alias("family")
        ).distinct()
        members = self._families.join(candidate_clusters, "family").select(
            "family", F.inline("members")
        )
        self._whole = materialize_table(
            _pack_cluster_sets(texts, members, shingler), self._folder
        )
        self._candidates = pairs

    def __enter__(self) -> JaccardJoin:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        HadoopPath(self._profiles.sparkSession, self._folder).delete()

    def components(self) -> DataFrame:
        """Return the connected component and link count of every input row.

        The output columns are ``doc_id``; ``n_shingles``, the size of the shingle set;
        ``component_id``, the minimum id in the component, including the row's own; ``class_id``,
        the minimum id with an identical set; and ``n_links``, the number of other rows it matches.
        """
        links = self._spanning_links(self._candidates)
        return self._describe_rows(links, _find_component_roots(links))

    def duplicates(self) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for the rows of ``components`` that have a link.

        The first pass compares each cluster with itself and with one candidate, sampled by hash to
        avoid skew toward a single cluster. This connects a dense group of near-duplicates in a
        linear number of comparisons. The second pass compares all remaining candidate pairs that
        could still change the result.
        """
        sampled_left = F.min_by("left", F.xxhash64("left", "right")).alias("left")
        sampled_pairs = self._candidates.groupBy(
            "right", F.col("left") == F.col("right")
        ).agg(sampled_left)
        initial_pairs = sampled_pairs.select("left", "right")
        links = self._spanning_links(initial_pairs)
        roots = _find_component_roots(links)
        unresolved_pairs = self._unsettled(
            self._candidates.subtract(initial_pairs), links, roots
        )
        if not unresolved_pairs.isEmpty():
            new_links = self._spanning_links(unresolved_pairs)
            links = links.union(new_links)
            roots = _find_component_roots(roots.union(new_links.select(*roots.columns)))
        components = self._describe_rows(links, roots)
        return components.filter("n_links > 0").select("doc_id", "component_id")

    def pairs(self) -> DataFrame:
        """Return all matching class pairs (``left_id`` <= ``right_id``) with their ``jaccard``.

        The ids correspond to ``class_id`` in ``components``. The number of pairs is quadratic in
        the size of a near-duplicate group, so prefer ``components`` unless you need the pairs.
        """
        threshold = self._threshold

        def emit_pairs(batches: Batches) -> Iterator[dict]:
            for row, similarity in _compare_cluster_pairs(batches, threshold):
                ids = [
                    _member_field_array(row[f"{side}_members"], "doc_id")
                    for side in ("left", "right")
                ]
                i, j = np.nonzero(similarity)
                yield {
                    "left_id": np.minimum(ids[0][i], ids[1][j]),
                    "right_id": np.maximum(ids[0][i], ids[1][j]),
                    "jaccard": similarity[i, j],
                }

        schema = "left_id bigint, right_id bigint, jaccard double"
        return map_batches(self._with_sets(self._candidates), emit_pairs, schema)

    def _describe_rows(self, links: DataFrame, roots: DataFrame) -> DataFrame:
        """Build the ``components`` output from ``links``, which may be incomplete."""
        members = self._families.select(F.inline("members"))
        classes = members.select("digest", F.col("doc_id").alias("class_id"), "copies")
        link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        classes = classes.join(link_counts, "digest", "left").join(
            roots, "class_id", "left"
        )
        linked_classes = classes.filter(
            "copies > 1 OR n_links IS NOT NULL OR root IS NOT NULL"
        )
        profiles = self._profiles.select("doc_id", "n_shingles", "digest")
        return (
            LookupTable(linked_classes, ["digest"])
            .attach(profiles, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "class_id", "doc_id").alias("component_id"),
                F.coalesce("class_id", "doc_id").alias("class_id"),
                F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias(
                    "n_links"
                ),
            )
        )

    def _unsettled(
        self, pairs: DataFrame, links: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Filter out cluster pairs whose members are all already linked into one component."""
        linked_classes = (
            links.select("digest", "class_id")
            .distinct()
            .join(roots, "class_id", "left")
        )
        linked_classes = linked_classes.select(
            "digest", F.coalesce("root", "class_id").alias("root")
        )
        members = self._whole.select(
            "family", F.explode("members.digest").alias("digest")
        )
        common_root = F.expr(
            "if(count(root) = count(*) AND min(root) = max(root), min(root), NULL)"
        )
        cluster_roots = (
            members.join(linked_classes, "digest", "left")
            .groupBy("family")
            .agg(common_root)
        )
        for side in ("left", "right"):
            pairs = pairs.join(cluster_roots.toDF(side, f"{side}_root"), side)
        unresolved_pairs = pairs.filter("(left_root = right_root) IS NOT TRUE").select(
            "left", "right"
        )
        return materialize_table(unresolved_pairs, self._folder)

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(
                self._whole.toDF(side, f"{side}_members", f"{side}_sets"), side
            )
        return pairs

    def _spanning_links(self, pairs: DataFrame) -> DataFrame:
        """Return link counts by class and local root (minimum reachable id), summed per task."""
        threshold = self._threshold

        def aggregate_links(batches: Batches) -> Iterator[dict]:
            link_counts: Counter[tuple] = Counter()
            for row, similarity in _compare_cluster_pairs(batches, threshold):
                _accumulate_link_counts(
                    link_counts,
                    row["left_members"],
                    row["right_members"],
                    similarity > 0,
                )
                if len(link_counts) >= _ROWS_PER_BATCH:
                    yield _link_counts_to_columns(link_counts)
                    link_counts.clear()
            if link_counts:
                yield _link_counts_to_columns(link_counts)

        schema = "digest binary, class_id bigint, root bigint, n_links bigint"
        return materialize_table(
            map_batches(self._with_sets(pairs), aggregate_links, schema), self._folder
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the minimum id in each connected component.

    Documents with no words or a null id are never treated as duplicates and are always kept. If
    several linked rows share the minimum id, the one with the lowest text hash is kept.
    """
    with JaccardJoin(docs, n_words, threshold) as join:
        by_id = join.duplicates().groupBy("doc_id")
        is_canonical = F.min("component_id") == F.col("doc_id")
        id_stats = by_id.agg(
            is_canonical.alias("is_first"), F.count("*").alias("n_rows")
        )
        duplicate_ids = id_stats.filter("NOT is_first OR n_rows > 1").drop("n_rows")
        lookup = LookupTable(
            duplicate_ids, ["doc_id"], any_repeated=F.bool_or("is_first")
        )

    keyed_docs = docs.select(document_id(), F.struct("*").alias("row"))
    flagged_docs = lookup.attach(keyed_docs, None, "left")
    deduplicated = flagged_docs.filter(F.col("is_first").isNull()).select("row")
    if lookup.totals["any_repeated"]:
        ties_by_id = flagged_docs.filter("is_first").groupBy("doc_id")
        deduplicated = deduplicated.union(
            ties_by_id.agg(F.min_by("row", F.xxhash64("row.text"))).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``class_id`` to its root, the minimum id in its connected component."""
    return connected_components(links.select("class_id", "root")).toDF(
        "class_id", "root"
    )


def _profiles(texts: DataFrame, shingler: Shingler, threshold: Fraction) -> DataFrame:
    """Compute each shingle set's size, digest, cluster key and prefix for the candidate search."""

    def profile_set(tokens: np.ndarray, has_id: bool) -> tuple:
        if not (len(tokens) and has_id):
            return len(tokens), None, None, None
        prefix = tokens[: prefix_length(len(tokens), threshold)]
        return (
            len(tokens),
            xxhash.xxh3_128_digest(tokens),
            cluster_key(tokens),
            prefix.tobytes(),
        )

    def profile_batches(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            has_id = chunk["doc_id"].is_valid().to_pylist()
            rows = map(profile_set, shingler.sets(chunk["text"]), has_id)
            column_names = ("n_shingles", "digest", "key", "prefix")
            yield batch_to_columns(chunk) | dict(zip(column_names, zip(*rows)))

    schema = (
        "doc_id bigint, checksum bigint,"
        " n_shingles bigint, digest binary, key bigint, prefix binary"
    )
    return map_batches(texts, profile_batches, schema)


def _build_clusters(profiles: DataFrame, max_cluster_size: int) -> DataFrame:
    """Return one row per cluster (``family``) with its ``members`` and prefix index ``entries``."""
    representative = F.min(
        F.struct("doc_id", "checksum", "n_shingles", "key", "prefix")
    )
    by_digest = profiles.filter(F.col("digest").isNotNull()).groupBy("digest")
    classes = by_digest.agg(representative.alias("first"), F.count("*").alias("copies"))
    classes = classes.select("digest", "copies", "first.*")
    sorted_classes = classes.repartitionByRange("key", "digest").sortWithinPartitions(
        "key", "n_shingles"
    )

    def assign_clusters(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            row_idx = np.arange(len(batch))
            rank = row_idx - np.maximum.accumulate(row_idx * run_start_mask(keys))
            is_cluster_start = run_start_mask(
                keys, rank // max_cluster_size, np.cumsum(sizes) // _CLUSTER_TOKENS
            )
            members = pa.StructArray.from_arrays(
                [batch[name] for name in _MEMBER_FIELDS], _MEMBER_FIELDS
            )
            cluster_offsets = np.append(row_idx[is_cluster_start], len(batch))
            yield {
                "family": batch["number"].filter(is_cluster_start),
                "members": pa.ListArray.from_arrays(cluster_offsets, members),
                "entries": _build_index_entries(
                    batch["prefix"], sizes, np.cumsum(is_cluster_start) - 1
                ),
            }

    schema = (
        "family bigint,"
        " members array<struct<digest binary, doc_id bigint, checksum bigint, copies bigint>>,"
        " entries array<struct<token bigint, size int, rest int>>"
    )
    # Nondeterministic ids are safe: they only need to be unique and are materialized before use.
    return map_batches(
        sorted_classes.withColumn("number", F.monotonically_increasing_id()),
        assign_clusters,
        schema,
    )


def _build_index_entries(
    prefixes: pa.Array, sizes: np.ndarray, cluster_ids: np.ndarray
) -> pa.Array:
    """Build one index entry per distinct prefix token in each cluster.

    Each entry holds the most permissive bounds across members: the minimum set ``size`` and the
    maximum number of remaining tokens (``rest``).
    """
    data, offsets = get_string_buffers(prefixes)
    tokens = data.view(np.int64)
    offsets = offsets // 8
    row_idx = offsets_to_segment_ids(offsets)
    n_remaining = sizes[row_idx] - (np.arange(len(tokens)) - offsets[row_idx])
    order = np.lexsort((tokens, cluster_ids[row_idx]))
    tokens = tokens[order]
    row_idx = row_idx[order]
    n_remaining = n_remaining[order]
    run_starts = np.flatnonzero(run_start_mask(cluster_ids[row_idx], tokens))
    min_sizes = np.minimum.reduceat(sizes[row_idx], run_starts)
    n_remaining = np.maximum.reduceat(n_remaining, run_starts)
    entries = pa.StructArray.from_arrays(
        [tokens[run_starts], min_sizes, n_remaining], ["token", "size", "rest"]
    )
    cluster_offsets = np.searchsorted(
        cluster_ids[row_idx[run_starts]], np.arange(cluster_ids[-1] + 2)
    )
    return pa.ListArray.from_arrays(cluster_offsets, entries)


def _pack_cluster_sets(
    texts: DataFrame, members: DataFrame, shingler: Shingler
) -> DataFrame:
    """Recompute the members' shingle sets from their text and pack each cluster into one row."""
    member_texts = LookupTable(members, ["doc_id", "checksum"]).attach(texts, None)

    def compute_shingle_sets(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            sets = [tokens.tobytes() for tokens in shingler.sets(chunk["text"])]
            yield {**batch_to_columns(chunk), "tokens": sets}

    def pack_clusters(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            clusters = (
                ShingleCluster.of(
                    [np.frombuffer(tokens, np.uint64) for tokens in sets.as_py()]
                )
                for sets in batch["sets"]
            )
            yield {
                **batch_to_columns(batch),
                "sets": [cluster.pack() for cluster in clusters],
            }

    member = F.struct("digest", "doc_id", "copies").alias("member")
    schema = member_texts.select(
        "family", member, F.lit(b"").alias("tokens")
    ).schema.toNullable()
    sets = map_batches(
        member_texts.select("family", member, "text"), compute_shingle_sets, schema
    )
    sets_by_cluster = sets.groupBy("family").agg(
        F.collect_set(F.struct("member", "tokens")).alias("all")
    )
    clusters = sets_by_cluster.selectExpr(
        "family", "all.member AS members", "all.tokens AS sets"
    )
    return map_batches(clusters, pack_clusters, clusters.schema.toNullable())


def _compare_cluster_pairs(
    batches: Batches, threshold: Fraction
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each cluster pair with its member similarity matrix, with zeros for non-matches."""
    for batch in batches:
        for row_idx in range(len(batch)):
            [row] = batch.slice(row_idx, 1).to_pylist()
            left = ShingleCluster.unpack(row["left_sets"])
            right = ShingleCluster.unpack(row["right_sets"])
            overlaps = left.overlaps(right)
            total_size = left.sizes[:, None] + right.sizes
            is_link = overlaps >= min_overlap(total_size, threshold)
            if row["left"] == row["right"]:
                is_link = np.triu(is_link, 1)
            yield row, is_link * overlaps / (total_size - overlaps)


def _accumulate_link_counts(
    link_counts: Counter, left: list[dict], right: list[dict], is_link: np.ndarray
) -> None:
    """Add each member's links to ``link_counts``, keyed by (digest, id, minimum reachable id)."""
    sentinel_id = np.iinfo(np.int64).max
    left_roots = _member_field_array(left, "doc_id")
    right_roots = _member_field_array(right, "doc_id")
    while (is_link & (left_roots[:, None] != right_roots)).any():
        left_roots = np.minimum(
            left_roots, np.where(is_link, right_roots, sentinel_id).min(1)
        )
        right_roots = np.minimum(
            right_roots, np.where(is_link.T, left_roots, sentinel_id).min(1)
        )
    n_links = np.concatenate(
        [
            is_link @ _member_field_array(right, "copies"),
            _member_field_array(left, "copies") @ is_link,
        ]
    )
    member_links = zip(
        left + right, n_links.tolist(), [*left_roots.tolist(), *right_roots.tolist()]
    )
    for member, count, root in member_links:
        if count:
            link_counts[member["digest"], member["doc_id"], root] += count


def _link_counts_to_columns(link_counts: Counter) -> dict:
    key_columns = dict(zip(("digest", "class_id", "root"), zip(*link_counts)))
    return key_columns | {"n_links": list(link_counts.values())}


def _member_field_array(members: list[dict], field_name: str) -> np.ndarray:
    return np.array([member[field_name] for member in members], np.int64)
