"""Exact n-gram Jaccard similarity join using vertical partitioning, and near-duplicate grouping.

The shingle hash space is range-partitioned into *fragments*, and each document's shingle set is
split on the same boundaries. The overlap of two sets is computed per fragment, in separate tasks,
and summed per pair (Rong et al., "Fast and scalable distributed set similarity joins for big data
analytics", 2017).

Four optimisations reduce the number of candidate pairs without changing the connected components:

1. Documents with too many corpus-unique shingles to reach the threshold are filtered out.
2. Documents with identical shingle sets are deduplicated into one *node*.
3. Prefix and positional filtering: two sets can only match if their *prefixes* (rarest shingles)
   share a shingle early enough for the remainder to reach the required overlap (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008).
4. Candidates are verified in waves, skipping pairs that are already connected. The first wave
   compares each node with its most typical neighbour, so a group of n near duplicates costs about
   n comparisons instead of n^2.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trayline.llm.bloom import BloomFilter, bloom_left_join
from trayline.llm.corpus import (
    ROW,
    Census,
    pack_rows,
    row_tiebreaker,
    skewed_join,
    unpack_rows,
)
from trayline.llm.windows import WindowConfig, screen_for_repeats
from trayline.llm.workers import to_list_array, shuffle_cleanup, iter_text_blocks
from trayline.operators.components import connected_components
from trayline.operators.joins import lookup_join
from trayline.operators.salting import find_hot_keys, salted_join
from trayline.session import materialize

# Approximate factor by which the number of nodes compared per shingle grows with each wave.
WAVE_GROWTH = 32

_PROFILE_SCHEMA = "key bigint, doc_id {}, n_shingles bigint, digest binary, fragments array<array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Documents match if their Jaccard similarity is at least ``percent``%.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text
    is a single shingle. ``fragment_count`` only affects parallelism.
    """

    percent: int = 80
    shingle_words: int = 5
    fragment_count: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.fragment_count < 1:
            raise ValueError(
                "percent must be from 1 to 100, and fragment_count at least 1"
            )

    @property
    def windowing(self) -> WindowConfig:
        """The window configuration used to split texts into shingles."""
        return WindowConfig(self.shingle_words, fold_case=True, keep_short=True)


@dataclass(frozen=True)
class JoinResult:
    """Result of a similarity join, with exact duplicates grouped instead of listed as pairs.

    ``members`` holds each row's ``doc_id``, ``n_shingles`` and ``set_id``. If ids are unique,
    ``set_id`` is the smallest id with the same shingle set. ``links`` holds each matching pair
    (``set_id`` < ``other_set_id``) with its ``intersection`` size and ``jaccard`` similarity.
    """

    links: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and near-duplicate group ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all those ids are null. Null or empty texts have no shingles and never match.
    Repeated rows are duplicates of each other; rows that only share an id are separate documents.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """
    grouped = _group_near_duplicates(docs, Census.of(docs), similarity)
    component_id = F.when(F.isnull("head"), F.col("doc_id")).otherwise(
        F.col("head.doc_id")
    )
    return grouped.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``."""
    corpus_stats = Census.of(docs)
    grouped = _group_near_duplicates(docs, corpus_stats, similarity)
    is_representative = (F.col("key") == F.col("head.key")).alias("stays")
    keep_flags = materialize(
        grouped.filter("head is not null").select("key", is_representative).distinct()
    )

    key_filter = BloomFilter.of(keep_flags, "key", keep_flags.count())
    candidates, unique = key_filter.split(pack_rows(docs, key=corpus_stats.key), "key")
    retained = materialize(
        candidates.join(keep_flags, "key", "left").filter("stays is not false")
    )
    representatives = (
        retained.filter("stays")
        .groupBy("key")
        .agg(F.min_by(ROW, row_tiebreaker()).alias(ROW))
    )
    false_positives = retained.filter("stays is null")
    return (
        unpack_rows(unique)
        .union(unpack_rows(false_positives))
        .union(unpack_rows(representatives))
    )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JoinResult:
    """Return all matching pairs of distinct shingle sets, and the documents that have each set.

    Edge cases are handled as in ``near_duplicate_groups``. Prefer that function if only the groups
    are needed: n near duplicates produce up to n^2 pairs, all of which this join must output.
    """
    with shuffle_cleanup(docs.sparkSession):
        profiles = _build_profiles(docs, Census.of(docs), similarity)
        nodes = _build_nodes(profiles)
        prefix_index = materialize(_build_prefix_index(nodes, similarity.percent))
        scheduled = prefix_index.withColumns(
            {"component": F.col("node"), "is_due": F.col("is_waiting")}
        )
        links = _links(
            _scheduled_candidate_pairs(
                scheduled, find_hot_keys(prefix_index, ["shingle"])
            ),
            nodes,
            similarity,
        )
    members = _with_node_columns(profiles, nodes.select("digest", "node"))
    return JoinResult(
        links.toDF("set_id", "other_set_id", "intersection", "jaccard"),
        members.select(
            "doc_id", "n_shingles", F.coalesce("node", "key").alias("set_id")
        ),
    )


def _group_near_duplicates(
    docs: DataFrame, corpus_stats: Census, similarity: SimilarityConfig
) -> DataFrame:
    with shuffle_cleanup(docs.sparkSession):
        return _with_group_representative(
            _build_profiles(docs, corpus_stats, similarity), similarity
        )


def _build_profiles(
    docs: DataFrame, corpus_stats: Census, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each row's shingle count, plus its ``digest`` and ``fragments`` if it can match."""
    texts = docs.select(corpus_stats.key.alias("key"), "doc_id", "text")
    repeat_counts = screen_for_repeats(
        texts, similarity.windowing, corpus_stats.text_bytes
    )
    mostly_repeated = repeat_counts.filter(
        f"100 * repeated >= {similarity.percent} * bigint(windows)"
    )
    with_counts = bloom_left_join(texts, mostly_repeated.drop("windows"), "key")
    schema = _PROFILE_SCHEMA.format(texts.schema["doc_id"].dataType.simpleString())
    return materialize(
        with_counts.mapInArrow(partial(_profile_batches, similarity=similarity), schema)
    )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            yield _profile_block(batch[block], similarity)


def _profile_block(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    windows = similarity.windowing.cut(docs["text"])
    end_offsets = np.cumsum(np.bincount(windows.row, minlength=len(docs)))
    fragment_count = similarity.fragment_count
    boundaries = np.array(
        [(n << 64) // fragment_count for n in range(1, fragment_count)], np.uint64
    )

    sizes, digests, fragments = [], [], []
    repeat_counts = docs["repeated"].fill_null(0).to_numpy()
    for hashes, repeat_count in zip(
        np.split(windows.hashes(), end_offsets[:-1]), repeat_counts
    ):
        hashes.sort()
        shingles = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        max_overlap = len(shingles) - (len(hashes) - repeat_count)
        can_match = len(shingles) > 0 and 100 * max_overlap >= similarity.percent * len(
            shingles
        )
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles) if can_match else None)
        if can_match:
            fragments += np.split(
                shingles.view(np.int64), np.searchsorted(shingles, boundaries)
            )

    fragments_per_row = [0 if digest is None else fragment_count for digest in digests]
    return pa.record_batch(
        {
            "key": docs["key"],
            "doc_id": docs["doc_id"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "fragments": to_list_array(
                pa.array(fragments, pa.list_(pa.int64())), fragments_per_row
            ),
        }
    )


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set that can match, with its first member as ``head``."""
    member_order = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "key")
    by_digest = profiles.filter("digest is not null").groupBy("digest")
    return materialize(
        by_digest.agg(
            F.min("key").alias("node"),
            F.min(member_order).alias("head"),
            F.first("n_shingles").alias("size"),
            F.first("fragments").alias("fragments"),
        )
    )


def _with_node_columns(profiles: DataFrame, node_lookup: DataFrame) -> DataFrame:
    joined = skewed_join(profiles.filter("digest is not null"), node_lookup, ["digest"])
    return joined.unionByName(
        profiles.filter("digest is null"), allowMissingColumns=True
    )


def _with_group_representative(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``head``, the representative's ``doc_id`` and ``key``; null if the row cannot match."""
    nodes = _build_nodes(profiles)
    components = _find_components(nodes, similarity)
    members = materialize(
        _with_component_labels(nodes.select("node", "digest", "head"), components)
    )
    representatives = members.groupBy("component").agg(F.min("head").alias("head"))
    node_representatives = skewed_join(
        members.select("digest", "component"), representatives, ["component"]
    )
    return _with_node_columns(profiles, node_representatives.select("digest", "head"))


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one match."""
    prefix_index = materialize(_build_prefix_index(nodes, similarity.percent))
    hot_keys = find_hot_keys(prefix_index, ["shingle"])
    links = _links(_initial_candidate_pairs(prefix_index, hot_keys), nodes, similarity)
    components = connected_components(links.select("node", "other"))
    for wave in count(1):
        prefix_index = materialize(
            _unresolved_entries(
                _with_component_labels(prefix_index, components), wave, hot_keys
            )
        )
        if prefix_index.isEmpty():
            return components
        links = _links(
            _scheduled_candidate_pairs(prefix_index, hot_keys), nodes, similarity
        )
        if not links.isEmpty():
            components = connected_components(
                links.select("node", "other").union(components)
            )
        is_waiting = F.col("is_waiting") & ~F.col("is_due")
        prefix_index = prefix_index.select(
            "shingle", "node", "size", "reach", is_waiting.alias("is_waiting")
        )


def _build_prefix_index(nodes: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one entry per shared ``shingle`` in each node's prefix.

    ``reach`` is the size of the largest set the node can match, assuming this is the rarest shingle
    the two share. For the smaller set of a matching pair, ``reach >= size`` at that shingle. Such
    an entry is an *anchor*, flagged ``is_waiting`` until compared with the shingle's other entries.
    """
    postings = nodes.select(
        "node", "size", F.explode(F.flatten("fragments")).alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    with_counts = salted_join(
        postings, shared_shingles, ["shingle"], find_hot_keys(postings, ["shingle"])
    )
    ranked = with_counts.groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
            "rarest_first"
        ),
        F.count("*").alias("shared"),
        (F.sum("count") / F.col("size")).cast("float").alias("typicality"),
    )
    prefix_length = F.expr(
        f"int(greatest(shared - (size * {percent} + 99) div 100 + 1, 0))"
    )
    prefix = F.posexplode(F.slice("rarest_first", 1, prefix_length)).alias(
        "place", "shingle"
    )
    max_match_size = F.expr(f"(shared - place) * {100 + percent} div {percent} - size")
    return ranked.select("node", "size", "shared", "typicality", prefix).select(
        "shingle",
        "node",
        "size",
        "typicality",
        max_match_size.alias("reach"),
        (max_match_size >= F.col("size")).alias("is_waiting"),
    )


def _initial_candidate_pairs(prefix_index: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Pair each node with the anchor in its prefix whose shingles are most widely shared."""
    anchor = F.struct("typicality", "node", "size", "reach")
    best_anchors = (
        prefix_index.filter("is_waiting")
        .groupBy("shingle")
        .agg(F.max(anchor).alias("anchor"))
    )
    candidates = salted_join(prefix_index, best_anchors, ["shingle"], hot_keys)
    candidates = candidates.filter(
        _passes_size_filter("anchor") & (F.col("node") != F.col("anchor.node"))
    )
    return candidates.groupBy("node").agg(F.max("anchor")["node"].alias("other"))


def _unresolved_entries(
    prefix_index: DataFrame, wave: int, hot_keys: list[int]
) -> DataFrame:
    """Return entries whose shingle still spans multiple components and has pending anchors.

    ``is_due`` flags the anchors scheduled for this wave: a sample if there are many, otherwise all.
    """
    shingle_stats = prefix_index.groupBy("shingle").agg(
        F.count_if("is_waiting").alias("waiting"),
        (F.min("component") < F.max("component")).alias("is_split"),
    )
    unresolved_shingles = shingle_stats.filter("is_split and waiting > 0").drop(
        "is_split"
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(wave), "node"), 11) / float(
        1 << 53
    )
    is_due = F.col("is_waiting") & (
        uniform_hash * F.col("waiting") < float(WAVE_GROWTH**wave)
    )
    unresolved = salted_join(prefix_index, unresolved_shingles, ["shingle"], hot_keys)
    return unresolved.withColumn("is_due", is_due).drop("waiting")


def _scheduled_candidate_pairs(
    prefix_index: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Pair each node with the scheduled anchors in other components that it could match.

    Entries are joined to per-component size bounds first, so no intra-component pairs are built.
    """
    anchors = prefix_index.filter("is_due").select(
        "shingle",
        F.col("component").alias("camp"),
        F.struct("node", "size", "reach").alias("anchor"),
    )
    size_bounds = F.struct(
        F.min("anchor.size").alias("size"), F.max("anchor.reach").alias("reach")
    )
    component_bounds = anchors.groupBy("shingle", "camp").agg(
        size_bounds.alias("easiest")
    )
    probes = salted_join(prefix_index, component_bounds, ["shingle"], hot_keys)
    probes = probes.filter(
        (F.col("component") != F.col("camp")) & _passes_size_filter("easiest")
    )
    candidates = lookup_join(probes, anchors, ["shingle", "camp"]).filter(
        _passes_size_filter("anchor")
    )
    pair_cols = ("node", "anchor.node")
    return (
        candidates.select(F.least(*pair_cols), F.greatest(*pair_cols))
        .toDF("node", "other")
        .distinct()
    )


def _links(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose summed per-fragment overlaps meet the Jaccard threshold."""
    pairs = materialize(pairs)
    pair_count = pairs.count()
    if pair_count == 0:
        return pairs.selectExpr("node", "other", "0L AS overlap", "0D AS jaccard")
    endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
    candidate_nodes = BloomFilter.of(endpoints, "node", 2 * pair_count).passing(
        nodes, "node"
    )
    segments = candidate_nodes.select(
        "node", F.posexplode("fragments").alias("fragment", "shingles")
    )

    join_keys = ["other", "fragment"]
    fragment_ids = F.explode(F.sequence(F.lit(0), F.lit(similarity.fragment_count - 1)))
    hot_keys = find_hot_keys(pairs.withColumn("fragment", fragment_ids), join_keys)
    left_segments = skewed_join(pairs, segments, ["node"])
    segment_pairs = salted_join(
        left_segments, segments.toDF(*join_keys, "other_shingles"), join_keys, hot_keys
    )
    totals = segment_pairs.groupBy("node", "other").agg(
        F.sum(F.size(F.array_intersect("shingles", "other_shingles"))).alias("overlap"),
        F.sum(F.size("shingles") + F.size("other_shingles")).alias("sizes"),
    )
    jaccard = F.expr("overlap / (sizes - overlap)").alias("jaccard")
    matches = totals.filter(
        f"100 * overlap >= {similarity.percent} * (sizes - overlap)"
    )
    return materialize(matches.select("node", "other", "overlap", jaccard))


def _passes_size_filter(other_col: str) -> Column:
    return (F.col(other_col)["size"] <= F.col("reach")) & (
        F.col("size") <= F.col(other_col)["reach"]
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
