"""Exact edit-distance similarity joins that avoid a cross join.

Uses Levenshtein distance: insertions, deletions and substitutions of single code points. Each probe
uses the cheaper of two strategies, so its cost is bounded however many similar strings there are.

*Rare chunks.* Split the probe into chunks. ``k`` edits affect at most ``k`` of them, so among any
``k + 1`` one appears intact in a matching target, shifted by at most ``k`` positions. Choosing the
rarest chunks avoids words that are common to all names (Qin et al., SIGMOD 2011).

*Patterns.* Two strings are within ``k`` edits if and only if both match a pattern with ``k``
wildcards, each matching zero or one character. A string has many patterns, but only the best-ranked
target per pattern is needed. Used for probes that are too short to chunk or have no rare chunks.
"""

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import (
    broadcast_or_shuffle,
    lookup_join,
    force_shuffle_join,
    union_all,
)
from trayline.operators.salting import find_hot_keys, salted_join
from trayline.session import materialize, get_parallelism

MIN_CHUNK_WIDTH = 4
MAX_CHUNKS = 16

# Approximate number of candidates that can be verified for the cost of shuffling one pattern.
CANDIDATES_PER_PATTERN = 50


def find_nearest_matches(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return each distinct ``probe`` with the ``distance`` and ``rank`` of its nearest target.

    ``probes`` has one string column; ``targets`` has a string and a rank. Ties go to the lowest
    rank. Both are read more than once. Probes with no target within ``max_edits`` are dropped.
    """
    ranked = (
        targets.toDF("target", "rank")
        .groupBy("target")
        .agg(F.min("rank").alias("rank"))
    )
    pairs = lookup_join(
        _find_similar_pairs(probes, ranked, max_edits),
        force_shuffle_join(ranked),
        ["target"],
    )
    distance = F.levenshtein("probe", "target", max_edits).alias("distance")
    nearest = pairs.groupBy("probe").agg(
        F.min(F.struct(distance, "rank")).alias("nearest")
    )
    return nearest.select("probe", "nearest.*")


def build_similarity_edges(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return enough similar pairs that any two strings within ``max_edits`` are joined by a path.

    ``texts`` has one string column and is read more than once.
    """
    targets = texts.toDF("target").distinct().withColumn("rank", F.col("target"))
    pairs = _find_similar_pairs(texts, targets, max_edits).filter(
        F.col("probe") != F.col("target")
    )
    return pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns)).distinct()


def _find_similar_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each ``probe`` with every matching ``target``, or the best-ranked one per pattern."""
    target_chunks = _explode_target_chunks(
        _repartition_for_explode(targets.select("target"), "target"), max_edits
    )
    probes = _repartition_for_explode(probes.toDF("probe").dropna().distinct(), "probe")
    probes = materialize(_with_rarest_chunks(probes, target_chunks, max_edits))

    pattern_count = F.pow(2 * F.length("probe"), max_edits) / factorial(max_edits)
    use_chunks = (F.size("chunks") > max_edits) & (
        F.col("candidates") <= pattern_count * CANDIDATES_PER_PATTERN
    )
    pairs = _match_by_chunk(probes.filter(use_chunks), target_chunks, max_edits)
    pattern_probes = probes.filter(~use_chunks)
    if pattern_probes.isEmpty():
        return pairs
    candidate_targets = _filter_candidate_targets(
        pattern_probes, targets, target_chunks, max_edits
    )
    ranked_candidates = targets.join(force_shuffle_join(candidate_targets), "target")
    return pairs.unionByName(
        _match_by_pattern(pattern_probes.select("probe"), ranked_candidates, max_edits)
    )


def _repartition_for_explode(texts: DataFrame, name: str) -> DataFrame:
    """Repartition to full parallelism, even for small inputs, since the rows will be exploded."""
    return texts.repartition(get_parallelism(texts.sparkSession), F.xxhash64(name))


def _sequence_around(center: Column, radius: int) -> Column:
    return F.sequence(center - radius, center + radius)


def _chunk_width(probe_length: Column) -> Column:
    return F.greatest(
        F.lit(MIN_CHUNK_WIDTH), F.ceil(probe_length / MAX_CHUNKS).cast("int")
    )


def _chunk_key(text: str, shift: Column) -> Column:
    """Return the join key of the chunk at ``slot`` and ``width``, or null if out of bounds."""
    start = F.col("slot") * F.col("width") + shift
    in_bounds = (start >= 0) & (start + F.col("width") <= F.length(text))
    return F.when(in_bounds, F.xxhash64("slot", F.substr(text, start + 1, "width")))


def _explode_slots() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(MAX_CHUNKS - 1)))


def _char_parity_mask(text: str) -> Column:
    """Return a bitmask with one bit per character class, set if that class has an odd count."""

    def toggle_bit(mask: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(char))
        return mask.bitwiseXOR(bit)

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), toggle_bit)


def _explode_target_chunks(targets: DataFrame, max_edits: int) -> DataFrame:
    """Explode each target into every chunk it could share with a probe within ``max_edits``."""
    widths = F.array_distinct(
        F.transform(_sequence_around(F.length("target"), max_edits), _chunk_width)
    )
    return (
        targets.withColumn("target_letters", _char_parity_mask("target"))
        .withColumn("width", F.explode(widths))
        .withColumn("slot", _explode_slots())
        .withColumn("shift", F.explode(_sequence_around(F.lit(0), max_edits)))
        .select(
            "target",
            "target_letters",
            _chunk_key("target", F.col("shift")).alias("chunk"),
        )
        .filter(F.col("chunk").isNotNull())
    )


def _with_rarest_chunks(
    probes: DataFrame, target_chunks: DataFrame, max_edits: int
) -> DataFrame:
    """Return each probe with its rarest ``chunks`` and the number of ``candidates`` they match."""
    probe_chunks = (
        probes.withColumn("width", _chunk_width(F.length("probe")))
        .withColumn("slot", _explode_slots())
        .select("probe", _chunk_key("probe", F.lit(0)).alias("chunk"))
    )
    chunk_counts = lookup_join(
        probe_chunks,
        force_shuffle_join(target_chunks.groupBy("chunk").count()),
        ["chunk"],
        "left",
    )
    entry = F.struct(F.coalesce("count", F.lit(0)).alias("targets"), "chunk")
    sorted_chunks = F.sort_array(
        F.collect_list(F.when(F.col("chunk").isNotNull(), entry))
    )
    rarest = chunk_counts.groupBy("probe").agg(
        F.slice(sorted_chunks, 1, max_edits + 1).alias("rarest")
    )
    candidate_count = F.aggregate(
        "rarest.targets", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return rarest.select(
        "probe",
        F.col("rarest.chunk").alias("chunks"),
        candidate_count.alias("candidates"),
    )


def _match_by_chunk(
    probes: DataFrame, target_chunks: DataFrame, max_edits: int
) -> DataFrame:
    probe_chunks = (
        _repartition_for_explode(probes, "probe")
        .withColumn("probe_letters", _char_parity_mask("probe"))
        .withColumn("chunk", F.explode("chunks"))
    )
    # An edit flips at most two bits, which prunes most candidates before the costly Levenshtein.
    mask_distance = F.bit_count(
        F.col("probe_letters").bitwiseXOR(F.col("target_letters"))
    )
    is_match = (mask_distance <= 2 * max_edits) & (
        F.levenshtein("probe", "target", max_edits) >= 0
    )
    hot_chunks = find_hot_keys(probe_chunks, ["chunk"])
    candidates = salted_join(
        probe_chunks, force_shuffle_join(target_chunks), ["chunk"], hot_chunks
    )
    return candidates.filter(is_match).select("probe", "target")


def _filter_candidate_targets(
    probes: DataFrame, targets: DataFrame, target_chunks: DataFrame, max_edits: int
) -> DataFrame:
    """Return targets within ``max_edits`` of a probe's length that share one of its rare chunks.

    Probes that are too short to chunk are matched on length alone.
    """
    lengths = probes.withColumn(
        "size", F.explode(_sequence_around(F.length("probe"), max_edits))
    )
    is_short = F.size("chunks") <= max_edits
    target_length = F.length("target")
    short_lengths = lengths.filter(is_short).select("size").distinct()
    chunks = (
        lengths.filter(~is_short)
        .select(F.explode("chunks").alias("chunk"), "size")
        .distinct()
    )
    chunks = broadcast_or_shuffle(chunks, lengths.count() * (max_edits + 1))
    chunk_matches = lookup_join(
        target_chunks.withColumn("size", target_length), chunks, ["chunk", "size"]
    )
    length_matches = lookup_join(
        targets.withColumn("size", target_length), F.broadcast(short_lengths), ["size"]
    )
    return (
        chunk_matches.select("target").union(length_matches.select("target")).distinct()
    )


def _match_by_pattern(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    keys = ["pattern_hash", "pattern"]
    target_patterns = _with_patterns(targets, "target", max_edits)
    best_targets = target_patterns.groupBy(*keys).agg(
        F.min_by("target", "rank").alias("target")
    )
    pairs = _with_patterns(probes, "probe", max_edits).join(
        force_shuffle_join(best_targets), keys
    )
    return pairs.select("probe", "target").distinct()


def _with_patterns(texts: DataFrame, name: str, max_edits: int) -> DataFrame:
    """Emit one row per matching ``pattern``, encoded as wildcard positions plus remaining text."""
    initial_cols = {"rest": F.col(name), "place": F.lit(1), "places": F.lit("")}
    levels = [_repartition_for_explode(texts, name).withColumns(initial_cols)]
    position = F.col("place")
    end = F.length("rest") + 1
    next_level_cols = {
        "rest": F.concat(
            F.left("rest", position - 1), F.substr("rest", position + F.col("taken"))
        ),
        "places": F.concat("places", position.cast("string"), F.lit(",")),
    }
    for _ in range(max_edits):
        # Wildcard positions are non-decreasing, so each combination is generated only once.
        with_positions = levels[-1].withColumn(
            "place", F.explode(F.sequence(position, end))
        )
        chars_consumed = F.explode(F.sequence(F.lit(0), (position < end).cast("int")))
        levels.append(
            with_positions.withColumn("taken", chars_consumed).withColumns(
                next_level_cols
            )
        )
    pattern = F.concat("places", F.lit(":"), "rest").alias("pattern")
    pattern_hash = F.xxhash64("places", "rest").alias("pattern_hash")
    return union_all(levels).select(*texts.columns, pattern, pattern_hash)
