"""Test the generic operators against brute-force implementations on random data with a hot key."""

import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import slow_ways
from tests.comparing import assert_same_rows
from trayline.operators import edit_distance, ordered
from trayline.operators.baskets import frequent_pairs
from trayline.operators.clustering import ConvergenceError, k_means, nearest_centroid
from trayline.operators.components import connected_components
from trayline.operators.histograms import with_median, with_percentile
from trayline.operators.joins import flag_matches, join_children
from trayline.operators.keyed import first_per_key
from trayline.operators.sampling import stratified_sample
from trayline.operators.substrings import substring_join
from trayline.operators.timelines import forward_fill, merge_sessions, slot_start


@pytest.fixture
def random():
    return Random(5)


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_first_per_key_keeps_first_row_including_nulls(spark):
    rows = [("a", 2, 7), ("a", 1, None), (None, 3, 9)]
    df = spark.createDataFrame(rows, "key string, seq int, value int")
    assert_same_rows(first_per_key(df, ["key"], "seq").collect(), rows[1:])


def test_join_helpers_preserve_left_rows_and_do_not_match_null_keys(spark):
    parents_df = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    children_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d")], ["id", "child"]
    )
    expected = parents_df.join(children_df, "id", "left").collect()
    assert_same_rows(join_children(parents_df, children_df, "id").collect(), expected)
    flagged_df = flag_matches(parents_df, children_df, ["id"], "found")
    assert_same_rows(flagged_df.collect(), [(1, True), (2, False), (None, False)])


@pytest.mark.parametrize("most_rows", ["3", "1000"])
def test_preceding_aggregates_match_reference_loop(spark, configure, random, most_rows):
    configure({ordered.GROUP_ROWS_SETTING: most_rows})
    # Consecutive values this large are equal as floats, and the gaps between the ranges are huge.
    seqs = [
        base + offset for base in (-(2**63), 0, 2**63 - 200) for offset in range(120)
    ]
    keys = ["hot"] * 12 + [None] * 3 + list("abcdefghijklmno")
    rows = [
        (random.choice(keys), seq, random.choice([None, None, 1, 5, -2]))
        for seq in seqs
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, seq, value in rows:
        preceding = values_by_key[key]
        aggregates = (
            (preceding[0], preceding[-1], sum(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((key, seq, value, *aggregates))
        preceding += [value] if value is not None else []

    random.shuffle(rows)
    result_df = ordered.with_preceding_aggregates(
        spark.createDataFrame(rows, "key string, seq bigint, value bigint"),
        ["key"],
        "seq",
        first=ordered.first_non_null("value"),
        last=ordered.last_non_null("value"),
        total=ordered.total("value"),
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("most_rows", ["3", "1000"])
def test_concat_by_key_follows_sort_order(spark, configure, random, most_rows):
    configure({ordered.GROUP_ROWS_SETTING: most_rows})
    rows = [
        (random.choice(["hot"] * 20 + [None, *"abcdefg"]), n, f"#{n}")
        for n in range(-20, 80)
    ]
    expected = {
        key: "; ".join(row[2] for row in rows if row[0] == key) for key, _, _ in rows
    }
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, seq bigint, text string")
    assert (
        dict(ordered.concat_by_key(df, ["key"], "seq", "text", "; ").collect())
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_global_row_numbers_are_consecutive_and_follow_sort_order(spark, random, size):
    seqs = random.sample(range(-(10**15), 10**15), size)
    df = spark.createDataFrame([(seq,) for seq in seqs], "seq bigint").repartition(5)
    numbered_df = ordered.with_global_row_number(df, "seq", "id", after=2**40)
    expected = [
        (seq, row_number) for row_number, seq in enumerate(sorted(seqs), 2**40 + 1)
    ]
    assert sorted(numbered_df.collect()) == expected


def test_substring_join_finds_every_occurrence(spark, random):
    def generate_strings(count, max_length):
        lengths = (random.randint(0, max_length) for _ in range(count))
        return ["".join(random.choices("aab é🌳%", k=length)) for length in lengths]

    texts = generate_strings(80, 40)
    patterns = generate_strings(120, 6) + [
        text[random.randrange(4) :] for text in texts[:30]
    ]
    expected = [
        (text, pattern)
        for text in texts
        for pattern in filter(None, patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]
    patterns_df = make_text_df(spark, [*patterns, None]).toDF("pattern")
    matches_df = substring_join(make_text_df(spark, [*texts, None]), patterns_df)
    assert_same_rows(matches_df.select("text", "pattern").collect(), expected)


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize(
    "chunk_budget", [0, 0.02, 1000], ids=["patterns", "both", "chunks"]
)
def test_nearest_matches_and_similarity_components_match_brute_force(
    spark, random, monkeypatch, max_edits, chunk_budget
):
    monkeypatch.setattr(edit_distance, "CANDIDATES_PER_PATTERN", chunk_budget)
    alphabet = "abé🌳 "

    def add_typos(text):
        for _ in range(random.randrange(3)):
            pos = random.randint(0, len(text))
            text = (
                text[:pos]
                + random.choice(["", *alphabet])
                + text[pos + random.randrange(2) :]
            )
        return text

    lengths = [0, 1, 3, 5, 8, 11, 12, 13, 20, 30, 63, 64, 65, 81]
    originals = ["".join(random.choices(alphabet, k=length)) for length in lengths]
    probes, targets = ([add_typos(text) for text in originals * 6] for _ in range(2))
    nearest = {}
    for probe, target, distance in slow_ways.find_pairs_within_distance(
        probes, targets, max_edits
    ):
        candidate = (probe, distance, targets.index(target))
        nearest[probe] = min(candidate, nearest.get(probe, candidate))
    ranked_df = spark.createDataFrame(
        [(text, rank) for rank, text in enumerate([*targets, None])]
    )
    result_df = edit_distance.find_nearest_matches(
        make_text_df(spark, [*probes, None]), ranked_df, max_edits
    )
    assert_same_rows(result_df.collect(), nearest.values())

    all_texts = probes + targets
    pairs = slow_ways.find_pairs_within_distance(all_texts, all_texts, max_edits)
    similar_pairs = {(left, right) for left, right, _ in pairs if left < right}
    edges = edit_distance.build_similarity_edges(
        make_text_df(spark, [*all_texts, None]), max_edits
    ).collect()
    assert set(edges) <= similar_pairs and slow_ways.components(
        edges
    ) == slow_ways.components(similar_pairs)
    if chunk_budget > 1:
        assert {pair for pair in similar_pairs if len(pair[0]) >= 12} <= set(edges)


def test_long_strings_are_compared_without_truncation(spark, random):
    text = "".join(random.choices("abcdef", k=20_000))
    near_match = "x" + text[:-1] + "y"
    non_match = text[:-3] + "xyz"
    edges_df = edit_distance.build_similarity_edges(
        make_text_df(spark, [text, near_match, non_match]), 2
    )
    assert edges_df.collect() == [(text, near_match)]


def test_connected_components_handles_long_paths_and_star_graphs(spark, random):
    edges = [*pairwise(range(120)), *((500, leaf) for leaf in range(501, 600))]
    edges += [tuple(random.sample(range(1000, 1100), 2)) for _ in range(50)]
    components = defaultdict(set)
    edges_df = spark.createDataFrame([*edges, (7000, 7000)])
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == set(
        slow_ways.components(edges).values()
    )
    assert all(component_id in members for component_id, members in components.items())


def test_quantiles_from_histograms_are_exact(spark, random):
    groups = {
        size: random.choices(range(-5, 40), k=size) for size in (1, 2, 3, 10, 100, 101)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    histogram_df = (
        spark.createDataFrame(rows, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    result_df = with_median(histogram_df, ["key"], "value", "mid")
    result_df = with_percentile(result_df, ["key"], "value", 99, "top")
    expected = [
        (
            size,
            float(statistics.median(values)),
            sorted(values)[-(-99 * size // 100) - 1],
        )
        for size, values in groups.items()
    ]
    assert_same_rows(
        result_df.select("key", "mid", "top").distinct().collect(), expected
    )


@pytest.mark.parametrize("shelf_size", [4, 1024])
def test_frequent_pairs_match_brute_force(spark, random, shelf_size):
    rows = [(random.randrange(150), random.randrange(12) ** 2 % 17) for _ in range(500)]
    rows += [
        (basket, item) for basket in range(-7, 0) for item in range(5, 60 - 3 * basket)
    ]
    rows += [(900, 900), (901, 901)]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a],
            count / item_counts[a] / (item_counts[b] / len(baskets)),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    result_df = frequent_pairs(spark.createDataFrame(rows), 5, shelf_size)
    assert_same_rows(result_df.collect(), expected)


def test_forward_fill_stops_at_next_value_or_max_age(spark):
    rows = [("a", date(2024, 4, day)) for day in (1, 3, 20)]
    series_df = spark.createDataFrame(rows, ["key", "day"])
    filled_rows = forward_fill(series_df, ["key"], "day", 2, "on").collect()
    source_days = {row.on.day: row.day.day for row in filled_rows}
    assert source_days == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 20: 20, 21: 20, 22: 20}


def test_session_gap_is_inclusive(spark):
    # Daylight saving time starts on this date: the Spark session time zone skips 02:00 to 03:00.
    start = datetime(2024, 3, 10, 1, 50)
    gap = timedelta(minutes=15)
    epsilon = timedelta(microseconds=1)
    timestamps = [start, start, start + gap, start + 2 * gap, start + 3 * gap + epsilon]
    events_df = spark.createDataFrame(
        [(1, timestamp, timestamp, 1) for timestamp in timestamps],
        "key int, first_at timestamp_ntz, last_at timestamp_ntz, events bigint",
    )
    expected = [(1, start, timestamps[3], 4), (1, timestamps[4], timestamps[4], 1)]
    assert sorted(merge_sessions(events_df, ["key"], gap).collect()) == expected
    hours_df = events_df.select(slot_start("first_at", timedelta(hours=1))).distinct()
    assert sorted(hours_df.collect()) == [
        (datetime(2024, 3, 10, hour),) for hour in (1, 2)
    ]


def test_stratified_sample_is_deterministic_uniform_and_weighted(spark):
    stratum = F.when(F.col("id") >= 10, F.col("id") % 40).alias("region")
    df = spark.range(20_000).select("id", stratum)

    def draw_sample(source_df, seed):
        return sorted(
            stratified_sample(source_df, ["region"], "id", 25, seed).collect()
        )

    sample = draw_sample(df, seed=1)
    assert sample == draw_sample(df.repartition(3), seed=1) != draw_sample(df, seed=2)
    assert Counter(row.region for row in sample) == {None: 10} | dict.fromkeys(
        range(40), 25
    )
    assert sum(row.weight for row in sample) == pytest.approx(20_000)
    assert all(
        190 < count < 320
        for count in Counter(row.id // 5000 for row in sample).values()
    )


def test_k_means_finds_small_clusters_regardless_of_partitioning(spark, random):
    cluster_sizes = {(0.1, 0.1): 600, (0.1, 0.9): 20, (0.5, 0.5): 20, (0.9, 0.2): 20}
    points = [
        (random.gauss(x, 0.02), random.gauss(y, 0.02))
        for (x, y), size in cluster_sizes.items()
        for _ in range(size)
    ]
    centroids = k_means(spark.createDataFrame(points), 4)
    assert {(round(x, 1), round(y, 1)) for x, y in centroids} == set(cluster_sizes)
    assert centroids == k_means(spark.createDataFrame(points[::-1]).repartition(3), 4)


@pytest.mark.parametrize("xs", [[0.5] * 3, [0.0, 0.0, 1.0], [0.0, 1e-5, 2e-5, 1.0]])
def test_k_means_uses_one_centroid_per_distinct_point_up_to_k(spark, xs):
    points_df = spark.createDataFrame([(x, 0.0) for x in xs], ["x", "y"])
    assignments_df = points_df.select(nearest_centroid("x", "y", k_means(points_df, 4)))
    assert {row[0] for row in assignments_df.collect()} == set(range(len(set(xs))))


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr("double(id * id)", "0d")
    with pytest.raises(ConvergenceError):
        k_means(points_df, 4, cells_per_side=1, max_passes=3)


def test_pattern_generation_skips_long_strings_sharing_prefix_with_short_string(
    spark, monkeypatch
):
    pattern_inputs = []
    original_with_patterns = edit_distance._with_patterns

    def spy_with_patterns(df, column, max_edits):
        pattern_inputs.extend(row[column] for row in df.collect())
        return original_with_patterns(df, column, max_edits)

    monkeypatch.setattr(edit_distance, "_with_patterns", spy_with_patterns)
    long_texts_df = spark.range(2000).select(
        F.concat(F.lit("star "), F.md5(F.col("id").cast("string")))
    )
    edges_df = edit_distance.build_similarity_edges(
        long_texts_df.union(make_text_df(spark, ["star", "stars"])), 2
    )
    assert edges_df.collect() == [("star", "stars")] and set(pattern_inputs) == {
        "star",
        "stars",
    }
