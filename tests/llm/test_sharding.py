"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from trayline.llm.sharding import assign_shards, write_shards

SOURCES = ["hot"] * 3000 + ["mid"] * 1201 + [None] * 480 + ["rare"] * 24
ROWS = [(n, "text", "en", source) for n, source in enumerate(SOURCES)]


def assert_shards_balanced_and_contiguous(rows, shard_count):
    slots = [
        sorted(row.slot for row in rows if row.shard == n) for n in range(shard_count)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_preserve_source_distribution(spark):
    sharded_df = assign_shards(documents(spark, ROWS), 24)
    rows = sharded_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    assert_shards_balanced_and_contiguous(rows, 24)
    counts = Counter((row.source, row.shard) for row in rows)
    for source, size in Counter(SOURCES).items():
        assert all(abs(counts[source, shard] - size / 24) <= 2 for shard in range(24))
    assert "SinglePartition" not in get_physical_plan(sharded_df)


def test_assignment_depends_on_seed_not_partitioning(spark, configure):
    def collect_assignments(rows, seed):
        return set(assign_shards(documents(spark, rows), 7, seed).collect())

    baseline = collect_assignments(ROWS, seed=1)
    configure({"spark.sql.shuffle.partitions": "19"})
    assert collect_assignments(ROWS[::-1], seed=1) == baseline
    assert len(collect_assignments(ROWS, seed=2) & baseline) < 50


@pytest.mark.parametrize("shard_count", [1, 4, 24])
def test_assigns_slot_to_every_edge_case_row(spark, shard_count):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_documents())),
        shard_count,
    )
    rows = sharded_df.collect()
    assert len(rows) == len(make_edge_case_documents())
    assert_shards_balanced_and_contiguous(rows, shard_count)
    assert_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS[:300]), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))
