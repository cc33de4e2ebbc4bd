"""Test shuffling into shards: write/read round trip, exact shard sizes and uniformity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from panelforge import limits
from panelforge.llm.sharding import (
    sample_communication_matrix,
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def assert_contiguous_slots(rows, shard_sizes: list[int]) -> None:
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_writes_each_row_once_and_preserves_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "a"),
        (None, "b"),
        (9, "long " * 100_000),
    ]
    docs_df = create_documents_df(spark, rows)
    write_shards(shuffle_into_shards(docs_df, 5), tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df.collect(), [3, 3, 2, 2, 2])
    before, after = (
        Counter(df.drop("shard", "slot").collect()) for df in (docs_df, written_df)
    )
    assert before == after


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def run_shuffle(partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set(limits.TASK_ROWS.key, 10**partitions)
        ids_df = session.range(0, 4000, 1, partitions).toDF("doc_id")
        return sorted(shuffle_into_shards(ids_df, 3, seed, group_rows=50).collect())

    rows = run_shuffle(2, seed=1)
    assert_contiguous_slots(rows, [1334, 1333, 1333])
    assert rows == run_shuffle(7, seed=1) != run_shuffle(2, seed=2)
    cell_counts = Counter(
        (row.doc_id // 500, row.shard, row.slot * 4 // 1334) for row in rows
    )
    chi_square = sum((count - 4000 / 96) ** 2 for count in cell_counts.values()) / (
        4000 / 96
    )
    assert len(cell_counts) == 96 and 40 < chi_square < 125


def test_positions_match_single_process_reference(spark):
    ids_df = spark.range(640).toDF("doc_id")
    source_expr = "int(pmod(xxhash64(7, doc_id), 64))"
    rank_expr = f"row_number() OVER (PARTITION BY {source_expr} ORDER BY xxhash64(7, 'source', doc_id))"
    ranked_df = ids_df.selectExpr(
        f"{source_expr} AS source", f"{rank_expr} AS rank", "doc_id"
    )
    rows = sorted(
        ranked_df.selectExpr(
            "*", "xxhash64(7, 'target', source, rank) AS again"
        ).collect()
    )

    source_sizes = np.bincount([row.source for row in rows], minlength=64)
    matrix = sorted(
        sample_communication_matrix(
            spark, source_sizes, np.full(64, 10), seed=7
        ).collect()
    )
    row_targets = np.concatenate(
        [np.repeat(targets, counts) for _, targets, counts in matrix]
    )
    shuffled_rows = sorted(
        (target, row.again, row.doc_id) for target, row in zip(row_targets, rows)
    )
    expected = [
        (doc_id, *divmod(position, 160))
        for position, (*_, doc_id) in enumerate(shuffled_rows)
    ]
    assert sorted(shuffle_into_shards(ids_df, 4, seed=7).collect()) == sorted(expected)


def test_multi_partition_source_counts_match_communication_matrix(spark):
    # With 192 partitions, each source spans three partitions and each of the 192 shards is one target.
    sharded_df = shuffle_into_shards(
        spark.range(1920).toDF("doc_id"), 192, seed=3, group_rows=10
    )
    transfer_counts = Counter(
        sharded_df.selectExpr("pmod(xxhash64(3, doc_id), 192) div 3", "shard").collect()
    )
    source_sizes = np.bincount(
        [source for source, _ in transfer_counts.elements()], minlength=64
    )
    matrix = sample_communication_matrix(
        spark, source_sizes, np.full(192, 10), seed=3
    ).collect()
    assert transfer_counts == {
        (source, target): count
        for source, *sparse_row in matrix
        for target, count in zip(*sparse_row)
    }


def test_shuffles_texts_once_and_non_broadcast_fallback_gives_same_positions(
    spark, set_conf
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('word ', id % 7) AS text"
    )
    broadcast_df = shuffle_into_shards(docs_df, 5, group_rows=20)
    plan = executed_plan(broadcast_df)
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1

    set_conf(limits.BROADCAST_BYTES.key, 0)
    fallback_df = shuffle_into_shards(docs_df, 5, group_rows=20)
    assert "Broadcast" not in executed_plan(fallback_df)
    assert sorted(broadcast_df.collect()) == sorted(fallback_df.collect())


@pytest.mark.parametrize(
    "key", ["id div 2", "if(id % 3 = 0, NULL, id)", "greatest(id, 1)"]
)
def test_duplicate_keys_get_unique_slots_regardless_of_run_boundaries(spark, key):
    input_df = spark.range(30_000).selectExpr(f"{key} AS lot", "id AS first")
    sharded_rows = shuffle_into_shards(input_df, 4, key=["lot"]).collect()
    assert_contiguous_slots(sharded_rows, [7500] * 4)
    assert sorted(row.first for row in sharded_rows) == list(range(30_000))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_contiguous_slots(
        shuffle_into_shards(
            create_documents_df(spark, [(1, ""), (2, "")]), 24
        ).collect(),
        [1, 1],
    )
    assert shuffle_into_shards(create_documents_df(spark, []), 24).collect() == []


def test_communication_matrix_preserves_marginals_for_large_counts(spark):
    source_sizes = np.arange(100) * 10**9
    target_sizes = np.array([0, 950, 4000]) * 10**9
    matrix = np.zeros((100, 3), np.int64)
    for source, targets, counts in sample_communication_matrix(
        spark, source_sizes, target_sizes, seed=0
    ).collect():
        matrix[source, targets] = counts
    assert matrix.sum(axis=1).tolist() == source_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == target_sizes.tolist()


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([5, 3, 2])
    draws = Counter(
        tuple(draw_without_replacement(rng, population_counts, 4))
        for _ in range(10_000)
    )
    for outcome, count in draws.items():
        expected = math.prod(map(math.comb, population_counts, outcome)) / math.comb(
            10, 4
        )
        assert count / 10_000 == pytest.approx(expected, abs=0.015)
