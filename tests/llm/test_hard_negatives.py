"""Test hard negative mining against a brute-force reference that scores all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from capstrata.llm.hard_negatives import (
    BlockSizes,
    Vectors,
    iter_blocks,
    mine_hard_negatives,
    quantize_vector,
    search_blocks,
    rank_candidates_by_bound,
    spherical_k_means,
)
from tests.llm.corpus import sort_rows
from tests.test_lost_work import fail_first_task_attempt

CONFLICTING_COLUMNS = (
    "block",
    "score",
    "rank",
    "cluster",
    "turn",
    "bands",
    "is_anchor",
    "anchor_id",
)


def expected_hard_negatives(rows, every):
    triplets = []
    for anchor_id, anchor, anchor_label in (row for row in rows if row[0] % every == 0):
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), id, label)
            for id, vector, label in rows
            if id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ][:10]
            triplets += [
                (anchor_id, positive_id, rank, id, positive_score, score)
                for rank, (score, id, _) in enumerate(negatives, 1)
            ]
    return sort_rows(triplets)


def collect_hard_negatives(df, every, vector=None, **block_sizes):
    vector = col("vector") if vector is None else vector
    is_anchor = col("vec_id") % every == 0
    return sort_rows(
        mine_hard_negatives(
            df, vector, col("label"), is_anchor, blocks=BlockSizes(**block_sizes)
        ).collect()
    )


def make_vectors_df(spark, rows, element_type="long"):
    df = spark.createDataFrame(
        rows, f"vec_id long, vector array<{element_type}>, label int"
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_vector_block(matrix):
    return pa.table(
        {
            "vec_id": range(len(matrix)),
            "label": [0] * len(matrix),
            "vector": matrix.tolist(),
        }
    )


def generate_clustered_vectors(n_rows, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 100, (12, 16))
    return (
        centroids[rng.integers(0, 12, n_rows)] + rng.normal(0, 8, (n_rows, 16))
    ).astype(np.int64)


def test_handles_ties_duplicates_and_label_skew_across_blocks_with_task_retries(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-3, 4, (600, 4)) * rng.choice([0, 1, 1, 1, 5], (600, 1))
    matrix[::3] = [2, 1, 0, -1]
    rows = list(
        zip(
            range(-300, 300),
            matrix.tolist(),
            rng.choice([0, 0, 0, 1, 2], 600).tolist(),
            strict=True,
        )
    )
    expected = expected_hard_negatives(rows, 10)
    assert any(row[4] == 0 for row in expected)
    assert (
        collect_hard_negatives(
            fail_first_task_attempt(make_vectors_df(spark, rows)),
            10,
            components=400,
            anchors=30,
            cluster_anchors=4,
        )
        == expected
    )


def test_clustered_vector_scores_are_exact_beyond_double_precision(spark):
    matrix = generate_clustered_vectors(1500, 1) * 400_001 + 1
    rows = [(n, vector, n % 7) for n, vector in enumerate(matrix.tolist())]
    expected = expected_hard_negatives(rows, 25)
    assert max(row[4] for row in expected) > 2**53
    assert (
        collect_hard_negatives(make_vectors_df(spark, rows), 25, cluster_anchors=5)
        == expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_member_scores_do_not_exceed_cluster_upper_bound(seed):
    matrix = generate_clustered_vectors(300, seed)
    matrix[:2] = 0
    vectors = Vectors(make_vector_block(matrix))
    clusters = spherical_k_means(vectors.directions(), 3 + 10 * seed)
    for cluster in np.unique(clusters):
        members = Vectors(make_vector_block(matrix[clusters == cluster]))
        order, bounds = rank_candidates_by_bound(members, vectors)
        assert (np.diff(bounds) <= 0).all()
        assert (
            members.exact @ matrix[order].T <= np.outer(members.norms, bounds)
        ).all()


@pytest.mark.parametrize("block_rows", [20_000, 3_000])
def test_search_terminates_early_on_clustered_vectors(monkeypatch, block_rows):
    matrix = generate_clustered_vectors(20_000, 2)
    recorded_scores = []
    original_scores = Vectors.scores
    anchors = make_vector_block(matrix[:240])
    band = {"positive_id": 0, "positive_score": 0, "low": -(2**63), "high": 2**63 - 1}
    anchors = anchors.append_column("bands", pa.array([[band]] * 240))
    anchors = anchors.append_column(
        "cluster", pa.array(spherical_k_means(Vectors(anchors).directions(), 12))
    )
    monkeypatch.setattr(
        Vectors,
        "scores",
        lambda *args: recorded_scores.append(original_scores(*args))
        or recorded_scores[-1],
    )

    batches = search_blocks(
        anchors,
        iter_blocks(make_vector_block(matrix).to_batches(700), block_rows),
        5,
        same_label=True,
    )
    actual = [
        np.column_stack([batch["anchor_id"], batch["score"]]) for batch in batches
    ]

    all_pairs = matrix[:240] @ matrix.T
    np.fill_diagonal(all_pairs, -1)
    expected = [
        [anchor, score]
        for anchor, top_scores in enumerate(np.sort(all_pairs)[:, -5:].tolist())
        for score in top_scores
    ]
    assert sorted(np.concatenate(actual).tolist()) == expected
    assert sum(scores.size for scores in recorded_scores) < 0.15 * all_pairs.size


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 50])
def test_iter_blocks_fills_blocks_and_preserves_all_rows(batch_rows):
    batches = [
        pa.record_batch({"n": pa.array([], pa.int64())}),
        *pa.table({"n": range(10)}).to_batches(batch_rows),
    ]
    assert [block["n"].to_pylist() for block in iter_blocks(batches, 4)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
    assert [len(block) for block in iter_blocks(batches, 5)] == [5, 5]


def test_broadcasts_respect_anchor_batch_limit(spark, monkeypatch):
    rows = [
        (n, vector, n % 3)
        for n, vector in enumerate(generate_clustered_vectors(50, 4).tolist())
    ]
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value)) or original_broadcast(value),
    )
    assert collect_hard_negatives(
        make_vectors_df(spark, rows), 1, components=30 * 16
    ) == expected_hard_negatives(rows, 1)
    assert broadcast_sizes == [30, 30, 20, 20]


def test_handles_edge_case_rows(spark):
    valid_rows = [(n, [(n % 5 + 1) / 8, -(n % 3) / 300], n % 2) for n in range(20)]
    valid_rows += [(20, [], 0), (21, [0.5], 1), (22, [0.25, 0.5, *[0.125] * 5_000], 0)]
    invalid_rows = [
        (30, None, 0),
        (32, [0.5, None], 0),
        (34, [float("nan"), 0.5], 1),
        (36, [0.5, float("-inf")], 1),
    ]
    invalid_rows += [
        (38, [0.5, 0.5], None),
        (None, [0.5, 0.5], 0),
        valid_rows[4],
        (6, [9.0, 9.0], 1),
    ]
    quantized_rows = [
        (id, [int(256 * x // 1) for x in vector], label)
        for id, vector, label in valid_rows
    ]
    df = make_vectors_df(spark, valid_rows + invalid_rows, "double")
    assert (
        collect_hard_negatives(df, 2, quantize_vector(col("vector")))
        == expected_hard_negatives(quantized_rows, 2)
        != []
    )


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        collect_hard_negatives(make_vectors_df(spark, []), 2)
        == collect_hard_negatives(make_vectors_df(spark, [(1, [1], 0), (3, [2], 1)]), 2)
        == []
    )


def test_dot_product_raises_on_int64_overflow():
    large_vectors = Vectors(make_vector_block(np.array([[2**32]])))
    with pytest.raises(OverflowError):
        large_vectors.scores(np.array([0]), large_vectors, np.array([0]))
