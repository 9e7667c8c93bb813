"""Test the external shuffle for lossless round trips, balanced shards and reproducible random order."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from capstrata.llm.sharding import fisher_yates, stream_shard, write_shuffled_shards
from tests.llm.corpus import make_documents_df, sort_rows, random_text, table


def assert_balanced_and_contiguous(records, n_shards):
    slots_by_shard = defaultdict(list)
    for record in records:
        slots_by_shard[record.shard].append(record.slot)
    assert slots_by_shard.keys() <= set(range(n_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def collect_ordered_doc_ids(shards):
    return [
        row.doc_id
        for row in sorted(shards.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates(4, seed, bucket))
        for seed in range(80)
        for bucket in range(60)
    )
    # 49.7 is the chi-squared critical value for 23 degrees of freedom at p = 0.001.
    assert (
        len(permutation_counts) == 24
        and sum((count - 200) ** 2 / 200 for count in permutation_counts.values())
        < 49.7
    )
    assert [fisher_yates(size, 0, 0).tolist() for size in (0, 1)] == [[], [0]]


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    docs_df = make_documents_df(spark, [random_text(n, 5) for n in range(1003)])

    def write_shards(name, df, seed):
        return write_shuffled_shards(
            df, str(tmp_path / name), 4, seed, bucket_bytes=40_000
        )

    shards = write_shards("first", docs_df, 1)
    order = collect_ordered_doc_ids(shards)
    reseeded_order = collect_ordered_doc_ids(write_shards("reseeded", docs_df, 2))
    assert_balanced_and_contiguous(shards.collect(), 4)
    assert order == collect_ordered_doc_ids(
        write_shards("again", docs_df.repartition(7), 1)
    ) and sorted(order) == list(range(1003))
    assert (
        abs(np.corrcoef([range(1003), order, reseeded_order]) - np.eye(3)).max() < 0.11
    )

    folder = str(tmp_path / "first")
    assert [
        record["doc_id"] for shard in range(4) for record in stream_shard(folder, shard)
    ] == order
    assert [
        record["doc_id"] for record in stream_shard(folder, 0, first_slot=170)
    ] == order[170:251]


def test_heavily_duplicated_row_does_not_skew_buckets(spark, tmp_path):
    docs_df = table(
        spark,
        [(n, random_text(n, 5)) for n in range(1, 2001)] + [(0, "the same")] * 1000,
    )
    records = write_shuffled_shards(
        docs_df, str(tmp_path / "shards"), 1, bucket_bytes=110_000
    ).collect()
    assert_balanced_and_contiguous(records, 1)
    buckets = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in Path(tmp_path).rglob("*.parquet")
    ]
    assert len(buckets) >= 8 and max(map(len, buckets)) < 1.25 * 3000 / len(buckets)
    assert sum(ids.count(0) for ids in buckets) == 1000 and all(
        0.2 < ids.count(0) / len(ids) < 0.47 for ids in buckets
    )


def test_edge_case_rows_round_trip_and_extra_shards_are_empty(odd_docs, tmp_path):
    folder = str(tmp_path / "shards")
    records = write_shuffled_shards(odd_docs, folder, 20).collect()
    assert_balanced_and_contiguous(records, 20)
    restored = (
        (row.doc_id, row.text, *json.loads(row.meta).values()) for row in records
    )
    assert sort_rows(restored) == sort_rows(odd_docs.collect())
    assert sum(len(list(stream_shard(folder, shard))) for shard in range(20)) == len(
        records
    )


def test_handles_empty_input_minimal_schema_and_invalid_arguments(no_docs, tmp_path):
    assert (
        write_shuffled_shards(
            no_docs.select("doc_id", "text"), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )
    assert list(stream_shard(str(tmp_path / "shards"), 0)) == []
    with pytest.raises(FileNotFoundError):
        next(stream_shard(str(tmp_path), 0))
    with pytest.raises(ValueError, match="shard"):
        write_shuffled_shards(no_docs, str(tmp_path / "none"), 0)
