"""Test that operators that persist or write data give identical results after task retries and leak no scratch tables."""

from pathlib import Path

import pytest

from capstrata.llm.importance import compute_bucket_log_ratios, rank_by_importance
from capstrata.llm.katz import score_documents, train_katz
from capstrata.llm.near_duplicates import find_near_duplicate_groups
from capstrata.llm.queries import TRAINING_TOKENIZER, get_tokenizer_path
from capstrata.llm.sharding import write_shuffled_shards
from capstrata.llm.token_shards import write_token_shards
from capstrata.scratch import get_scratch_root
from tests.compare import assert_same_rows
from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from tests.test_lost_work import fail_first_task_attempt


def deduplicate(docs, folder):
    return find_near_duplicate_groups(docs)


def model(docs, folder):
    return score_documents(docs, train_katz(docs, folder), waves=1)


def shard(docs, folder):
    return write_token_shards(
        docs,
        folder,
        get_tokenizer_path(TRAINING_TOKENIZER),
        128,
        sequences_per_shard=20,
    )


def resample(docs, folder):
    return rank_by_importance(
        docs, compute_bucket_log_ratios(docs, docs.filter("doc_id % 10 = 3"))
    )


def shuffle(docs, folder):
    return write_shuffled_shards(docs.union(docs), folder, 3, bucket_bytes=20_000)


@pytest.mark.parametrize(
    "job, tables_left",
    [(deduplicate, 1), (model, 1), (shard, 0), (resample, 1), (shuffle, 0)],
)
def test_task_retries_do_not_change_results(spark, tmp_path, job, tables_left):
    docs = make_documents_df(
        spark,
        [apply_random_edits(random_text(n % 10, 120), n, n % 3) for n in range(40)],
    )
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_tables = set(scratch_root.glob("capstrata/*"))
    baseline_df = job(docs, str(tmp_path / "steady"))
    assert len(set(scratch_root.glob("capstrata/*")) - existing_tables) == tables_left
    assert_same_rows(
        job(fail_first_task_attempt(docs), str(tmp_path / "shaky")), baseline_df
    )
