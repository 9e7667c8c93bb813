"""Test the corpus pipeline stages, from documents to token shards."""

from collections import Counter

import pytest

import corpus_pipeline
from capstrata.llm.token_shards import read_manifest, read_sequences
from capstrata.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, random_text, table
from tests.llm.test_token_shards import REFERENCE_TOKENIZER, read_stored_documents

BENCHMARK_ITEM = random_text(500, 30)
SYNTHETIC_ROWS = [
    *((n, random_text(n, 100), "en", f"source{n % 3}") for n in range(100, 130)),
    (130, apply_random_edits(random_text(100, 100), 1, 1), "en", "source0"),
    (131, f"{random_text(131, 60)} {BENCHMARK_ITEM}", "en", "source1"),
    (132, "漢字だけの文章", None, "source2"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = materialize(table(spark, EDGE_CASE_ROWS[:-2] + SYNTHETIC_ROWS))
    *filters, (_, write_shards) = corpus_pipeline.STAGES
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in filters:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert (
        {1, 2, 3, 5, 132}
        <= set(id_counts[0] - id_counts[1])
        <= {1, 2, 3, 4, 5, 6, 132, None}
    )
    assert id_counts[1] - id_counts[2] == {7: 1, 8: 1, 9: 1, 130: 1}
    assert id_counts[2] - id_counts[3] == {131: 1}
    assert (
        id_counts[4].keys() <= id_counts[3].keys()
        and min(id_counts[3].values()) < max(id_counts[4].values()) <= 3
    )

    index = write_shards(spark, docs_df, data_dir).collect()
    folder = index[0].folder
    end_token = read_manifest(folder).end_token
    sequences = list(read_sequences(folder))
    assert (
        sum((sequences[row.slot][: row.n_tokens] == end_token).sum() for row in index)
        == id_counts[4].total()
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == id_counts[4].keys()


def test_pipeline_does_not_truncate_long_texts(spark, data_dir):
    long_text = random_text(12, 200_000, 3_000)
    rows = [*SYNTHETIC_ROWS, (12, long_text, "en"), (13, f"{long_text} more", "en")]
    rows += [
        (14, f"{random_text(14, 200_000)} {BENCHMARK_ITEM}", "en"),
        (15, "x" * 20_000, None),
    ]
    table(spark, [row[:3] for row in rows]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    index = corpus_pipeline.run(spark, data_dir).collect()

    expected = [
        REFERENCE_TOKENIZER.encode_ordinary(text)
        for doc_id, text, *_ in rows
        if doc_id == 12 or 100 <= doc_id < 130
    ]
    assert sorted(read_stored_documents(index[0].folder, index)) == sorted(expected)


def test_empty_input_produces_no_sequences(spark, data_dir, no_docs):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
