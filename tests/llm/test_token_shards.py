"""Test the Feistel permutation and lossless round trips through token shards."""

import base64
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from capstrata.llm.queries import TRAINING_TOKENIZER, get_tokenizer_path
from capstrata.llm.token_shards import (
    SPLIT_PATTERN,
    feistel_permute,
    read_manifest,
    read_sequences,
    write_token_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

RANKS_PATH = get_tokenizer_path(TRAINING_TOKENIZER)
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "test",
    pat_str=SPLIT_PATTERN,
    mergeable_ranks={
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    },
    special_tokens={},
)


def read_stored_documents(folder, index):
    """Reassemble the sequences in stream order and return each document's token list."""
    sequences = list(read_sequences(folder))
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence for row in index)
        == list(range(len(sequences)))
    )
    assert all(zlib.crc32(sequences[row.slot]) == row.crc32 for row in index)
    sorted_index = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    end_positions = np.flatnonzero(stream == read_manifest(folder).end_token)
    return [
        doc_tokens[:-1].tolist()
        for doc_tokens in np.split(stream, end_positions + 1)[:-1]
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_network_is_invertible_permutation(size):
    slots = feistel_permute(np.arange(size), size, key=7)
    assert sorted(slots) == list(range(size))
    assert feistel_permute(slots, size, key=7, inverse=True).tolist() == list(
        range(size)
    )


def test_different_keys_produce_uncorrelated_permutations_on_large_domain():
    first, second = (feistel_permute(np.arange(5000), 10**13, key) for key in (1, 2))
    assert (
        first.max() < 10**13
        and abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.06
    )


def test_shards_have_fixed_stride_and_reads_resume_at_any_slot(spark, tmp_path):
    texts = [random_text(n, n % 50) for n in range(80)] + [
        "a  \n b  c's\t\td <|endoftext|> ©2025 　 e  "
    ]
    folder = str(tmp_path / "shards")
    index = write_token_shards(
        make_documents_df(spark, texts),
        folder,
        RANKS_PATH,
        64,
        sequences_per_shard=10,
        key=3,
    ).collect()
    assert sorted(read_stored_documents(folder, index)) == sorted(
        map(REFERENCE_TOKENIZER.encode_ordinary, texts)
    )
    file_sizes = [file.stat().st_size for file in sorted(Path(folder).glob("*.bin"))]
    assert set(file_sizes[:-1]) == {10 * 128} and sum(file_sizes) == len(index) * 128
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 10, row.slot % 10 * 128)
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(range(len(texts)))
    all_sequences = np.array(list(read_sequences(folder))).tolist()
    for slot in (1, 10, 27, len(index)):
        assert [
            sequence.tolist() for sequence in read_sequences(folder, slot)
        ] == all_sequences[slot:]
    repartitioned_df = make_documents_df(spark, texts).repartition(2)
    write_token_shards(
        repartitioned_df,
        f"{folder}-again",
        RANKS_PATH,
        64,
        sequences_per_shard=10,
        key=3,
        waves=3,
    )
    assert np.array(list(read_sequences(f"{folder}-again"))).tolist() == all_sequences
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, texts), folder, RANKS_PATH)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tmp_path):
    index = write_token_shards(odd_docs, str(tmp_path / "odd"), RANKS_PATH).collect()
    expected = sorted(
        REFERENCE_TOKENIZER.encode_ordinary(row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert sorted(read_stored_documents(str(tmp_path / "odd"), index)) == expected
    assert (
        write_token_shards(no_docs, str(tmp_path / "none"), RANKS_PATH).collect() == []
    )
    assert list(read_sequences(str(tmp_path / "none"))) == []
