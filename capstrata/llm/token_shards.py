"""Binary shards of token IDs, stored in training order for sequential reads.

Documents are concatenated, each followed by an end token, and the stream is split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot* in the training order, and each shard
holds a contiguous range of slots. All sequences have the same stride, so resuming at a slot takes one seek.

The output directory contains ``shard-<n>.bin`` (raw little-endian token IDs), ``index`` (Parquet, one
row per sequence) and ``manifest.json``, which is written last.
"""

import base64
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from capstrata.filesystem import get_fs_and_path
from capstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from capstrata.llm.draws import draw_to_bucket, assign_random_draws
from capstrata.llm.folders import resolve_filesystem
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    get_shuffle_partitions,
    slice_batches,
    select_text_columns,
)
from capstrata.llm.words import map_chunks
from capstrata.scratch import (
    early_shuffle_cleanup,
    scratch_space,
    new_scoped_scratch_path,
)

# GPT-2's pre-tokenization pattern, which its rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_PREFIXED_WORD_PATTERN = r"^ [^\s\v\x{85}\pZ]+$"
_SLICE_BYTES = 4 << 20
_RANGE_BYTES = 128 << 20
_TOKENIZED_SCHEMA = (
    "partition int, position long, doc_id long, n_tokens long, tokens binary"
)
_FRAGMENT_SCHEMA = "shard int, slot long, start int, tokens binary, doc_ids array<long>"
_FEISTEL_ROUNDS = 6
_INDEX_SCHEMA = "slot long, sequence long, shard int, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. ``end_token`` also pads the single partial sequence."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def feistel_permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to ``indices`` without a lookup table.

    A Feistel network permutes a domain with an even bit width and fewer than four times ``size``
    values. Out-of-range results are permuted again until they fall within range (cycle-walking).
    """
    half_bits = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = splitmix64(
        splitmix64(np.array([key % 2**64], np.uint64))
        + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
    )
    results = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        results[pending] = right << half_bits | left
        pending = pending[results[pending] >= size]
    return results.astype(np.int64)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    ranks_file: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Tokenize ``docs`` with a ``tiktoken`` rank file, write the shards, and return the index.

    The index lists each sequence's ``slot``, ``sequence`` number in the stream, ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding), ``doc_ids`` and ``crc32``.
    Special-token strings are encoded as ordinary text. Null or empty text produces only the end token,
    duplicate rows are preserved, and an empty table produces a manifest and no shards. ``folder`` must
    be new or empty, and on a filesystem shared by all executors.

    ``key`` also seeds the document order in the stream, where duplicates are shuffled independently.
    The same rows and key therefore produce the same shards regardless of input partitioning.
    Shards are written in ``waves`` passes, so only a fraction of the tokens is shuffled at a time.
    """
    spark = docs.sparkSession
    filesystem, path = get_fs_and_path(spark, folder)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    folder = filesystem.makeQualified(path).toString()
    tokenizer = _Tokenizer(Path(ranks_file).read_bytes())
    with scratch_space(spark), early_shuffle_cleanup(spark):
        staging_path = new_scoped_scratch_path(spark)
        with scratch_space(spark):
            encoded_df = map_partitions(
                _shuffle_documents(select_text_columns(docs), key),
                tokenizer.encode,
                _TOKENIZED_SCHEMA,
            )
            encoded_df.write.parquet(staging_path, compression="zstd")
        tokenized_df = spark.read.schema(_TOKENIZED_SCHEMA).parquet(staging_path)
        tokens_per_partition = dict(
            sorted(tokenized_df.groupBy("partition").sum("n_tokens").collect())
        )
        partition_offsets = lengths_to_offsets(
            np.array(list(tokens_per_partition.values()), np.int64)
        ).tolist()
        manifest = Manifest(
            partition_offsets[-1],
            sequence_length,
            sequences_per_shard,
            tokenizer.dtype,
            tokenizer.end_token,
            key,
        )

        n_shards = -(-manifest.n_sequences // sequences_per_shard)
        shards_per_wave = max(-(-n_shards // waves), 1)
        for first_shard in range(0, max(n_shards, 1), shards_per_wave):
            wave_shards = range(first_shard, first_shard + shards_per_wave)
            split_partition = partial(
                _split_into_fragments,
                starts=dict(zip(tokens_per_partition, partition_offsets)),
                manifest=manifest,
                shards=wave_shards,
            )
            fragments_df = map_partitions(
                tokenized_df, split_partition, _FRAGMENT_SCHEMA
            ).repartitionById(shards_per_wave, "shard")
            index_df = map_partitions(
                fragments_df,
                partial(_write_shard, folder=folder, manifest=manifest),
                _INDEX_SCHEMA,
            )
            index_df.write.parquet(f"{folder}/index", "append")
    _write_atomically(
        folder, "manifest.json", json.dumps(asdict(manifest), indent=2).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_manifest(folder: str) -> Manifest:
    """Read the manifest from ``folder``. It exists only after all shards have been written."""
    filesystem, path = resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/manifest.json") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    manifest, (filesystem, path) = read_manifest(folder), resolve_filesystem(folder)
    while first_slot < manifest.n_sequences:
        shard, slot_offset = divmod(first_slot, manifest.sequences_per_shard)
        with filesystem.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(slot_offset * manifest.stride)
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)
        first_slot = (shard + 1) * manifest.sequences_per_shard


def _shuffle_documents(docs: DataFrame, key: int) -> DataFrame:
    """Shuffle documents by range-partitioning on random draws, so the order is independent of partition count."""
    draws = assign_random_draws(docs, octet_length("text") + 1, key)
    n_bytes = draws.sizes.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        -(-n_bytes // _RANGE_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    return draws.rows.repartitionById(
        n_partitions, draw_to_bucket(n_partitions)
    ).sortWithinPartitions("draw", "doc_id", "text")


class _Tokenizer:
    """Serializable tokenizer that ships a rank file to executors. The end token ID is the highest rank plus one."""

    def __init__(self, rank_lines: bytes):
        self.rank_lines = rank_lines
        self.end_token = max(map(int, rank_lines.split()[1::2])) + 1
        self.dtype = "<u2" if self.end_token < 1 << 16 else "<u4"

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Tokenize a partition's documents and record each one's offset in the partition's token stream."""
        fields = self.rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_byte_lengths = np.zeros(self.end_token, np.int64)
        itemsize = np.dtype(self.dtype).itemsize
        token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            # Space-prefixed words tokenize identically alone or concatenated, so encode them all in one call.
            chunks = chunks.cast(pa.large_string())
            is_prefixed_word = pc.match_substring_regex(
                chunks, _SPACE_PREFIXED_WORD_PATTERN
            )
            data, offsets = flatten_bytes(chunks.filter(is_prefixed_word))
            tokens = encoding.encode_to_numpy(data.decode(), disallowed_special=())
            token_offsets = np.searchsorted(
                lengths_to_offsets(token_byte_lengths[tokens]), offsets
            )
            encoded_others = [
                np.array(encoding.encode_ordinary(chunk), self.dtype).tobytes()
                for chunk in chunks.filter(pc.invert(is_prefixed_word)).to_pylist()
            ]
            encoded_words = to_binary_array(
                tokens.astype(self.dtype).tobytes(), token_offsets * itemsize
            )
            encoded_chunks = pa.concat_arrays(
                [pa.array(encoded_others, pa.large_binary()), encoded_words]
            )
            return encoded_chunks.take(
                pc.rank(is_prefixed_word, tiebreaker="first").to_numpy() - 1
            )

        position = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            data, offsets = flatten_bytes(map_chunks(batch["text"], encode_chunks))
            tokens = np.insert(
                np.frombuffer(data, self.dtype), offsets[1:] // itemsize, self.end_token
            )
            offsets = offsets // itemsize + np.arange(len(offsets))
            yield {
                "partition": np.full(len(batch), TaskContext.get().partitionId()),
                "position": position + offsets[:-1],
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "tokens": to_binary_array(tokens.tobytes(), offsets * itemsize),
            }
            position += len(tokens)


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
    starts: dict[int, int],
    manifest: Manifest,
    shards: range,
) -> Iterator[Columns]:
    """Split tokenized documents at sequence boundaries and yield the fragments that belong to ``shards``."""
    sequence_length = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    for batch in batches:
        positions = (
            np.array(
                [
                    starts[partition_id]
                    for partition_id in batch["partition"].to_pylist()
                ]
            )
            + batch["position"].to_numpy()
        )
        run_starts = find_run_starts(
            positions - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        )
        for start, stop in pairwise([*run_starts, len(batch)]):
            data, offsets = flatten_bytes(batch["tokens"][start:stop])
            position = positions[start]
            doc_starts = offsets // itemsize
            sequence_ids = np.arange(
                position // sequence_length,
                (position + doc_starts[-1] - 1) // sequence_length + 1,
            )
            boundaries = np.append(
                np.maximum(sequence_ids * sequence_length - position, 0), doc_starts[-1]
            )
            slots = feistel_permute(sequence_ids, manifest.n_sequences, manifest.key)
            shard_ids = slots // manifest.sequences_per_shard
            selected = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            first_doc = np.searchsorted(doc_starts, boundaries[selected], "right") - 1
            doc_counts = (
                np.searchsorted(doc_starts, boundaries[selected + 1]) - first_doc
            )
            yield {
                "shard": shard_ids[selected],
                "slot": slots[selected],
                "start": (position + boundaries[selected]) % sequence_length,
                "tokens": to_binary_array(data, boundaries * itemsize).take(selected),
                "doc_ids": to_list_array(
                    batch["doc_id"].take(start + concat_ranges(first_doc, doc_counts)),
                    doc_counts,
                ),
            }


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest
) -> Iterator[Columns]:
    """Assemble a partition's fragments into a single shard, write it, and yield its index rows."""
    if not (batches := list(batches)):
        return
    fragments = pa.Table.from_batches(batches).sort_by(
        [("slot", "ascending"), ("start", "ascending")]
    )
    shard = fragments["shard"][0].as_py()
    slots, slot_starts = np.unique(fragments["slot"].to_numpy(), return_index=True)
    slot_bounds = np.append(slot_starts, len(fragments))
    data, offsets = flatten_bytes(fragments["tokens"].combine_chunks())
    byte_lengths = np.diff(offsets[slot_bounds])
    end_token_bytes = np.array(manifest.end_token, manifest.dtype).tobytes()
    shortest_index = byte_lengths.argmin()
    n_tokens = byte_lengths // len(end_token_bytes)
    pad_offset = offsets[slot_bounds[shortest_index + 1]]
    padding = end_token_bytes * (manifest.sequence_length - n_tokens[shortest_index])
    sequences = np.frombuffer(
        data[:pad_offset] + padding + data[pad_offset:] if padding else data, np.uint8
    ).reshape(len(slots), -1)
    _write_atomically(folder, _shard_name(shard), sequences.ravel().data)
    doc_ids = fragments["doc_ids"].combine_chunks()
    yield {
        "slot": slots,
        "sequence": feistel_permute(
            slots, manifest.n_sequences, manifest.key, inverse=True
        ),
        "shard": np.full(len(slots), shard),
        "byte_offset": slots % manifest.sequences_per_shard * manifest.stride,
        "n_tokens": n_tokens,
        "doc_ids": to_list_array(
            doc_ids.flatten(), np.diff(doc_ids.offsets.to_numpy()[slot_bounds])
        ),
        "crc32": [zlib.crc32(sequence) for sequence in sequences],
    }


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _write_atomically(folder: str, name: str, data: bytes | memoryview) -> None:
    """Write to a unique temporary file and rename it, so failed or retried attempts leave no partial output file."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(data)
    filesystem.move(temp_path, f"{path}/{name}")
