"""Shuffle billions of small records as compressed packets of NumPy columns.

The overhead of a Spark row exceeds the few bytes of an n-gram. Each task therefore packs all its
records for a shard into a single row, Spark shuffles these rows, and the shard decodes them one at a time.
With many shards, packets would shrink to single records. To avoid this, each task writes to a bounded
number of shard ranges, and relay stages merge the packets and repartition them into narrower ranges.
"""

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from capstrata.llm.arrays import lengths_to_offsets, find_run_starts
from capstrata.llm.tasks import Columns, map_partitions

PACKET_SCHEMA = "shard int, kind int, payload binary"

# Maximum number of packets a task produces from one batch of records.
FAN_OUT = 320

Records = tuple[np.ndarray, ...]
ShardHandler = Callable[[int, Iterator[tuple[int, Records]]], Iterable[Columns]]


def encode_packet(shard: int, kind: int, records: Records) -> Columns:
    """Serialize and compress ``records``, a tuple of arrays, into a single row.

    Sorted hash columns are delta-encoded and byte-shuffled, since the high bytes of the deltas are zero.
    """
    header, parts = [], []
    for column in records:
        is_delta_encoded = (
            column.dtype == np.uint64
            and column.ndim == 1
            and bool((column[1:] > column[:-1]).all())
        )
        header.append((column.dtype.str, column.shape, is_delta_encoded))
        parts.append(
            np.diff(column, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
            if is_delta_encoded
            else column
        )
    payload = b"".join(
        [json.dumps(header).encode(), b"\n", *(part.tobytes() for part in parts)]
    )
    return {
        "shard": [shard],
        "kind": [kind],
        "payload": [zstandard.compress(payload, 1)],
    }


def decode_packet(payload: bytes) -> Records:
    """Decompress and deserialize a packet's records."""
    stream = io.BytesIO(zstandard.decompress(payload))
    columns = []
    for dtype, shape, is_delta_encoded in json.loads(stream.readline()):
        raw = np.frombuffer(
            stream.read(np.dtype(dtype).itemsize * math.prod(shape)), np.uint8
        )
        column = (
            raw.reshape(8, -1).T.ravel().view(dtype).cumsum()
            if is_delta_encoded
            else raw.view(dtype)
        )
        columns.append(column.reshape(shape))
    return tuple(columns)


def joined(parts: Iterable[Records]) -> Records:
    """Concatenate the records of several packets."""
    return tuple(
        np.concatenate(columns, axis=-1) for columns in zip(*parts, strict=True)
    )


def merged(
    packets: Iterator[tuple[int, Records]], target_batch_size: int = 500_000
) -> Iterator[tuple[int, Records]]:
    """Merge consecutive packets of the same kind into batches that are efficient to process and fit in memory."""
    kind, buffer, n_buffered = None, [], 0
    for next_kind, records in packets:
        if buffer and (next_kind != kind or n_buffered >= target_batch_size):
            yield kind, joined(buffer)
            buffer, n_buffered = [], 0
        kind = next_kind
        buffer.append(records)
        n_buffered += records[0].shape[-1]
    if buffer:
        yield kind, joined(buffer)


@dataclass(frozen=True)
class Routes:
    """Multi-stage shuffle plan for ``n_shards`` shards. ``widths`` holds each stage's shards per range, ending at 1."""

    n_shards: int
    widths: tuple[int, ...]

    @classmethod
    def to(cls, n_shards: int) -> "Routes":
        """Build a plan with the fewest stages that ``FAN_OUT`` allows, using the same fan-out in each."""
        n_stages = max(math.ceil(math.log(n_shards, FAN_OUT)), 1)
        fan_out = math.ceil(n_shards ** (1 / n_stages))
        return cls(
            n_shards, tuple(fan_out**stage for stage in reversed(range(n_stages)))
        )

    def scatter(
        self, shards: np.ndarray, kind: int, records: Records
    ) -> Iterator[Columns]:
        """Partition records into first-stage packets by target shard. Each column's last axis indexes the records."""
        return _partition_into_packets(
            shards.astype(np.uint32), kind, records, self.widths[0]
        )

    def per_shard(
        self,
        packets: DataFrame,
        handler: ShardHandler,
        schema: str = PACKET_SCHEMA,
        at_home: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle packets to their shards and apply ``handler`` to each shard's (kind, records), sorted by kind.

        ``packets`` come from ``scatter``. Those in ``at_home`` already have their final shard and skip the relay stages.
        """
        for width, next_width in pairwise(self.widths):
            relay_partition = (
                col("shard") + pmod(xxhash64("payload"), lit(width))
            ).cast("int")
            packets = _map_packet_groups(
                packets.repartitionById(self.n_shards, relay_partition),
                partial(_forward_packets, next_width),
                PACKET_SCHEMA,
            )
        packets = packets if at_home is None else packets.unionByName(at_home)
        return _map_packet_groups(
            packets.repartitionById(self.n_shards, "shard"), handler, schema
        )


def _partition_into_packets(
    shards: np.ndarray, kind: int, records: Records, width: int
) -> Iterator[Columns]:
    """Build one packet per range of ``width`` shards. Records include their target shard until the final stage."""
    if not len(shards):
        return
    range_ids = shards // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    payload_columns = (*records, shards) if width > 1 else records
    range_ids, records = range_ids[order], [
        column.take(order, axis=-1) for column in payload_columns
    ]
    packets = [
        encode_packet(
            int(range_ids[start]) * width,
            kind,
            [column[..., start:stop] for column in records],
        )
        for start, stop in pairwise([*find_run_starts(range_ids), len(range_ids)])
    ]
    yield {name: [row[name][0] for row in packets] for name in packets[0]}


def _forward_packets(
    width: int, address: int, packets: Iterator[tuple[int, Records]]
) -> Iterator[Columns]:
    for kind, (*records, shards) in merged(packets):
        yield from _partition_into_packets(shards, kind, records, width)


def _map_packet_groups(
    packets: DataFrame, handler: ShardHandler, schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.select(["shard", "kind", "payload"]), strict=True)
        )
        for shard, group in groupby(rows, lambda row: row[0].as_py()):
            yield from handler(
                shard,
                (
                    (kind.as_py(), decode_packet(payload.as_buffer()))
                    for _, kind, payload in group
                ),
            )

    return map_partitions(
        packets.sortWithinPartitions("shard", "kind"), process_partition, schema
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> Records:
    """Return the sorted distinct keys and each column summed by key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(column.take(order, axis=-1), starts, axis=-1)
        for column in columns
    )


def find(sorted_hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in ascending ``sorted_hashes``, returning a match mask and the positions of the matches.

    Hashes are uniformly distributed, so their leading bits give an approximate position and linear
    probing takes only a step or two. This is much cheaper than building a hash table on every call.
    """
    n_bits = len(sorted_hashes).bit_length() + 1
    shift = np.uint64(64 - n_bits)
    bucket_offsets = lengths_to_offsets(
        np.bincount((sorted_hashes >> shift).view(np.int64), minlength=1 << n_bits)
    )
    padded = np.append(sorted_hashes, np.uint64(np.iinfo(np.uint64).max))
    positions = bucket_offsets[(keys >> shift).view(np.int64)]
    pending = np.flatnonzero(padded[positions] < keys)
    while len(pending):
        positions[pending] += 1
        pending = pending[padded[positions[pending]] < keys[pending]]
    found = (padded[positions] == keys) & (positions < len(sorted_hashes))
    return found, positions[found]
