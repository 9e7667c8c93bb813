"""Split a byte range of a JSON array on commas, without knowing the preceding bytes.

A range may start inside or outside a string, at any nesting depth. It is therefore scanned under both
assumptions, with depths relative to its start. In a valid array the commas between elements have the
minimum depth, so a range is split at each comma that is at the minimum depth so far. The totals of the
preceding ranges later determine which scan was correct and which splits are real element boundaries.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One scan's state at the start of a chunk: its ``depth``, the minimum comma depth so far (``level``) and the number
# of splits at that level (``cuts``). ``whole`` is true if the chunk both starts and ends at such a split.
# The last row of a range has no text and holds the range's totals.
_SCAN_STATE_TYPE = "struct<depth: long, level: long, cuts: long, whole: boolean>"
CHUNK_SCHEMA = (
    f"file_id long, start long, serial long, text binary, if_outside {_SCAN_STATE_TYPE}, if_inside {_SCAN_STATE_TYPE},"
    " n_bytes long, n_quotes long"
)

_NO_LEVEL = 1 << 60
_PLAIN, _QUOTE, _COMMA, _OPENS, _CLOSES = range(5)
_TOKEN_KIND_BY_CHAR = {
    '"': _QUOTE,
    ",": _COMMA,
    "[": _OPENS,
    "{": _OPENS,
    "]": _CLOSES,
    "}": _CLOSES,
}
_TOKEN_KIND_BY_BYTE = bytes(
    _TOKEN_KIND_BY_CHAR.get(chr(byte), _PLAIN) for byte in range(256)
)
_DEPTH_DELTAS = np.array([0, 0, 0, 1, -1], np.int8)
_STRING_ONLY_BYTE_MASK = bytes(
    byte not in b' \t\r\n"[]{},:+-.0123456789eEtruefalsenull' for byte in range(256)
)


def cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``CHUNK_SCHEMA`` rows from (file_id, start, field) rows: each range's comma-delimited fields, in order."""
    for (file_id, start), parts in groupby(
        _split_batches_by_range(batches), lambda part: part[0]
    ):
        splitter = _RangeSplitter(file_id, start)
        yield from (splitter.pieces(fields) for _, fields in parts)
        yield splitter.totals()


def _split_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    for batch in batches:
        file_ids = batch["file_id"].to_numpy()
        starts = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
            )
            + 1
        )
        for first, stop in pairwise([0, *boundaries, len(batch)] if len(batch) else []):
            yield (file_ids[first], starts[first]), batch["field"][first:stop]


class _ScanState:
    """State of one scan of a range. The arrays hold the state before the batch, then after each comma in it."""

    def __init__(self) -> None:
        self.is_possible = True
        self.depth, self.level, self.cuts, self.is_cut = (
            np.array([value]) for value in (0, _NO_LEVEL, 0, False)
        )

    def advance(
        self, depth_deltas: np.ndarray, is_unquoted: np.ndarray, commas: np.ndarray
    ) -> None:
        depth = self.depth[-1] + np.cumsum(depth_deltas * is_unquoted)[commas]
        is_unquoted = is_unquoted[commas]
        level = np.minimum.accumulate(
            np.append(self.level[-1], np.where(is_unquoted, depth, _NO_LEVEL))
        )
        is_split = is_unquoted & (depth == level[1:])
        n_splits = self.cuts[-1] + np.cumsum(is_split)
        n_deeper = np.maximum.accumulate(
            np.where(level[1:] < level[:-1], n_splits - 1, 0)
        )
        self.depth, self.level = np.append(self.depth[-1], depth), level
        self.cuts, self.is_cut = np.append(
            self.cuts[-1], n_splits - n_deeper
        ), np.append(self.is_cut[-1], is_split)

    def between(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        is_whole = (
            self.is_cut[first]
            & self.is_cut[last]
            & (self.level[first] == self.level[last])
        )
        columns = {
            "depth": self.depth[first],
            "level": self.level[first],
            "cuts": self.cuts[first],
            "whole": is_whole,
        }
        return pa.record_batch(columns).to_struct_array()


class _RangeSplitter:
    """Splits one range into chunks, batch by batch. Chunks also end at batch boundaries, so no text is buffered."""

    def __init__(self, file_id: int, start: int) -> None:
        self.file_id, self.start = file_id, start
        self.n_bytes = self.n_quotes = 0
        self.readings = _ScanState(), _ScanState()

    def pieces(self, fields: pa.Array) -> pa.RecordBatch:
        with_commas = pc.binary_join_element_wise(fields.cast(pa.binary()), b"", b",")
        _, offsets, data = with_commas.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(fields) + 1)
        self._read(
            data[: offsets[-1]]
            .to_pybytes()
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")
        )
        split_points = [
            np.flatnonzero(scan.is_cut) for scan in self.readings if scan.is_possible
        ]
        bounds = np.unique(np.concatenate([[0, len(fields)], *split_points]))
        texts = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets[bounds]), data]
        )
        range_offsets = self.n_bytes + offsets[bounds[:-1]].astype(np.int64)
        self.n_bytes += int(offsets[-1])
        nulls = pa.nulls(len(texts), pa.int64())
        return self._rows(
            range_offsets,
            pc.binary_slice(texts, 0, -1),
            bounds[:-1],
            bounds[1:],
            nulls,
            nulls,
        )

    def totals(self) -> pa.RecordBatch:
        end = np.array([-1])
        return self._rows(
            [self.n_bytes],
            pa.nulls(1, pa.binary()),
            end,
            end,
            [self.n_bytes],
            [self.n_quotes],
        )

    def _read(self, text: bytes) -> None:
        kinds = np.frombuffer(text.translate(_TOKEN_KIND_BY_BYTE), np.uint8)
        if all(scan.is_possible for scan in self.readings):
            # The wrong scan soon finds string-only bytes outside a string. Ruling it out avoids unnecessary splits.
            quotes = (
                self.n_quotes
                + np.cumsum(kinds == _QUOTE)[
                    np.frombuffer(text.translate(_STRING_ONLY_BYTE_MASK), bool)
                ]
            )
            for parity, scan in enumerate(self.readings):
                scan.is_possible = not (quotes % 2 == parity).any()
        tokens = kinds[kinds != _PLAIN]
        is_quote = tokens == _QUOTE
        depth_deltas = _DEPTH_DELTAS[tokens]
        commas = np.flatnonzero(tokens == _COMMA)
        is_odd = np.logical_xor.accumulate(is_quote) ^ bool(self.n_quotes % 2)
        for is_unquoted, scan in zip((~is_odd, is_odd), self.readings, strict=True):
            scan.advance(depth_deltas, is_unquoted, commas)
        self.n_quotes += int(np.count_nonzero(is_quote))

    def _rows(
        self,
        offsets,
        texts: pa.Array,
        first: np.ndarray,
        last: np.ndarray,
        n_bytes,
        n_quotes,
    ) -> pa.RecordBatch:
        if_outside, if_inside = (scan.between(first, last) for scan in self.readings)
        range_key = {
            "file_id": np.full(len(texts), self.file_id),
            "start": np.full(len(texts), self.start),
        }
        content = {
            "serial": offsets,
            "text": texts,
            "if_outside": if_outside,
            "if_inside": if_inside,
        }
        return pa.record_batch(
            {**range_key, **content, "n_bytes": n_bytes, "n_quotes": n_quotes}
        )
