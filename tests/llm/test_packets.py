"""Test hash column serialization and lookup against plain Python."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capstrata.llm.packets import FAN_OUT, Routes, find, encode_packet, decode_packet

MAX_UINT64 = 2**64 - 1
# Values at either end of the uint64 range collide in one slot, which is rare with real hashes.
hashes = (
    st.integers(0, MAX_UINT64)
    | st.integers(0, 20)
    | st.integers(MAX_UINT64 - 20, MAX_UINT64)
)


@settings(deadline=None)
@given(st.sets(hashes), st.lists(hashes))
def test_find_matches_list_index(stored_keys, extra_keys):
    sorted_keys = sorted(stored_keys)
    lookup_keys = extra_keys + sorted_keys[::2] + [0, MAX_UINT64]
    found, indices = find(
        np.array(sorted_keys, np.uint64), np.array(lookup_keys, np.uint64)
    )
    assert found.tolist() == [key in stored_keys for key in lookup_keys]
    assert indices.tolist() == [
        sorted_keys.index(key) for key in lookup_keys if key in stored_keys
    ]


@settings(deadline=None)
@given(st.lists(hashes))
def test_packet_round_trips_sorted_and_unsorted_columns(values):
    columns = (
        np.array(values, np.uint64),
        np.array(sorted(set(values)), np.uint64),
        np.ones((3, len(values))),
    )
    decoded = decode_packet(encode_packet(0, 0, columns)["payload"][0])
    assert [column.tolist() for column in decoded] == [
        column.tolist() for column in columns
    ]


@pytest.mark.parametrize(
    ("n_shards", "legs"), [(1, 1), (50, 1), (2_500, 2), (100_000, 2), (8_000_000, 3)]
)
def test_packet_count_is_bounded_by_fan_out_for_any_shard_count(n_shards, legs):
    shards = np.random.default_rng(0).integers(0, n_shards, 100_000)
    routes = Routes.to(n_shards)
    (packets,) = routes.scatter(shards, 0, (shards,))
    assert len(routes.widths) == legs and len(packets["shard"]) <= FAN_OUT
    shard_payloads = zip(packets["shard"], packets["payload"], strict=True)
    offsets = np.concatenate(
        [
            decode_packet(payload)[0] - base_shard
            for base_shard, payload in shard_payloads
        ]
    )
    assert (
        len(offsets) == len(shards)
        and 0 <= offsets.min()
        and offsets.max() < routes.widths[0]
    )
