"""Round-trip tests for packing and unpacking columns."""

import numpy as np
import pytest

from erario.llm.packed_columns import pack, unpack


@pytest.mark.parametrize("length", [0, 1, 2, 200_000])
def test_pack_unpack_round_trip_is_lossless(length):
    rng = np.random.default_rng(0)
    limits = np.iinfo(np.int64)
    hashes = rng.choice(rng.integers(limits.min, limits.max, 70_000), length)
    extremes = np.resize([limits.max, limits.min], length)
    small_ints = rng.integers(-5, 70_000, length)
    doubles = rng.normal(size=length).view(np.int64)
    columns = np.stack(
        [
            hashes,
            np.sort(hashes),
            extremes,
            np.sort(extremes),
            small_ints,
            doubles,
            np.zeros_like(small_ints),
        ]
    )
    assert np.array_equal(unpack(pack(*columns)), columns)
