"""Tests that compressed arrays round-trip losslessly through pickle."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from careledger.llm.compact_arrays import CompressedArray

ARRAYS = {
    "no keys": np.empty(0, np.int64),
    "no rows": np.empty((0, 2), np.float32),
    "extreme keys": np.array([2**63 - 1, -(2**63), 0, -1, 7]),
    "odd floats": np.array(
        [[np.nan, -0.0], [-np.inf, np.inf], [1e-45, -3.5]], np.float32
    ),
    "strided": np.random.default_rng(1).normal(size=(3, 500)).T[::2],
}


@pytest.mark.parametrize("array", ARRAYS.values(), ids=ARRAYS)
def test_round_trip_is_lossless_and_does_not_mutate_input(array):
    original_bytes = array.tobytes()
    restored = pickle.loads(pickle.dumps(CompressedArray(array)))
    assert (restored.shape, restored.dtype) == (array.shape, array.dtype)
    assert restored.tobytes() == array.tobytes() == original_bytes
