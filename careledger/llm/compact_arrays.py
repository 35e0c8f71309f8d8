"""Compressed serialization for NumPy arrays that are sent to executors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa


class CompressedArray:
    """Wraps an array so that it is compressed when pickled and unpickles as a bit-identical plain array.

    Broadcast variables are stored in pickled form on every executor's disk. The array is
    delta-encoded along the last axis, which gives small values for sorted keys and similar columns.
    """

    def __init__(self, array: np.ndarray):
        self._array = array

    def __reduce__(self) -> tuple:
        int_view = self._array.view(f"i{self._array.itemsize}")
        deltas = int_view.copy()
        deltas[..., 1:] -= int_view[..., :-1]
        planes = [
            pa.compress(plane.tobytes(), "zstd", asbytes=True)
            for plane in _byte_planes(deltas)
        ]
        return _decompress_array, (planes, self._array.shape, self._array.dtype)


def _decompress_array(
    planes: list[bytes], shape: tuple[int, ...], dtype: np.dtype
) -> np.ndarray:
    deltas = np.empty(shape, f"i{dtype.itemsize}")
    for plane, compressed in zip(_byte_planes(deltas), planes, strict=True):
        plane[:] = np.frombuffer(
            pa.decompress(compressed, len(plane), "zstd"), np.uint8
        )
    return np.cumsum(deltas, axis=-1, dtype=deltas.dtype, out=deltas).view(dtype)


def _byte_planes(array: np.ndarray) -> np.ndarray:
    """Return a byte-transposed view, in which plane ``i`` holds byte ``i`` of every row."""
    row_bytes = array.itemsize * math.prod(array.shape[1:])
    return array.view(np.uint8).reshape(len(array), row_bytes).T
