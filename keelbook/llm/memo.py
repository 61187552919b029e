"""Vectorised memoisation of expensive functions over Arrow arrays of byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelbook.llm.batches import flatten_bytes, compute_fast_hashes

_SLOTS_PER_ENTRY = 4
_BYTES_PER_ENTRY = 16


class FixedSizeCache:
    """A fixed-size cache that uses 56 bytes per entry and creates no per-key Python objects.

    Each key hashes to a slot that points to the latest entry stored there. Keys are compared in
    full, so a hash collision only costs a recomputation. The cache is cleared when it fills up.
    """

    def __init__(self, max_entries: int):
        self._slots = np.zeros(_SLOTS_PER_ENTRY * max_entries, np.int32)
        self._keys = _StringPool(max_entries)
        self._values = _StringPool(max_entries)

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the value for each key, calling `compute` on the cache misses.

        Keys and values must be binary arrays without nulls.
        """
        slots = (
            compute_fast_hashes(keys) * np.uint64(len(self._slots)) >> np.uint64(32)
        ).view(np.int64)
        entries = self._slots[slots]
        key_mismatch = pc.not_equal(self._keys.take(entries), keys).to_numpy(
            zero_copy_only=False
        )
        is_miss = key_mismatch | (entries == 0)
        values = self._values.take(entries)
        if is_miss.any():
            new_keys = keys.filter(is_miss)
            new_values = compute(new_keys)
            values = pc.replace_with_mask(values, is_miss, new_values)
            self._remember(slots[is_miss], new_keys, new_values)
        return values

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        first_index = self._keys.count
        if self._keys.extend(keys) and self._values.extend(values):
            self._slots[slots] = first_index + np.arange(len(keys))
        else:
            self._slots.fill(0)
            self._keys.count = self._values.count = 1


class _StringPool:
    """Byte strings stored contiguously in a fixed-size buffer. Index 0 is an empty sentinel."""

    def __init__(self, capacity: int):
        self.count = 1
        self._bounds = np.zeros(capacity + 2, np.int32)
        self._data = np.zeros(_BYTES_PER_ENTRY * capacity, np.uint8)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def extend(self, strings: pa.Array) -> bool:
        """Append the strings only if they all fit, and return whether they were appended."""
        data, offsets = flatten_bytes(strings)
        start = int(self._bounds[self.count])
        new_count = self.count + len(strings)
        if new_count >= len(self._bounds) or start + len(data) > len(self._data):
            return False
        self._data[start : start + len(data)] = data
        self._bounds[self.count : new_count + 1] = start + offsets
        self.count = new_count
        return True
