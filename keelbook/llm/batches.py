"""NumPy and Arrow helpers for task code, which processes bounded slices to limit memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

MAX_BROADCAST_BYTES = 512 << 20
SLICE_BYTES = 2 << 20
# Byte map for `split_words` that splits on ASCII whitespace and leaves other bytes unchanged.
WHITE_SPACE_BYTE_MAP = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a model and return a getter for tasks to call.

    Each Python worker deserialises the model once, so anything it caches is reused by later tasks.
    Raises `ValueError` if the serialised model exceeds `MAX_BROADCAST_BYTES`.
    """
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(serialized)} bytes is too large to send to every executor"
        )
    broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def get_model() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]

    return get_model


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is under `limit`."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
        )
        yield from (
            slice(a, b) for a, b in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has about `max_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_bounded_slices(_get_byte_lengths(batch["text"]), max_bytes)
        )
        _release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, batches) groups from a stream sorted by `keys`, which must be non-null."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch[key].dictionary_encode().indices.to_numpy() for key in keys
            )
            for start, end in pairwise(
                [*find_run_starts(*key_codes).tolist(), len(batch)]
            ):
                yield batch[start:end]

    return groupby(
        split_by_key(), lambda rows: tuple(rows[key][0].as_py() for key in keys)
    )


def split_words(texts: pa.Array, byte_map: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offsets into it.

    `byte_map` is a translation table that normalises each byte, mapping delimiters to a space.
    Null texts have no words.
    """
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(byte_map), np.uint8)
    is_word_byte = normalized != ord(" ")
    is_word_start = np.append(True, ~is_word_byte)
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = normalized[is_word_byte]
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, whose `split` and `lower` are ASCII-only. Nulls become empty."""
    for rows in iter_bounded_slices(_get_byte_lengths(texts), SLICE_BYTES):
        yield from texts[rows].cast(pa.binary()).fill_null(b"").to_numpy(
            zero_copy_only=False
        )
    _release_memory()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values` between consecutive offsets."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compute_fast_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each string's length and its first and last eight bytes."""
    data, offsets = flatten_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = sizes.astype(np.uint64)
    byte_masks = _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    for positions in (starts, np.maximum(starts, offsets[1:] - 8)):
        hashes = (
            hashes * _HASH_MULTIPLIER + (uint64_view[positions] & byte_masks)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes >> np.uint64(32)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _get_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _release_memory() -> None:
    """Release unused pool memory, which a reused Python worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
