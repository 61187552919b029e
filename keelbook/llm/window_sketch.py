"""A count-min sketch of word windows (n-grams), used to find candidate duplicate windows.

Each partition of the corpus builds a partial sketch of its own windows. Counters saturate at 2, and
only non-zero counters are stored, as a sorted array. An accurate sketch needs many cells per
window, so the merged sketch is too large for one machine and is never broadcast. It is aggregated
by cell range instead, and each partition receives one bit per counter it sent: whether that cell's
global count reached 2. Collisions can only overestimate a count, so there are no false negatives.

No ids, positions or words are shuffled, and a counter takes under two bytes. Each node merges at
most `fan_in` senders. With more partitions than that, counts are tree-aggregated and the bits are
propagated back down, so node memory and shuffled row size are both independent of corpus size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelbook.llm.batches import (
    WHITE_SPACE_BYTE_MAP,
    concat_ranges,
    compute_fast_hashes,
    find_run_starts,
    split_words,
)
from keelbook.llm.steps import settle

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A sender is a partition (`sender_range` 0) or a tree node. `cell_range` is the range being sent.
_ROUTING_FIELDS = dict.fromkeys(("sender", "sender_range", "cell_range"), pa.int64())
PARTIAL_SKETCH_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "n_counters": pa.int64(), "counters": pa.binary()}
)
_REPLIES_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "n_counters": pa.int64(), "reached_two": pa.binary()}
)


class HashedWindows:
    """Tokenized texts: their `words`, per-text word offsets (`bounds`) and window `hashes`."""

    def __init__(self, texts: pa.Array, size: int):
        self.size = size
        self.words, self.bounds = split_words(texts, WHITE_SPACE_BYTE_MAP)
        word_hashes = np.append(
            compute_fast_hashes(self.words), np.zeros(size, np.uint64)
        )
        rolling_hashes = np.zeros(len(self.words), np.uint64)
        for offset in range(size):
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
            rolling_hashes *= _HASH_MULTIPLIER
        self.hashes = rolling_hashes[self.starts()]

    def starts(self) -> np.ndarray:
        """Return the index of the first word of each window."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - self.size + 1, 0)
        )


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of `depth` rows by `2 ** width_bits` cells, and the shape of its aggregation tree.

    A counter is encoded as `cell << 1`, with the low bit set if its count has reached 2.
    """

    depth: int
    width_bits: int
    n_nodes: int = 1
    fan_in: int = 1024

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Build the sketch counters for the given window hashes."""
        return added(self._cells(hashes, row) << 1 for row in range(self.depth))

    def may_repeat(self, hashes: np.ndarray, repeated_cells: np.ndarray) -> np.ndarray:
        """Return the indices of windows whose cells are all in the sorted `repeated_cells`."""
        candidates = np.arange(len(hashes))
        padded_cells = np.append(repeated_cells, self._n_cells)
        for row in range(self.depth):
            cells = self._cells(hashes[candidates], row)
            candidates = candidates[
                padded_cells[np.searchsorted(padded_cells, cells)] == cells
            ]
        return candidates

    def pieces(
        self, counters: np.ndarray, sender: tuple[int, int], n_senders: int
    ) -> pa.Table:
        """Split one sender's counters into one `PARTIAL_SKETCH_SCHEMA` row per cell range."""
        n_ranges = -(-self.n_nodes // self.n_teams(n_senders))
        cell_ranges = (counters >> 1) // -(-self._n_cells // n_ranges)
        spans = pairwise([*find_run_starts(cell_ranges), len(counters)])
        rows = [
            (*sender, cell_ranges[lo], hi - lo, _pack_counters(counters[lo:hi]))
            for lo, hi in spans
        ]
        return pa.Table.from_pylist(
            [dict(zip(PARTIAL_SKETCH_SCHEMA.names, row)) for row in rows],
            PARTIAL_SKETCH_SCHEMA,
        )

    def n_teams(self, n_senders: int) -> int:
        """Return the number of sender groups, each of which is aggregated by its own nodes."""
        return max(1, -(-n_senders // self.fan_in))

    @property
    def _n_cells(self) -> int:
        return self.depth << self.width_bits

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        mixed = hashes
        for _ in range(row + 1):
            mixed = (mixed ^ mixed >> np.uint64(29)) * _HASH_MULTIPLIER
        return (mixed >> np.uint64(64 - self.width_bits)).view(
            np.int64
        ) | row << self.width_bits


def merge_partial_sketches(
    sketch: CountMinSketch, partials_df: DataFrame, n_senders: int
) -> DataFrame:
    """Merge all partial sketches and return a reply to each, for `get_repeated_cells` to decode."""
    n_groups = sketch.n_teams(n_senders)
    if n_groups == 1:

        def merge_and_reply(partials: pa.Table) -> pa.Table:
            sender_counters = _unpack_counters(partials)
            total = added(sender_counters)
            return _build_replies(partials, sender_counters, total[total & 1 == 1] >> 1)

        return partials_df.groupBy("cell_range").applyInArrow(
            merge_and_reply, from_arrow_schema(_REPLIES_SCHEMA)
        )

    def merge_group(node_key: tuple, partials: pa.Table) -> pa.Table:
        return sketch.pieces(
            added(_unpack_counters(partials)), [k.as_py() for k in node_key], n_groups
        )

    def propagate_replies(partials: pa.Table, replies: pa.Table) -> pa.Table:
        sender_counters = _unpack_counters(partials)
        return _build_replies(
            partials,
            sender_counters,
            get_repeated_cells(added(sender_counters), replies),
        )

    bucketed_df = settle(
        partials_df.withColumn("team", F.pmod(F.xxhash64("sender"), F.lit(n_groups)))
    )
    by_node = bucketed_df.groupBy("team", "cell_range")
    parent_replies_df = settle(
        merge_partial_sketches(
            sketch, by_node.applyInArrow(merge_group, partials_df.schema), n_groups
        )
    )
    return by_node.cogroup(
        parent_replies_df.groupBy("sender", "sender_range")
    ).applyInArrow(propagate_replies, from_arrow_schema(_REPLIES_SCHEMA))


def added(sketches: Iterable[np.ndarray]) -> np.ndarray:
    """Merge sketches into a single sketch of all their windows."""
    counters = np.concatenate([*sketches])
    counters.sort()
    is_last = np.ones(len(counters), bool)
    is_last[:-1] = counters[1:] ^ counters[:-1] > 1
    counters[1:] |= ~is_last[:-1]
    return counters[is_last]


def get_repeated_cells(counters: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the cells in one sender's counters whose global count reached 2."""
    rows = replies.sort_by("cell_range").to_pylist()
    bitmaps = (np.frombuffer(row["reached_two"], np.uint8) for row in rows)
    masks = (
        np.unpackbits(bitmap, count=row["n_counters"])
        for bitmap, row in zip(bitmaps, rows)
    )
    return counters[np.concatenate([np.zeros(0, np.uint8), *masks]).view(bool)] >> 1


def _build_replies(
    partials: pa.Table, sender_counters: list[np.ndarray], repeated_cells: np.ndarray
) -> pa.Table:
    padded_cells = np.append(repeated_cells, np.iinfo(np.int64).max)
    masks = (
        padded_cells[np.searchsorted(padded_cells, counters >> 1)] == counters >> 1
        for counters in sender_counters
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return partials.select(_REPLIES_SCHEMA.names[:-1]).append_column(
        "reached_two", bitmaps
    )


def _pack_counters(counters: np.ndarray) -> bytes:
    """Delta-encode and compress the counters, byte-shuffling them for a better compression ratio."""
    deltas = np.diff(counters, prepend=0).astype("<i8", copy=False)
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_counters(partials: pa.Table) -> list[np.ndarray]:
    payloads = zip(partials["counters"].to_pylist(), partials["n_counters"].to_pylist())
    byte_planes = (
        np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
        for data, n in payloads
    )
    return [
        planes.reshape(8, -1).T.ravel().view("<i8").cumsum() for planes in byte_planes
    ]
