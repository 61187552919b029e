"""Near-duplicate detection using SimHash fingerprints and the pigeonhole principle.

Two fingerprints that differ in at most `d` bits agree in at least two of any `d + 2` blocks. The
distinct fingerprints are therefore self-joined on every pair of blocks, and candidate pairs are
verified by Hamming distance. Oversized buckets are neither truncated nor dropped: they are split
recursively in the same way, on the bits where members may still differ, until all are small.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelbook.llm.batches import iter_utf8_bytes
from keelbook.llm.documents import (
    DOCUMENT_KEY,
    filter_packed_rows,
    select_key_and_text,
    pack_rows,
)
from keelbook.llm.steps import settle, materialize_with_cleanup
from keelbook.operators.graph import connected_components
from keelbook.operators.joins import per_key, union_all

_SEED = 42
_ALL_BITS = (1 << 64) - 1
_HASHES_PER_STEP = (1 << 16) - 1
_EDGES_PER_TASK = 1_000_000


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in
    the XXH64 hashes of more than half of the `shingle`-word shingles, counting duplicates; ties
    give 0. A shorter text is a single shingle, and a null text or one without words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle) for text in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component` and `component_id` for every row.

    Reads `doc_id` and `text`. Documents share an edge if their fingerprints differ in at most
    `max_distance` bits, and each group is a connected component. `component` is one of the group's
    fingerprints and `component_id` is its smallest ID. Exact copies and duplicate rows share a
    fingerprint, as do all texts without words, and each fingerprint is searched once. Rows with a
    null ID are grouped normally, but `component_id` is null only if all IDs in the group are null.
    See `find_near_duplicate_pairs` for `max_bucket`.
    """
    fingerprint = simhash("text", shingle).alias("fingerprint")
    fingerprints = settle(select_key_and_text(docs).select(*DOCUMENT_KEY, fingerprint))

    def label_fingerprints() -> DataFrame:
        min_ids = settle(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = settle(find_near_duplicate_pairs(min_ids, max_distance, max_bucket))
        components = connected_components(_compress_to_stars(edges)).toDF(
            "fingerprint", "component"
        )
        members = settle(min_ids.join(components, "fingerprint"))
        component_ids = per_key(
            members, ["component"], F.min("first_id").alias("component_id")
        )
        labels = members.drop("first_id").join(component_ids, "component")
        return min_ids.join(labels, "fingerprint", "left").select(
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("component"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )

    labelled = fingerprints.join(
        materialize_with_cleanup(docs.sparkSession, label_fingerprints), "fingerprint"
    )
    return labelled.select(*DOCUMENT_KEY, "fingerprint", "component", "component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row of `docs` with the smallest ID per component in `groups`, with all its columns.

    Null IDs sort last. Ties are broken by text hash and then by the remaining columns, so exactly
    one of any duplicate rows is kept and the choice is deterministic.
    """
    sort_key = F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)
    canonical_keys = (
        groups.groupBy("component")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    key_counts = per_key(groups, DOCUMENT_KEY, F.count("*").alias("n_rows"))
    duplicate_keys = settle(key_counts.filter("n_rows > 1"))
    retained = filter_packed_rows(
        pack_rows(docs), settle(canonical_keys.select(*DOCUMENT_KEY)), keep_listed=True
    )
    if duplicate_keys.isEmpty():
        return retained
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    tied_rows = pack_rows(
        filter_packed_rows(pack_rows(retained), duplicate_keys, keep_listed=True)
    )
    deduped = (
        tied_rows.groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )
    return filter_packed_rows(
        pack_rows(retained), duplicate_keys, keep_listed=False
    ).union(deduped)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 256
) -> DataFrame:
    """Return all pairs (`src` < `dst`) of distinct `fingerprint` values within `max_distance` bits.

    Buckets with more than `max_bucket` fingerprints are split further, which bounds the comparisons
    per fingerprint without missing any pairs.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    bucket_cols = ["mask", "key"]
    # A bucket with at most max_distance + 1 free bits cannot be split, but is already small.
    is_small = F.col("size") <= max(max_bucket, 2 ** (max_distance + 1))
    oversized, masks, small_buckets = (
        fingerprints.select("fingerprint", F.lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        entries = _split_buckets(oversized, masks, max_distance)
        sizes = per_key(entries, bucket_cols, F.count("*").alias("size")).filter(
            "size > 1"
        )
        collisions = settle(entries.join(sizes, bucket_cols))
        small_buckets.append(collisions.filter(is_small))
        oversized = collisions.filter(~is_small)
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
    members = union_all(small_buckets).select(*bucket_cols, "fingerprint")
    return (
        members.toDF(*bucket_cols, "src")
        .join(members.toDF(*bucket_cols, "dst"), bucket_cols)
        .filter(f"src < dst AND bit_count(src ^ dst) <= {max_distance}")
        .select("src", "dst")
        .distinct()
    )


def _compute_fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _split_buckets(
    members: DataFrame, masks: Iterable[int], max_distance: int
) -> DataFrame:
    """Assign bucket members to sub-buckets by extending `mask` with each pair of free-bit blocks."""
    map_entries_sql = ", ".join(
        f"{mask}L, array({', '.join(f'{m}L' for m in _refine_masks(mask, max_distance))})"
        for mask in masks
    )
    exploded = members.selectExpr(
        "fingerprint", f"explode(map({map_entries_sql})[bigint(mask)]) AS mask"
    )
    # Deduplicate, since different masks can be refined into the same one.
    exploded = exploded.distinct() if any(masks) else exploded
    return exploded.selectExpr("fingerprint", "mask", "fingerprint & mask AS key")


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return `mask` extended with each pair of blocks of its free bits, as signed longs."""
    n_blocks = max_distance + 2
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[block::n_blocks]) for block in range(n_blocks)]
    unsigned_masks = {mask & _ALL_BITS | a | b for a, b in combinations(blocks, 2)}
    return sorted(bits - (bits >> 63 << 64) for bits in unsigned_masks)


def _compress_to_stars(edges: DataFrame) -> DataFrame:
    """Compress edges into star graphs, so connected components needs fewer full-graph iterations.

    Each task runs union-find on a bounded partition of the edges and links every node directly to
    the root of its local component, which preserves connectivity.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        src, dst = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while ((src_root := root[src]) != (dst_root := root[dst])).any():
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"src": nodes, "dst": nodes[root]})

    n_partitions = edges.count() // _EDGES_PER_TASK + 1
    return edges.repartition(n_partitions).mapInArrow(
        compress_partition, "src long, dst long"
    )
