"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

Each query is routed to the shards that hold its nearest inverted lists. A candidate can beat the
query's k-th best score only if their unit vectors lie within a radius determined by their norms.
After a random rotation, the fraction of a squared distance in the leading dimensions follows a
known Beta distribution. The hypothesis "within the radius" is therefore tested after each block of
dimensions, and candidates that fail are pruned. The rest are scored exactly on the original
vectors. This is the ADSampling test (Gao and Long, 2023), with exact quantiles replacing its bound.

Each query is stored once, with the IDs of the shards and lists to probe. A task holds one shard and
one block of queries. Each query probes its best shard first and uses the k-th best score from it as
a lower bound in the remaining shards, where most candidates are then pruned early.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    broadcast_model,
)
from keelbook.llm.centroids import MAX_MATMUL_ELEMENTS, to_matrix, normalize_rows
from keelbook.llm.steps import settle
from keelbook.llm.vector_index import (
    SectionLayout,
    IndexSection,
    VectorIndex,
    filter_valid_vectors,
)
from keelbook.operators.joins import union_all

_QUERIES_PER_STEP = 512
_VALUES_PER_STEP = 1 << 21
# Absorbs float32 rounding error so that tied candidates are not pruned.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = "query_no long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchReport:
    """Recall and cost of the default search relative to brute force.

    Attributes:
        recall: Fraction of the brute-force neighbours found, or 1 if there are none.
        vectors_probed: Fraction of all query-vector pairs examined.
        dimensions_read: Fraction of those pairs' dimensions read before pruning or accepting them.
    """

    recall: float
    vectors_probed: float
    dimensions_read: float


@dataclass(frozen=True)
class _SearchMetrics:
    """Accumulators for the pairs examined and the dimensions read, in full-vector equivalents."""

    pairs: Accumulator
    vectors_read: Accumulator


@dataclass(frozen=True)
class _SearchConfig:
    k: int
    n_probe: int | None = None
    significance: float = 0.002
    exclude_own_id: bool = True
    effort: _SearchMetrics | None = None


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    *,
    n_probe: int | None = None,
    significance: float = _SearchConfig.significance,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query by inner product.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. `queries_df` must
    have `vec_id` and `embedding`. Queries dropped by `filter_valid_vectors` produce no rows. Every
    other query is compared with more than `k` vectors of the same dimension, or with all of them.
    Scores are exact, and ties are broken by the smaller ID. Duplicate query or vector IDs are
    deduplicated, keeping the best score. `n_probe` defaults to the index's calibrated value. Each
    test prunes a true neighbour with probability at most `significance`.
    """
    return _search_and_rank(
        index, queries_df, _SearchConfig(k, n_probe, significance, exclude_own_id)
    )


def evaluate_search(index: VectorIndex, queries_df: DataFrame, k: int) -> SearchReport:
    """Evaluate the default search against a brute-force search."""

    def run_search(config: _SearchConfig) -> tuple[DataFrame, _SearchMetrics]:
        metrics = _SearchMetrics(
            *map(queries_df.sparkSession.sparkContext.accumulator, (0, 0.0))
        )
        return (
            settle(
                _search_and_rank(index, queries_df, replace(config, effort=metrics))
            ),
            metrics,
        )

    max_lists = max(
        (len(section.layout.centroids) for section in index.sections), default=1
    )
    (exact_df, exact_metrics), (approx_df, approx_metrics) = run_search(
        _SearchConfig(k, max_lists, 0)
    ), run_search(_SearchConfig(k))
    joined_df = exact_df.join(
        approx_df.withColumn("is_found", F.lit(1)), ["query_id", "vec_id"], "left"
    )
    return SearchReport(
        joined_df.selectExpr("coalesce(avg(coalesce(is_found, 0)), 1D)").first()[0],
        approx_metrics.pairs.value / max(exact_metrics.pairs.value, 1),
        approx_metrics.vectors_read.value / max(approx_metrics.pairs.value, 1),
    )


def _search_and_rank(
    index: VectorIndex, queries_df: DataFrame, config: _SearchConfig
) -> DataFrame:
    if config.k < 1:
        raise ValueError("k must be positive")
    valid_df = filter_valid_vectors(queries_df).distinct()
    result_dfs = [
        _search_section(section, valid_df, config) for section in index.sections
    ]
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        union_all(
            result_dfs or [queries_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)]
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= config.k)
    )


def _search_section(
    section: IndexSection, queries_df: DataFrame, config: _SearchConfig
) -> DataFrame:
    layout = section.layout
    matching_df = queries_df.filter(F.size("vector") == layout.dimensions)
    routes_df = _route_queries(
        matching_df, layout, config.n_probe or layout.n_probe, config.k
    )
    routed_df = settle(
        routes_df.withColumn("query_no", F.monotonically_increasing_id())
    )
    query_cols = ("query_no", "query_id", "vector")

    first_probes_df = routed_df.selectExpr(
        *query_cols, "inline(slice(visits, 1, 1))", "double(NULL) AS floor"
    )
    first_results_df = settle(_scan_shards(section, first_probes_df, config))
    if layout.list_bounds[-1] <= layout.shard_rows:
        return first_results_df
    kth_best = F.when(F.count("*") == config.k, F.min("score")).alias("floor")
    bounded_df = routed_df.join(
        first_results_df.groupBy("query_no").agg(kth_best), "query_no", "left"
    )
    other_probes_df = bounded_df.selectExpr(
        *query_cols, "inline(slice(visits, 2, size(visits)))", "floor"
    )
    return first_results_df.union(_scan_shards(section, other_probes_df, config))


def _route_queries(
    queries_df: DataFrame, layout: SectionLayout, n_probe: int, k: int
) -> DataFrame:
    """Add a `visits` array of each `shard` to probe and its `lists` to scan, best shard first.

    A query probes more than `n_probe` lists if needed to cover more than `k` vectors.
    """
    get_layout = broadcast_model(queries_df.sparkSession, layout)
    n_shards = int(layout.list_bounds[-1]) // layout.shard_rows
    chunk_size = max(1, MAX_MATMUL_ELEMENTS // 8 // (len(layout.centroids) + n_shards))

    def plan_probes(vectors: pa.Array, layout: SectionLayout) -> pa.Array:
        unit_vectors, _ = normalize_rows(to_matrix(vectors, layout.dimensions))
        ranked_lists = np.argsort(
            -(unit_vectors.astype(np.float32) @ layout.centroids.T), axis=1
        )
        sizes = np.diff(layout.list_bounds)[ranked_lists]
        probe_mask = (np.arange(sizes.shape[1]) < n_probe) | (
            sizes.cumsum(axis=1) - sizes <= k
        )
        query_idx, ranks = np.nonzero(probe_mask & (sizes > 0))
        list_ids = ranked_lists[query_idx, ranks]

        first_shards = layout.list_bounds[list_ids] // layout.shard_rows
        n_spanned = (
            (layout.list_bounds[list_ids + 1] - 1) // layout.shard_rows
            - first_shards
            + 1
        )
        shard_ids = concat_ranges(first_shards, n_spanned)
        query_idx = np.repeat(query_idx, n_spanned)
        list_ids = np.repeat(list_ids, n_spanned)
        order = np.lexsort(
            (
                shard_ids,
                shard_ids != shard_ids[find_run_starts(query_idx)][query_idx],
                query_idx,
            )
        )
        starts = find_run_starts(query_idx[order], shard_ids[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        shard_lists = pa.ListArray.from_arrays(
            offsets, list_ids[order].astype(np.int32)
        )
        probes = pa.StructArray.from_arrays(
            [shard_ids[order[starts]], shard_lists], ["shard", "lists"]
        )
        probes_per_query = np.bincount(query_idx[order[starts]])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(probes_per_query).astype(np.int32), probes
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                yield chunk.append_column(
                    "visits", plan_probes(chunk["vector"], get_layout())
                )

    renamed_df = queries_df.toDF("query_id", "vector")
    visits_ddl = "visits array<struct<shard:long,lists:array<int>>>"
    return renamed_df.mapInArrow(
        route_partition, f"{renamed_df.schema.toDDL()}, {visits_ddl}"
    )


def _scan_shards(
    section: IndexSection, probes_df: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return the top `k` results scoring at least `floor` for each query and probed shard.

    Each shard is replicated once per block of queries.
    """
    get_layout = broadcast_model(probes_df.sparkSession, section.layout)
    thresholds = _compute_pruning_thresholds(section.layout, config.significance)

    def scan_shard(queries: pa.Table, parts: pa.Table) -> pa.Table:
        queries, results = queries.sort_by("query_id"), []
        sorted_parts = parts.sort_by(
            [("list", "ascending"), ("ids", "ascending")]
        ).to_pylist()
        ids = np.frombuffer(b"".join(part["ids"] for part in sorted_parts), np.int64)
        has_duplicate_ids = len(np.unique(ids)) < len(ids)
        for start in range(0, len(queries) or 1, _QUERIES_PER_STEP):
            chunk = queries.slice(start, _QUERIES_PER_STEP)
            searcher = _BlockSearch(
                chunk, get_layout(), thresholds, config, has_duplicate_ids
            )
            for part in sorted_parts:
                searcher.scan(part)
            results.append(searcher.results())
        return pa.concat_tables(results)

    # Query blocks of the same size as a shard minimise the data shuffled per query-vector pair.
    n_blocks = F.ceil(F.count("*") / section.layout.shard_rows).alias("n_blocks")
    block_counts_df = settle(probes_df.groupBy("shard").agg(n_blocks))
    salted_probes_df = probes_df.join(block_counts_df, "shard").selectExpr(
        "shard AS asked_shard",
        "pmod(xxhash64(query_id, vector), n_blocks) AS asked_block",
        "query_no",
        "query_id",
        "vector",
        "lists",
        "coalesce(floor, double('-inf')) AS floor",
    )
    replicated_parts_df = section.parts.join(block_counts_df, "shard").withColumn(
        "block", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    return (
        salted_probes_df.groupBy("asked_shard", "asked_block")
        .cogroup(replicated_parts_df.groupBy("shard", "block"))
        .applyInArrow(scan_shard, _RESULT_SCHEMA)
    )


def _compute_pruning_thresholds(
    layout: SectionLayout, significance: float
) -> list[float]:
    """Return the pruning threshold to apply after each block of dimensions.

    Each is the fraction of a squared distance that the dimensions read so far exceed with
    probability `significance`.
    """
    grid = (np.arange(100_000) + 0.5) / 100_000
    thresholds = []
    for dims_read in np.cumsum([columns.shape[1] for columns in layout.rotation[:-1]]):
        dims_remaining = layout.dimensions - dims_read
        log_density = (dims_read / 2 - 1) * np.log(grid) + (
            dims_remaining / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        quantile = grid[
            np.searchsorted(cumulative_mass, (1 - significance) * cumulative_mass[-1])
        ]
        thresholds.append(float(quantile) if significance else 1.0)
    return [*thresholds, 1.0]


class _BlockSearch:
    """Maintains the top `k` results for a block of queries while scanning the parts of a shard."""

    def __init__(
        self,
        queries: pa.Table,
        layout: SectionLayout,
        thresholds: list[float],
        config: _SearchConfig,
        has_duplicate_ids: bool,
    ):
        self._shares = thresholds
        self._search = config
        self._has_shared_ids = has_duplicate_ids
        self._precision = layout.precision
        self._query_nos = queries["query_no"].to_numpy()
        self._query_ids = queries["query_id"].to_numpy()
        self._floors = queries["floor"].to_numpy().copy()
        self._originals = to_matrix(
            queries["vector"].combine_chunks(), layout.dimensions
        )
        unit_vectors, self._norms = normalize_rows(self._originals)
        self._blocks = layout.rotated(unit_vectors)
        lists = queries["lists"].combine_chunks()
        self._probed = lists.flatten().to_numpy()
        self._probing = lists.value_parent_indices().to_numpy()
        self._best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def scan(self, part: dict) -> None:
        """Score a part's vectors, in chunks, against the queries that probe its list."""
        active_queries = self._probing[self._probed == part["list"]]
        if not len(active_queries):
            return
        ids = np.frombuffer(part["ids"], np.int64)
        norms = np.frombuffer(part["norms"])
        originals = np.frombuffer(part["originals"], self._precision).reshape(
            len(ids), -1
        )
        blocks = [
            np.frombuffer(data, np.float32).reshape(len(ids), -1)
            for data in part["blocks"]
        ]
        # Only the first `k` duplicates of a vector can rank, plus one in case the query is among them.
        eligible = np.flatnonzero(
            np.frombuffer(part["copy_numbers"], np.int32) <= self._search.k
        )
        chunk_size = max(
            1, _VALUES_PER_STEP // (len(active_queries) * originals.shape[1])
        )
        for start in range(0, len(eligible), chunk_size):
            chunk = eligible[start : start + chunk_size]
            query_idx, vec_idx = self._survivors(
                active_queries, [block[chunk] for block in blocks], norms[chunk]
            )
            # Sum sequentially so that identical vectors get identical scores wherever they are stored.
            scores = np.cumsum(
                self._originals[query_idx] * originals[chunk][vec_idx], axis=1
            )[:, -1]
            self._offer(query_idx, ids[chunk][vec_idx], scores)

    def results(self) -> pa.Table:
        query_idx, vec_ids, scores = self._best
        query_cols = {
            "query_no": self._query_nos[query_idx],
            "query_id": self._query_ids[query_idx],
        }
        return pa.table({**query_cols, "vec_id": vec_ids, "score": scores})

    def _survivors(
        self, active_queries: np.ndarray, blocks: list[np.ndarray], norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the pairs that pass every pruning test.

        Only the first block of dimensions is read for all pairs.
        """
        min_cosines = (self._floors[active_queries] / self._norms[active_queries])[
            :, None
        ] / norms
        sq_radii = (2 - 2 * np.clip(min_cosines, -1e9, 2)).astype(np.float32)
        query_block = self._blocks[0][active_queries]
        vec_block = blocks[0]
        partial_sq_dists = (
            (query_block**2).sum(axis=1)[:, None]
            + (vec_block**2).sum(axis=1)
            - 2 * query_block @ vec_block.T
        )
        passed = partial_sq_dists <= sq_radii * self._shares[0] + _ROUNDING_TOLERANCE
        active_idx, vec_idx = np.nonzero(passed)
        pairs = (
            active_queries[active_idx],
            vec_idx,
            partial_sq_dists[passed],
            sq_radii[passed],
        )
        n_pairs = passed.size
        dims_read = passed.size * vec_block.shape[1]
        for query_block, vec_block, threshold in zip(
            self._blocks[1:], blocks[1:], self._shares[1:]
        ):
            query_idx, vec_idx, partial_sq_dists, sq_radii = pairs
            dims_read += len(query_idx) * vec_block.shape[1]
            differences = query_block.take(query_idx, axis=0) - vec_block.take(
                vec_idx, axis=0
            )
            partial_sq_dists += np.einsum("ij,ij->i", differences, differences)
            passed = np.flatnonzero(
                partial_sq_dists <= sq_radii * threshold + _ROUNDING_TOLERANCE
            )
            pairs = tuple(column[passed] for column in pairs)
        if self._search.effort:
            self._search.effort.pairs.add(n_pairs)
            self._search.effort.vectors_read.add(dims_read / self._originals.shape[1])
        return pairs[:2]

    def _offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_eligible = scores >= self._floors[query_idx]
        if self._search.exclude_own_id:
            is_eligible &= vec_ids != self._query_ids[query_idx]
        if not is_eligible.any():
            return
        candidates = query_idx[is_eligible], vec_ids[is_eligible], scores[is_eligible]
        query_idx, vec_ids, scores = map(np.concatenate, zip(self._best, candidates))
        order = np.lexsort((vec_ids, -scores, query_idx))
        if self._has_shared_ids:
            pairs = np.stack([query_idx[order], vec_ids[order]], axis=1)
            order = order[np.sort(np.unique(pairs, axis=0, return_index=True)[1])]
        sizes = np.bincount(query_idx[order])
        k = self._search.k
        ranks = concat_ranges(np.zeros_like(sizes), sizes)
        kth_idx = order[ranks == k - 1]
        self._floors[query_idx[kth_idx]] = scores[kth_idx]
        self._best = tuple(
            column[order[ranks < k]] for column in (query_idx, vec_ids, scores)
        )
