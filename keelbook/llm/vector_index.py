"""An inverted file (IVF) index of vectors, stored rotated and in column blocks.

Each vector is normalized and assigned to the inverted list of its nearest centroid. The number of
lists is the square root of the number of vectors. A single random rotation is applied to the unit
vectors, so that any subset of dimensions gives an unbiased distance estimate, and the result is
stored in blocks of dimensions. Lists are packed contiguously into shards of bounded size: adjacent
small lists share a shard, and a large list spans several. Each dimensionality has its own section.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    broadcast_model,
)
from keelbook.llm.centroids import (
    to_matrix,
    normalize_rows,
    fit_centroids,
    find_nearest_centroids,
)
from keelbook.llm.model_files import read_model, write_model
from keelbook.llm.steps import settle
from keelbook.sources.workspace import scratch_scope

_KIND = "vector index"
_SECTION_KIND = "vector index layout"
# `copy_numbers` numbers the duplicates of each vector within a part, in ascending id order.
_PARTS_SCHEMA = (
    "shard long, list long, ids binary, copy_numbers binary, norms binary, blocks array<binary>, "
    "originals binary"
)
_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building an index.

    Attributes:
        sample_per_list: Approximate number of training rows per centroid, sampled by hash.
        max_centroid_values: Maximum element count of the centroid matrix, which every task holds.
            The default caps the list count at 87,381 for 768 dimensions, or 7.6 billion vectors.
        shard_rows, shard_values: Approximate maximum number of vectors and elements per shard.
        target_recall, recall_at: A brute-force search on sample queries determines how many lists
            must be probed to reach `target_recall` on the `recall_at` nearest neighbours.
    """

    sample_per_list: int = 64
    max_centroid_values: int = 1 << 26
    shard_rows: int = 1 << 14
    shard_values: int = 1 << 22
    n_blocks: int = 4
    target_recall: float = 0.98
    recall_at: int = 20
    seed: int = 0


@dataclass(frozen=True)
class SectionLayout:
    """Section metadata that is broadcast to every task.

    Attributes:
        rotation: The rotation matrix, split into column blocks.
        list_bounds: The start offset of each inverted list, followed by the total vector count.
        n_probe: The number of lists a search must probe to reach the target recall.
        precision: The NumPy dtype used to store the original vectors.
    """

    centroids: np.ndarray
    rotation: list[np.ndarray]
    list_bounds: np.ndarray
    shard_rows: int
    n_probe: int
    precision: str

    @property
    def dimensions(self) -> int:
        return self.centroids.shape[1]

    def rotated(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return [(unit_vectors @ block).astype(np.float32) for block in self.rotation]


@dataclass(frozen=True)
class IndexSection:
    """The vectors of one dimensionality. Each row of `parts` is a slice of one list in one shard."""

    parts: DataFrame
    layout: SectionLayout


@dataclass(frozen=True)
class VectorIndex:
    """Index sections in ascending order of dimensionality. Build once and reuse across searches."""

    sections: list[IndexSection]

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index every valid row of `vec_id` and `embedding`; see `filter_valid_vectors`.

        Identical rows are deduplicated, but distinct vectors that share an id are all kept. If no
        row is valid, the index has no sections.
        """
        valid_df = filter_valid_vectors(vectors)
        dim_counts = sorted(valid_df.groupBy(F.size("vector")).count().collect())
        return cls(
            [
                _build_section(valid_df, dim, n_rows, settings)
                for dim, n_rows in dim_counts
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory. The manifest is written last, as a commit marker."""
        for section_id, section in enumerate(self.sections):
            layout = section.layout
            metadata = {
                name: getattr(layout, name)
                for name in ("shard_rows", "n_probe", "precision")
            }
            section.parts.write.parquet(f"{path}/{section_id}/parts")
            write_model(
                spark,
                f"{path}/{section_id}/layout.npz",
                _SECTION_KIND,
                {**metadata, "n_blocks": len(layout.rotation)},
                centroids=layout.centroids,
                rotation=np.hstack(layout.rotation),
                list_bounds=layout.list_bounds,
            )
        write_model(
            spark, f"{path}/index.npz", _KIND, {"n_sections": len(self.sections)}
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the index saved at `path`, so it can be searched without rebuilding."""
        sections = []
        for section_id in range(
            read_model(spark, f"{path}/index.npz", _KIND)["n_sections"]
        ):
            layout = read_model(spark, f"{path}/{section_id}/layout.npz", _SECTION_KIND)
            layout["rotation"] = np.array_split(
                layout["rotation"], layout.pop("n_blocks"), axis=1
            )
            parts_df = spark.read.schema(_PARTS_SCHEMA).parquet(
                f"{path}/{section_id}/parts"
            )
            sections.append(IndexSection(parts_df, SectionLayout(**layout)))
        return cls(sections)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector`, keeping float embeddings as float and casting others to double.

    Drops rows with a null id, and vectors that are null, empty, all zeros or contain a null or
    non-finite element.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _build_section(
    df: DataFrame, dimensions: int, n_rows: int, settings: IndexSettings
) -> IndexSection:
    df = df.filter(F.size("vector") == dimensions)
    n_lists = max(
        1, min(math.isqrt(n_rows), settings.max_centroid_values // dimensions)
    )
    row_hash = F.xxhash64("vec_id", "vector")
    sample_df = df.filter(
        F.pmod(row_hash, F.lit(n_rows)) < n_lists * settings.sample_per_list
    )
    rng = np.random.default_rng(settings.seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))

    outer_context = copy_context()
    with scratch_scope(df.sparkSession):
        # Add one row, since the sample can be empty if the table is mostly duplicates of one row.
        centroids = fit_centroids(
            sample_df.union(df.orderBy(row_hash).limit(1)), dimensions, n_lists
        )
        assigned_df = settle(
            df.distinct().withColumn(
                "list", _assign_inverted_list(df.sparkSession, centroids)
            )
        )
        list_counts = assigned_df.groupBy("list").count().toArrow()
        list_sizes = np.zeros(len(centroids), np.int64)
        list_sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        layout = SectionLayout(
            centroids,
            np.array_split(rotation, min(settings.n_blocks, dimensions), axis=1),
            sizes_to_offsets(list_sizes),
            max(1, min(settings.shard_rows, settings.shard_values // dimensions)),
            _calibrate_n_probe(
                assigned_df, centroids, settings.recall_at, settings.target_recall
            ),
            "float32" if dict(df.dtypes)["vector"] == "array<float>" else "float64",
        )
        return IndexSection(
            outer_context.run(settle, _build_index_parts(assigned_df, layout)), layout
        )


def _assign_inverted_list(spark: SparkSession, centroids: np.ndarray) -> Column:
    get_centroids = broadcast_model(spark, centroids)

    @F.arrow_udf("long")
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        unit_vectors, _ = normalize_rows(to_matrix(vectors, get_centroids().shape[1]))
        return pa.array(find_nearest_centroids(unit_vectors, get_centroids()))

    return nearest_centroid("vector")


def _calibrate_n_probe(
    assigned_df: DataFrame, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists must be probed to reach `recall` on the true top `k` neighbours."""
    if len(centroids) == 1:
        return 1
    dimensions = centroids.shape[1]
    query_sample = (
        assigned_df.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(_CALIBRATION_QUERIES)
        .toArrow()
    )
    unit_vectors, _ = normalize_rows(
        to_matrix(query_sample["vector"].combine_chunks(), dimensions)
    )
    get_queries = broadcast_model(
        assigned_df.sparkSession, (query_sample["vec_id"].to_numpy(), unit_vectors)
    )

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = get_queries()
        for batch in batches:
            scores = query_vectors @ to_matrix(batch["vector"], dimensions).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            row_idx = top_k.ravel()
            list_ids = batch["list"].take(row_idx)
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "score": scores[query_idx, row_idx],
                    "list": list_ids,
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "list")
    )
    scored_df = assigned_df.mapInArrow(
        find_top_k_per_batch, "query long, score double, list long"
    )
    neighbours = scored_df.withColumn("rank", rank).filter(f"rank <= {k}").toArrow()
    query_indices = neighbours["query"].to_numpy()
    list_ids = neighbours["list"].to_numpy()
    probe_counts = []
    for query_idx, unit_vector in enumerate(unit_vectors.astype(np.float32)):
        cosines = centroids @ unit_vector
        probe_counts.extend(
            (cosines >= cosines[list_ids[query_indices == query_idx], None]).sum(axis=1)
        )
    return math.ceil(np.quantile(probe_counts, recall))


def _build_index_parts(assigned_df: DataFrame, layout: SectionLayout) -> DataFrame:
    """Shard vectors by a hashed offset in their list and encode each part, salting large lists."""
    get_layout = broadcast_model(assigned_df.sparkSession, layout)

    def encode_part(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        originals = to_matrix(group["vector"].combine_chunks(), get_layout().dimensions)
        unit_vectors, norms = normalize_rows(originals)
        return pa.table(
            {
                "shard": group["shard"][:1],
                "list": group["list"][:1],
                "ids": [group["vec_id"].to_numpy().tobytes()],
                "copy_numbers": [_number_duplicates(originals).tobytes()],
                "norms": [norms.tobytes()],
                "blocks": [
                    [block.tobytes() for block in get_layout().rotated(unit_vectors)]
                ],
                "originals": [originals.astype(get_layout().precision).tobytes()],
            }
        )

    bounds = F.from_json(F.lit(json.dumps(layout.list_bounds.tolist())), "array<long>")
    start, end = (F.get(bounds, F.col("list").cast("int") + step) for step in (0, 1))
    offset = F.pmod(F.xxhash64("list", "vec_id", "vector"), end - start)
    mean_size = float(layout.list_bounds[-1] / len(layout.centroids))
    n_salts = F.greatest(F.lit(1), F.round((end - start) / mean_size).cast("long"))
    return (
        assigned_df.withColumn("shard", F.floor((start + offset) / layout.shard_rows))
        .groupBy("shard", "list", offset % n_salts)
        .applyInArrow(encode_part, _PARTS_SCHEMA)
    )


def _number_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of identical rows that precede it."""
    rows = to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    group_ids = rows.dictionary_encode().indices.to_numpy()
    group_sizes = np.bincount(group_ids)
    copy_numbers = np.zeros(len(matrix), np.int32)
    copy_numbers[np.argsort(group_ids, kind="stable")] = concat_ranges(
        np.zeros_like(group_sizes), group_sizes
    )
    return copy_numbers
