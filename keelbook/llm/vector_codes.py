"""Product quantization in exact integer arithmetic, compressing each subvector to one byte.

Each vector is split into subvectors (`part`), and each subspace (`position`) has a codebook of
centroids (`entry`) trained with Lloyd's algorithm. Subvectors are bucketed by subspace, centroid
and a salt that mitigates skew from large clusters, so they can be summed per key without a
shuffle. After the centroids are updated, subvectors whose assignment is unchanged are rewritten
in the same bucket. Only the reassigned ones are shuffled to their new buckets.

Each iteration is checkpointed to a table in shared storage. The driver holds only the codebooks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    broadcast_model,
)
from keelbook.llm.model_files import read_model, write_model
from keelbook.llm.steps import releasing_shuffles
from keelbook.sources.workspace import (
    IterationCheckpointer,
    get_bucket_count,
    scratch_scope,
    stage,
)

PARTITION_KEY = ("position", "entry", "salt")

_ARTIFACT_KIND = "set of codebooks"
_PARTS_PER_STEP = 4096
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks.

    `entries` holds integer centroids indexed by (subspace, centroid, component). The values they
    represent are `entries / scale`.
    """

    entries: np.ndarray
    dimensions: int
    scale: int

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split integer vectors into a (subspace, row, component) array, zero-padding the end."""
        n_parts, _, subvector_dim = self.entries.shape
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), self.dimensions)
        padded = np.pad(
            matrix, ((0, 0), (0, n_parts * subvector_dim - self.dimensions))
        )
        return padded.reshape(len(vectors), n_parts, subvector_dim).swapaxes(0, 1)

    def nearest(self, subspace: int, subvectors: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest centroid, breaking ties by lowest index."""
        centroids = self.entries[subspace]
        assignments = np.zeros(len(subvectors), np.int32)
        squared_norms = (centroids**2).sum(axis=1)
        for start in range(0, len(subvectors), _PARTS_PER_STEP):
            chunk = slice(start, start + _PARTS_PER_STEP)
            assignments[chunk] = (
                squared_norms - 2 * subvectors[chunk] @ centroids.T
            ).argmin(axis=1)
        return assignments


def fit_codebooks(
    vectors_df: DataFrame,
    *,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks on all rows of `vec_id` and `embedding`, quantized as `floor(scale * x)`.

    Centroids are initialized from the vectors with the `n_entries` smallest ids, or all vectors if
    there are fewer. Null ids sort last and ties are broken by vector. Each iteration updates the
    centroid of every non-empty cluster to the floor of its mean. Duplicate rows each count.
    Vectors are ignored if they are null, empty, contain a null or non-finite value, or differ from
    the most common length; if none remain, the codebooks are empty. Raises `ValueError` if
    components are so large that a squared distance could overflow 64 bits.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError("there must be a part, and 1 to 256 entries for each")
    spark = vectors_df.sparkSession
    with scratch_scope(spark), releasing_shuffles(spark):
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(get_bucket_count(spark))
        )
        valid_df = vectors_df.filter(_is_finite() & (F.size("embedding") > 0))
        quantized_df = stage(
            valid_df.select(
                "vec_id", _quantize_embedding(scale).alias("vector"), salt.alias("salt")
            )
        )
        codebooks = _init_codebooks(quantized_df, n_parts, n_entries, scale)
        quantized_df = quantized_df.filter(F.size("vector") == codebooks.dimensions)
        assignments_df, checkpointer = None, IterationCheckpointer()
        for _ in range(rounds if codebooks.entries.size else 0):
            updated_df = (
                assign_subvectors(quantized_df, codebooks)
                if assignments_df is None
                else reassign_subvectors(assignments_df, codebooks)
            )
            assignments_df = checkpointer.stage(updated_df, bucket_by=PARTITION_KEY)
            codebooks = _update_codebooks(
                codebooks, aggregate_cluster_totals(assignments_df, codebooks)
            )
        return codebooks


def assign_subvectors(quantized_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Assign each subvector to its nearest centroid and repartition by `PARTITION_KEY`.

    Expects an integer `vector` column and a `salt` column.
    """
    get_codebooks = broadcast_model(quantized_df.sparkSession, codebooks)

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subspace, subvectors in enumerate(get_codebooks().cut(batch["vector"])):
                yield pa.record_batch(
                    {
                        "position": np.full(len(subvectors), subspace, np.int32),
                        "entry": get_codebooks().nearest(subspace, subvectors),
                        "salt": batch["salt"],
                        "part": to_list_array(subvectors),
                    }
                )

    schema = "position int, entry int, salt long, part array<long>"
    return _repartition_by_centroid(
        quantized_df.select("vector", "salt").mapInArrow(assign_centroids, schema)
    )


def reassign_subvectors(assignments_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reassign subvectors using updated codebooks, shuffling only those whose centroid changes."""
    get_codebooks = broadcast_model(assignments_df.sparkSession, codebooks)

    @F.arrow_udf("int")
    def find_nearest_centroid(subspaces: pa.Array, subvectors: pa.Array) -> pa.Array:
        subspaces = subspaces.to_numpy()
        assignments = np.zeros(len(subvectors), np.int32)
        matrix = (
            subvectors.flatten()
            .to_numpy()
            .reshape(-1, get_codebooks().entries.shape[2])
        )
        for subspace in np.unique(subspaces):
            assignments[subspaces == subspace] = get_codebooks().nearest(
                subspace, matrix[subspaces == subspace]
            )
        return pa.array(assignments)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filters below.
    nearest_df = assignments_df.withColumn(
        "nearest", find_nearest_centroid.asNondeterministic()("position", "part")
    )
    unchanged_df = nearest_df.filter("nearest = entry").drop("nearest")
    reassigned_df = (
        nearest_df.filter("nearest != entry")
        .withColumn("entry", F.col("nearest"))
        .drop("nearest")
    )
    return unchanged_df.union(_repartition_by_centroid(reassigned_df))


def aggregate_cluster_totals(
    assignments_df: DataFrame, codebooks: Codebooks
) -> DataFrame:
    """Return the subvector count and per-component sums for each `PARTITION_KEY` group."""
    sum_exprs = (
        f"sum(part[{i}]) AS sum_{i}" for i in range(codebooks.entries.shape[2])
    )
    return assignments_df.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("n_members"), *map(F.expr, sum_exprs)
    )


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a binary `code` with one centroid index per subvector, and its reconstruction `error`.

    The error is the squared distance between the integer vector and its assigned centroids. Rows
    whose `embedding` is null or contains a null or non-finite value are dropped. Rows whose length
    does not match the codebooks, or whose error could overflow 64 bits, get a null code and error.
    Existing `code` and `error` columns are replaced; all others are preserved. Does not shuffle.
    """
    get_codebooks = broadcast_model(vectors_df.sparkSession, codebooks)

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode_batch(int_vectors: pa.Array) -> pa.Array:
        model = get_codebooks()
        is_valid = int_vectors.is_valid().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(int_vectors), len(model.entries)), np.uint8)
        errors = np.zeros(len(int_vectors), np.int64)
        for subspace, subvectors in enumerate(model.cut(int_vectors.drop_null())):
            codes[is_valid, subspace] = assignments = model.nearest(
                subspace, subvectors
            )
            errors[is_valid] += (
                (subvectors - model.entries[subspace, assignments]) ** 2
            ).sum(axis=1)
        packed_codes = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        columns = [packed_codes, pa.array(errors)]
        return pa.StructArray.from_arrays(
            columns, ["code", "error"], mask=pa.array(~is_valid)
        )

    quantized_df = vectors_df.filter(_is_finite()).select(
        F.struct("*").alias("row"), _quantize_embedding(codebooks.scale).alias("vector")
    )
    is_encodable = (F.size("vector") == codebooks.dimensions) & _is_in_range()
    encoded_df = quantized_df.select(
        "row", encode_batch(F.when(is_encodable, F.col("vector"))).alias("found")
    )
    row_with_code = F.col("row").withField("code", F.col("found.code"))
    return encoded_df.select(
        row_with_code.withField("error", F.col("found.error")).alias("row")
    ).select("row.*")


def decode_vectors(
    spark: SparkSession, codebooks: Codebooks, code: Column | str
) -> Column:
    """Reconstruct each vector from its code at the original scale. Null codes decode to null."""
    get_codebooks = broadcast_model(spark, codebooks)

    @F.arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        model = get_codebooks()
        is_null = codes.is_null().to_numpy(zero_copy_only=False)
        n_parts, _, subvector_dim = model.entries.shape
        centroids = model.entries[
            np.arange(n_parts), flatten_bytes(codes)[0].reshape(-1, n_parts)
        ]
        matrix = (
            centroids.reshape(len(centroids), n_parts * subvector_dim)[
                :, : model.dimensions
            ]
            / model.scale
        )
        return to_list_array(matrix).take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        )

    return decode_batch(code)


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new file. Codes cannot be decoded without them."""
    metadata = {"dimensions": codebooks.dimensions, "scale": codebooks.scale}
    write_model(spark, path, _ARTIFACT_KIND, metadata, entries=codebooks.entries)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load the codebooks saved at `path`."""
    return Codebooks(**read_model(spark, path, _ARTIFACT_KIND))


def _is_finite() -> Column:
    return F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )


def _quantize_embedding(scale: int) -> Column:
    return F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")


def _is_in_range() -> Column:
    """Check that squared distances between vectors of this length and magnitude fit in 64 bits."""
    max_abs_expr = "greatest(double(array_max(vector)), -double(array_min(vector)))"
    return F.expr(f"size(vector) * pow(2 * {max_abs_expr}, 2) < {_MAX_LONG}")


def _init_codebooks(
    quantized_df: DataFrame, n_parts: int, n_entries: int, scale: int
) -> Codebooks:
    length_stats_df = quantized_df.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.every(_is_in_range())
    )
    dimensions, _, is_in_range = length_stats_df.orderBy(
        F.desc("n"), "length"
    ).first() or (0, 0, True)
    if not is_in_range:
        raise ValueError(
            f"at a scale of {scale}, squared distances may not fit 64 bits"
        )
    valid_df = quantized_df.filter(F.size("vector") == dimensions)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .collect()
    )
    subvector_dim = -(-dimensions // n_parts)
    empty_codebooks = Codebooks(
        np.zeros((n_parts, 0, subvector_dim), np.int64), dimensions, scale
    )
    centroids = empty_codebooks.cut(
        pa.array([seed["vector"] for seed in seeds], pa.list_(pa.int64()))
    )
    return Codebooks(centroids.copy(), dimensions, scale)


def _repartition_by_centroid(subvectors_df: DataFrame) -> DataFrame:
    """Repartition by `PARTITION_KEY` so that each task holds the subvectors of a single bucket."""
    return subvectors_df.repartition(
        get_bucket_count(subvectors_df.sparkSession), *PARTITION_KEY
    )


def _update_codebooks(codebooks: Codebooks, totals_df: DataFrame) -> Codebooks:
    """Sum the totals across salts and update each centroid to the floor of its cluster's mean."""
    centroids = codebooks.entries.copy()
    cluster_totals_df = totals_df.groupBy("position", "entry").sum(
        *totals_df.drop(*PARTITION_KEY).columns
    )
    for subspace, centroid_index, cluster_size, *sums in cluster_totals_df.collect():
        centroids[subspace, centroid_index] = [total // cluster_size for total in sums]
    return Codebooks(centroids, codebooks.dimensions, codebooks.scale)
