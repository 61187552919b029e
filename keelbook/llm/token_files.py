"""Read and write token ids as ORC files sorted by document id.

ORC run-length encodes the integer columns and splits each file into stripes, which Spark reads in
parallel. Every stripe has a row index and a Bloom filter on `doc_id`. Because the ids are sorted,
a lookup by id can skip all other files, stripes and row groups using that metadata alone.

A token directory contains `tokens/`, with one file per shard, and `shards/`, with the starting
token offset of each shard. `shards/` is written last, so it also marks the write as complete.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.llm.batches import sizes_to_offsets, broadcast_model, rebatch_by_text_size
from keelbook.llm.encoding import CACHE_ENTRIES, Encoder

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_json: str,
    *,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
    cache_entries: int = CACHE_ENTRIES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to the new directory `path`.

    A null or empty text produces only `end_id`. Every row is written, including duplicates. Null
    ids sort last, and rows with the same id are ordered by text hash. A heavily duplicated row is
    spread across several shards. Empty input produces a directory with no documents.
    Each Python worker caches the token ids of `cache_entries` words, at 56 bytes per word.
    """
    spark = docs_df.sparkSession
    get_encoder = broadcast_model(spark, Encoder(tokenizer_json, cache_entries))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in rebatch_by_text_size(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                }
            )
            shard_offset += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    (
        docs_df.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .orderBy(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(
            **{
                "orc.stripe.size": stripe_bytes,
                "orc.create.index": True,
                "orc.row.index.stride": rows_per_index_entry,
                "orc.bloom.filter.columns": "doc_id",
                # Each row is a whole document, so the writer must check its memory use often.
                "orc.row.batch.size": 128,
                "orc.rows.between.memory.checks": 128,
            }
        )
        .orc(f"{path}/tokens", compression="zstd")
    )

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shard_sizes = (
        tokens_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    shard_starts = {
        "shard": shard_sizes["shard"],
        "shard_start": sizes_to_offsets(shard_sizes["n"].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(shard_starts), _SHARDS_SCHEMA).coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes, and `ids` is decoded only if used.
    The broadcast shard table has only one row per write task.
    """
    shards_df = F.broadcast(spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"))
    tokens_df = (
        spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").join(shards_df, "shard")
    )
    return tokens_df.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an id array as little-endian 32-bit integers, or 0 for null."""

    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        ranges = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in ranges], pa.int64()
        )

    return compute_checksums(ids)
