"""Substring deduplication: remove passages that already appear in an earlier document.

A count-min sketch first finds candidate windows (word n-grams) that may be duplicated. Only the
candidates are then grouped by their exact text to find the first document containing each, its
owner. A candidate window is removed from every document other than its owner. Computing only the
owner, rather than all documents containing a window, makes each such aggregation a `min` that is
combined map-side, so very common windows do not cause skew.

The texts are written once, bucketed by `part`, and are never shuffled. Intermediate results are
shuffled to the matching bucket instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from keelbook.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    rebatch_by_text_size,
    iter_utf8_bytes,
)
from keelbook.llm.steps import settle, materialize_with_cleanup, get_shuffle_partitions
from keelbook.llm.window_sketch import (
    PARTIAL_SKETCH_SCHEMA,
    CountMinSketch,
    HashedWindows,
    get_repeated_cells,
    merge_partial_sketches,
)
from keelbook.operators.joins import union_all

# Must match the seed of Spark's built-in xxhash64.
_SPARK_SEED = 42
_BYTES_PER_WORD = 6
_N_PASSES = 3

# (`part`, `slot`) identifies an input row. A run is `n_windows` consecutive windows, the first of
# which begins at word offset `start`.
_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(("part", "slot", "doc_id", "start", "n_windows"), pa.int64())
    | {"passage": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.binary(),
    }
)


def remove_repeated_windows(
    docs_df: DataFrame,
    *,
    window: int = 13,
    depth: int = 2,
    counters_per_window: float = 16.0,
    part_bytes: int = 16 << 20,
    fan_in: int = 1024,
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Reads `doc_id` and `text`. Words are split on ASCII whitespace and compared without
    normalization. Returns one row per input row, with `doc_id`, `n_words`, `n_removed`,
    `removed_spans` (zero-based word offsets, end exclusive) and `text`, the remaining words joined
    by single spaces. The other parameters tune the sketch; they affect cost, never the result.

    A null or empty text has no words, and a text shorter than the window keeps all its words.
    Rows with the same id, including duplicate rows, are not deduplicated against each other, and
    repeats within a text are not treated as duplicates. Rows with a null id keep all their words
    and do not affect other rows. Long texts are not truncated, so memory use is proportional to
    the longest text.
    """
    if window < 1 or fan_in < 2:
        raise ValueError(
            "a window has at least one word, and a node at least two senders"
        )
    partitioned_df = partition_documents(docs_df, part_bytes)

    def find_window_owners() -> DataFrame:
        runs_df = settle(
            find_candidate_runs(
                partitioned_df, window, depth, counters_per_window, fan_in
            )
        )
        # Deduplicate passages before exploding them, which repeats each word once per window.
        passages_df = settle(
            runs_df.groupBy("passage").agg(F.min("doc_id").alias("doc_id"))
        )
        candidates_df = runs_df.groupBy("part", "slot", "doc_id").agg(
            F.flatten(
                F.sort_array(F.collect_list(F.array("start", "n_windows")))
            ).alias("suspects")
        )
        return candidates_df.join(
            _find_first_occurrences(passages_df, window), "doc_id", "left"
        ).drop("doc_id")

    def deduplicate_partition(texts: pa.Table, candidates: pa.Table) -> pa.Table:
        output_batches = []
        for batch in rebatch_by_text_size(texts.to_batches()):
            aligned = candidates.take(pc.index_in(batch["slot"], candidates["slot"]))
            inputs = zip(
                iter_utf8_bytes(batch["text"]), aligned["suspects"], aligned["owned"]
            )
            columns = zip(*(_remove_duplicate_windows(*row, window) for row in inputs))
            output_batches.append(
                pa.record_batch([batch["doc_id"], *map(list, columns)], _RESULT_SCHEMA)
            )
        return pa.Table.from_batches(output_batches, _RESULT_SCHEMA)

    grouped_candidates = materialize_with_cleanup(
        docs_df.sparkSession, find_window_owners
    ).groupBy("part")
    result_df = (
        partitioned_df.groupBy("part")
        .cogroup(grouped_candidates)
        .applyInArrow(deduplicate_partition, from_arrow_schema(_RESULT_SCHEMA))
    )
    return result_df.withColumn("text", F.col("text").cast("string"))


def partition_documents(docs_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split documents into partitions of about `part_bytes` and materialize them, bucketed.

    Returns `doc_id`, `text`, `size`, the partition id `part` and `slot`, a row id within it.
    """

    def assign_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_part_id = TaskContext.get().partitionId() << 32
        n_rows = 0
        n_bytes = 0
        for batch in batches:
            offsets = n_bytes + sizes_to_offsets(batch["size"].to_numpy())
            with_part = batch.append_column(
                "part", pa.array(base_part_id + offsets[:-1] // part_bytes)
            )
            yield with_part.append_column(
                "slot", pa.array(n_rows + np.arange(len(batch)))
            )
            n_rows, n_bytes = n_rows + len(batch), offsets[-1]

    # Add a fixed per-row overhead, since rows without text still take up space.
    size_expr = "32 + nvl(octet_length(text), 0) AS size"
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text", size_expr)
    schema = "doc_id long, text string, size int, part long, slot long"
    return settle(texts_df.mapInArrow(assign_partition_ids, schema), bucket_by=["part"])


def find_candidate_runs(
    partitioned_df: DataFrame,
    window: int,
    depth: int,
    counters_per_window: float,
    fan_in: int,
) -> DataFrame:
    """Return each run of windows with an estimated count of 2 or more, and the `passage` it covers.

    The sketch has `depth` rows, each with at least `counters_per_window` cells per window. With
    values of 2 and 16, at most 1 in 250 unique windows is a false positive.
    """
    n_parts, n_bytes = partitioned_df.selectExpr(
        "count(DISTINCT part)", "nvl(sum(size), 1)"
    ).first()
    width_bits = max(
        1, int(counters_per_window * n_bytes / _BYTES_PER_WORD).bit_length()
    )
    n_nodes = max(2 * n_parts, get_shuffle_partitions(partitioned_df.sparkSession))
    sketch = CountMinSketch(depth, width_bits, n_nodes, fan_in)

    def build_partial_sketch(key: tuple, texts: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [windows.hashes for _, windows in _iter_window_batches(texts, window)]
        )
        return sketch.pieces(sketch.counters(hashes), (key[0].as_py(), 0), n_parts)

    def extract_candidate_runs(texts: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        window_batches = list(_iter_window_batches(texts, window))
        counters = sketch.counters(
            np.concatenate([windows.hashes for _, windows in window_batches])
        )
        repeated_cells = get_repeated_cells(counters, merged_sketch)
        run_batches = (
            _build_runs_batch(batch, x, sketch.may_repeat(x.hashes, repeated_cells))
            for batch, x in window_batches
        )
        return pa.Table.from_batches(run_batches, _RUNS_SCHEMA)

    grouped_texts = partitioned_df.groupBy("part")
    partial_sketches_df = grouped_texts.applyInArrow(
        build_partial_sketch, from_arrow_schema(PARTIAL_SKETCH_SCHEMA)
    )
    grouped_sketches = settle(
        merge_partial_sketches(sketch, partial_sketches_df, n_parts)
    ).groupBy("sender")
    return grouped_texts.cogroup(grouped_sketches).applyInArrow(
        extract_candidate_runs, from_arrow_schema(_RUNS_SCHEMA)
    )


def _iter_window_batches(
    texts: pa.Table, window: int
) -> Iterator[tuple[pa.RecordBatch, HashedWindows]]:
    """Yield a partition's rows in batches with their hashed windows, skipping null ids."""
    for batch in rebatch_by_text_size(texts.to_batches()):
        valid_batch = batch.filter(batch["doc_id"].is_valid())
        yield valid_batch, HashedWindows(valid_batch["text"], window)


def _build_runs_batch(
    batch: pa.RecordBatch, windows: HashedWindows, candidate_indices: np.ndarray
) -> pa.RecordBatch:
    starts = windows.starts()[candidate_indices]
    row_indices = np.searchsorted(windows.bounds, starts, side="right") - 1
    run_starts = find_run_starts(row_indices, starts - np.arange(len(starts)))
    starts, row_indices = starts[run_starts], row_indices[run_starts]
    n_windows = np.diff(run_starts, append=len(candidate_indices))
    n_words = n_windows + windows.size - 1
    passage_words = windows.words.take(concat_ranges(starts, n_words))
    passages = pa.ListArray.from_arrays(
        sizes_to_offsets(n_words).astype(np.int32), passage_words
    )
    key_columns = (batch[name].take(row_indices) for name in ("part", "slot", "doc_id"))
    position_columns = starts - windows.bounds[row_indices], n_windows
    return pa.record_batch(
        [*key_columns, *position_columns, pc.binary_join(passages, b" ")], _RUNS_SCHEMA
    )


def _find_first_occurrences(passages_df: DataFrame, window: int) -> DataFrame:
    """Return `doc_id` and `owned`, the hashes of the windows that first occur in that document.

    The hashes only identify windows within a document. Exploded windows are many times larger
    than their passages, so they are aggregated in several passes, each of which frees its shuffle
    files before the next begins.
    """
    windows_df = (
        passages_df.repartition(
            get_shuffle_partitions(passages_df.sparkSession), "passage"
        )
        .select("doc_id", F.split(F.col("passage").cast("string"), " ").alias("words"))
        .select(
            "*",
            F.explode(F.sequence(F.lit(1), F.size("words") - window + 1)).alias(
                "start"
            ),
        )
    )
    pass_col = F.expr(
        f"pmod(hash(words[start - 1], words[start + {window - 2}]), {_N_PASSES})"
    )
    owner_dfs = (
        windows_df.where(pass_col == pass_index)
        .groupBy(F.concat_ws(" ", F.slice("words", "start", window)).alias("wording"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("wording").alias("name"))
        for pass_index in range(_N_PASSES)
    )
    owned_hashes = F.collect_list("name").alias("owned")
    return union_all(map(settle, owner_dfs)).groupBy("doc_id").agg(owned_hashes)


def _remove_duplicate_windows(
    text: bytes, candidate_runs: pa.ListScalar, owned_hashes: pa.ListScalar, window: int
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    """Return one text's word count, removed word count, removed spans and deduplicated text."""
    words = text.split()
    runs = (
        candidate_runs.values.to_numpy()
        if candidate_runs.is_valid
        else np.zeros(0, np.int64)
    )
    duplicate_starts = concat_ranges(runs[::2], runs[1::2])
    if owned_hashes.is_valid:
        owned_set = set(owned_hashes.values.to_numpy().view(np.uint64).tolist())
        ngrams = (
            b" ".join(words[start : start + window])
            for start in duplicate_starts.tolist()
        )
        duplicate_starts = duplicate_starts.compress(
            [xxh64_intdigest(ngram, _SPARK_SEED) not in owned_set for ngram in ngrams]
        )
    spans = _windows_to_spans(duplicate_starts, window)
    kept_words, prev_end = [], 0
    for start, end in spans:
        kept_words += words[prev_end:start]
        prev_end = end
    kept_words += words[prev_end:]
    return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)


def _windows_to_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into half-open spans of word offsets."""
    if not len(starts):
        return []
    has_gap = starts[1:] - starts[:-1] > window
    first_starts = starts[np.append(True, has_gap)]
    last_starts = starts[np.append(has_gap, True)]
    return list(zip(first_starts.tolist(), (last_starts + window).tolist()))
