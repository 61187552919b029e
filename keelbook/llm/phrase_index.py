"""A positional inverted index of a corpus, with phrase search.

The index is split into segments of a few megabytes of text, each with its own posting list per
term. Building it needs no shuffle, and segment size bounds the list length even for common terms.

A search has two stages. First, the stored term counts determine each phrase's rarest term, and the
phrase is routed only to segments containing that term. Second, each segment's required posting
lists are fetched once, however many phrases use them. The phrases are then matched in batches by
shifting the lists by their term offsets and intersecting them, rarest term first.

Only A-Z are lowercased. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelbook.llm.batches import (
    to_binary_array,
    iter_bounded_slices,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    iter_sorted_groups,
    split_words,
    rebatch_by_text_size,
)
from keelbook.llm.documents import select_key_and_text
from keelbook.llm.sieve import sieve
from keelbook.llm.steps import settle

_TERM_BYTE_MAP = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"
_POSITION_SENTINEL = 1 << 31

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "n_words": pa.int64()}
)
# Each segment has one `documents` row plus one row per term. A term's `positions` holds `n`
# ascending 32-bit word offsets into the segment's concatenated documents.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "n": pa.int64(),
        "positions": pa.binary(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted positional index of a corpus, built once and reused across phrase searches."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, *, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word of `text`, writing to the new directory `path` or to a scratch table.

        Each row is a separate document, even if its `doc_id` is null or duplicated. A null text
        has no words. A text longer than `segment_bytes` is not split and enlarges its segment.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(rebatch_by_text_size(batches, segment_bytes)):
                yield from _build_segment_batches(
                    TaskContext.get().partitionId() << 32 | index, batch
                )

        table = select_key_and_text(docs).mapInArrow(
            build_segments, from_arrow_schema(_INDEX_SCHEMA)
        )
        if path is None:
            return cls(settle(table))
        table.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `text_hash` and `n_words`, keyed by `segment`, `slot`."""
        exploded = self.table.select(
            "segment", F.posexplode("documents").alias("slot", "document")
        )
        return exploded.select("segment", "slot", "document.*")

    def search(
        self,
        items: DataFrame,
        *,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 1 << 20,
    ) -> DataFrame:
        """Find occurrences of the phrases in `items`, a DataFrame of `item_id` and `text`.

        An item's phrases are its n-grams of `window` words, or its whole text if it is shorter; an
        item without words has none. A phrase matches where its words appear in order with at most
        `slop` intervening words in total, and the match is `exact` if there are none.

        Returns `segment`, `slot`, `doc_id`, `item_id`, `exact`, and the zero-based word positions
        `start` (inclusive) and `end` (exclusive). Overlapping matches with the same item and
        `exact` value are merged into one row, and duplicate items count once.

        Each task holds about `block_bytes` of items at a time, so the item count is not limited.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        queries, posting_lists = self.fetch(items, window)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_rows = None
            for (segment, is_query), group in iter_sorted_groups(
                batches, "segment", "is_visit"
            ):
                if is_query:
                    query_batches = rebatch_by_text_size(group, block_bytes)
                    yield _search_segment(
                        segment, _Postings(index_rows), query_batches, window, slop
                    )
                else:
                    index_rows = pa.Table.from_batches(group)

        item_type = items.schema["item_id"].dataType.simpleString()
        return (
            posting_lists.unionByName(queries, allowMissingColumns=True)
            .withColumn("is_visit", F.isnotnull("item"))
            .repartition("segment")
            .sortWithinPartitions("segment", "is_visit")
            .mapInArrow(
                search_segments,
                f"segment long, slot int, doc_id long, item_id {item_type}, "
                "exact boolean, start long, end long",
            )
        )

    def fetch(self, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
        """Return the data a search shuffles: query spans by `segment`, and their index rows."""
        lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        tokenized = settle(
            items.select(
                "item_id",
                F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias(
                    "words"
                ),
            )
            .distinct()
            .withColumn("item", F.monotonically_increasing_id())
        )
        # Append a null term so that each segment's `documents` row is fetched too.
        explode_terms_sql = (
            "explode(CAST(array_append({}, NULL) AS array<binary>)) AS term".format
        )
        vocabulary = settle(tokenized.selectExpr(explode_terms_sql("words")).distinct())
        pruned_index = sieve(self.table, ["term"], vocabulary)
        counts = settle(pruned_index.select("segment", "term", "n"))
        queries = settle(
            _rarest_term_spans(tokenized, counts, window)
            .join(counts, "term")
            .drop("term", "n")
        )
        required_keys = queries.selectExpr(
            "segment", explode_terms_sql("split(text, ' ')")
        )
        return queries, sieve(pruned_index, ["segment", "term"], required_keys).drop(
            "n"
        )


def _rarest_term_spans(
    items: DataFrame, term_counts: DataFrame, window: int
) -> DataFrame:
    """Merge consecutive phrases that share their rarest term into spans.

    Returns `item`, `item_id`, the rarest `term` and the span's `text`. A word missing from the
    corpus ranks as the rarest, so phrases containing it are not routed to any segment.
    """
    phrase_window = (
        Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    )
    rarest = F.min(F.struct("total", "place", "term")).over(phrase_window)
    return (
        items.selectExpr(
            "item", "size(words) AS n_words", "posexplode(words) AS (place, word)"
        )
        .withColumn("term", F.col("word").cast("binary"))
        .join(
            term_counts.groupBy("term").agg(F.sum("n").alias("total")), "term", "left"
        )
        .withColumn("rarest", rarest)
        .where(f"place = 0 OR place + {window} <= n_words")
        .groupBy("item", "rarest")
        .agg(F.min("place").alias("first"), F.count("*").alias("n_phrases"))
        .join(items, "item")
        .selectExpr(
            "item",
            "item_id",
            "rarest.term",
            f"array_join(slice(words, first + 1, n_phrases + {window - 1}), ' ') AS text",
        )
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the vocabulary, term IDs and text boundaries."""
    words, bounds = split_words(texts, _TERM_BYTE_MAP)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds


def _build_segment_batches(
    segment: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    terms, term_ids, bounds = _encode_words(batch["text"])
    columns = [batch["doc_id"], batch["text_hash"], pa.array(np.diff(bounds))]
    documents = pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT_TYPE))
    document_list = pa.ListArray.from_arrays([0, len(batch)], documents)
    yield pa.record_batch(
        [[segment], [None], [None], [None], document_list], _INDEX_SCHEMA
    )

    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    sizes = np.bincount(term_ids)
    columns = [
        np.full(len(terms), segment),
        terms,
        sizes,
        to_binary_array(positions, sizes_to_offsets(sizes)),
    ]
    yield pa.record_batch(
        [*columns, pa.nulls(len(terms), document_list.type)], _INDEX_SCHEMA
    )


class _Postings:
    """A subset of a segment's posting lists, packed as one sorted array of (term ID, position)."""

    def __init__(self, index_rows: pa.Table):
        term_rows = index_rows.filter(index_rows["term"].is_valid())
        data, byte_bounds = flatten_bytes(term_rows["positions"].combine_chunks())
        self.terms = term_rows["term"].combine_chunks()
        self.documents = index_rows["documents"].drop_null()[0].values
        self.document_bounds = sizes_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        self.positions = data.view("<u4").astype(np.int64)
        self.firsts = byte_bounds[:-1] // 4
        self.sizes = np.diff(byte_bounds) // 4
        term_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self._keys = np.append(term_ids << 32 | self.positions, np.iinfo(np.int64).max)

    def next_at(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or `_POSITION_SENTINEL`."""
        next_keys = self._keys[np.searchsorted(self._keys, term_ids << 32 | positions)]
        return np.minimum(next_keys - (term_ids << 32), _POSITION_SENTINEL)

    def slot_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the slot of the document containing each position."""
        return np.searchsorted(self.document_bounds, positions, side="right") - 1


def _search_segment(
    segment: int,
    postings: _Postings,
    query_batches: Iterator[pa.RecordBatch],
    window: int,
    slop: int,
) -> pa.RecordBatch:
    """Search one segment with each query batch in turn and return the merged matches."""
    spans, matched = [], []
    for batch in query_batches:
        spans.append(_find_occurrences(postings, batch["text"], window, slop))
        matched.append(batch.select(["item", "item_id"]).take(spans[-1][0] // 2))
    (span_key, start, end), matched = np.hstack(spans), pa.Table.from_batches(matched)
    _, first_rows, item_idx = np.unique(
        matched["item"].to_numpy(), return_index=True, return_inverse=True
    )
    span_key, start, end = _merge_overlapping_spans(
        2 * item_idx + span_key % 2, start, end
    )
    slot = postings.slot_at(start)
    return pa.record_batch(
        {
            "segment": np.full(len(slot), segment),
            "slot": slot.astype(np.int32),
            "doc_id": postings.documents.field("doc_id").take(slot),
            "item_id": matched["item_id"]
            .combine_chunks()
            .take(first_rows[span_key // 2]),
            "exact": span_key % 2 == 1,
            "start": start - postings.document_bounds[slot],
            "end": end - postings.document_bounds[slot],
        }
    )


def _find_occurrences(
    postings: _Postings, texts: pa.Array, window: int, slop: int
) -> np.ndarray:
    """Return the span keys and segment-relative start and end positions of all matches.

    A span key is twice the text's index, plus 1 for an exact match.
    """
    text_idx, term_ids, offsets = _encode_phrases(postings, texts, window)
    spans = [np.zeros((3, 0), np.int64)]
    n_candidates = postings.sizes[term_ids].min(axis=1) * (slop + 1)
    for chunk in iter_bounded_slices(n_candidates, 1 << 20):
        phrase, start = _intersect_postings(
            postings, term_ids[chunk], offsets[chunk], slop
        )
        phrase, start, end = _verify_candidates(
            postings, term_ids[chunk], offsets[chunk], slop, phrase, start
        )
        is_exact = end - start == offsets[chunk][phrase, -1] + 1
        spans.append(
            _merge_overlapping_spans(text_idx[chunk][phrase] * 2 + is_exact, start, end)
        )
    return np.hstack(spans)


def _encode_phrases(
    postings: _Postings, texts: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, term IDs and offsets of each distinct phrase.

    Phrases with a term missing from the segment are dropped. A phrase shorter than the window is
    padded by repeating its last term and offset.
    """
    vocabulary, term_ids, bounds = _encode_words(texts)
    term_ids = (
        pc.index_in(vocabulary, postings.terms).fill_null(-1).to_numpy()[term_ids]
    )
    n_words = np.diff(bounds)
    n_phrases = np.maximum(n_words - window + 1, n_words > 0)
    text_idx = np.repeat(np.arange(len(n_words)), n_phrases)
    starts = concat_ranges(bounds[:-1], n_phrases)
    lengths = np.minimum(n_words, window)[text_idx]
    cumulative_missing = sizes_to_offsets(term_ids < 0)
    all_present = cumulative_missing[starts + lengths] == cumulative_missing[starts]
    offsets = np.minimum(np.arange(window), lengths[all_present, None] - 1)
    phrases = np.hstack(
        [
            text_idx[all_present, None],
            term_ids[starts[all_present, None] + offsets],
            offsets,
        ]
    )
    phrases = np.unique(phrases, axis=0)
    return phrases[:, 0], phrases[:, 1 : window + 1], phrases[:, window + 1 :]


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate phrases and starts where each term is 0 to `slop` words past its offset."""
    rarest_first = np.argsort(postings.sizes[term_ids], axis=1)
    term_ids, offsets = (
        np.take_along_axis(matrix, rarest_first, axis=1)
        for matrix in (term_ids, offsets)
    )
    sizes = postings.sizes[term_ids[:, 0]]
    phrase = np.repeat(np.arange(len(term_ids)), sizes)
    max_start = (
        postings.positions[concat_ranges(postings.firsts[term_ids[:, 0]], sizes)]
        - offsets[phrase, 0]
    )
    phrase = np.repeat(phrase, slop + 1)
    start = (max_start[:, None] - np.arange(slop + 1)).ravel()
    phrase = phrase[start >= 0]
    start = start[start >= 0]
    for column in range(1, term_ids.shape[1]):
        expected = start + offsets[phrase, column]
        within_slop = (
            postings.next_at(term_ids[phrase, column], expected) <= expected + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
    return phrase, start


def _verify_candidates(
    postings: _Postings,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    slop: int,
    phrase: np.ndarray,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep candidates whose words appear in order within one document, and add end positions."""
    first = last = postings.next_at(term_ids[phrase, 0], start)
    for column in range(1, term_ids.shape[1]):
        step = offsets[phrase, column] - offsets[phrase, column - 1]
        last = postings.next_at(term_ids[phrase, column], last + step)
    is_match = (first == start) & (last - start <= offsets[phrase, -1] + slop)
    is_match &= postings.slot_at(start) == postings.slot_at(last)
    return phrase[is_match], start[is_match], last[is_match] + 1


def _merge_overlapping_spans(
    span_key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans with the same key, returning stacked keys, starts and ends."""
    order = np.argsort(span_key << 32 | start)
    span_key = span_key[order]
    start = start[order]
    end = end[order]
    prev_max_end = np.append(-1, np.maximum.accumulate(span_key << 32 | end))[:-1]
    group_starts = np.flatnonzero((span_key << 32 | start) >= prev_max_end)
    return np.stack(
        [
            span_key[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
