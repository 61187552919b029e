"""Find terms with a high document frequency by level-wise pruning of byte prefixes.

Most distinct terms in a corpus are rare. A term's document frequency cannot exceed that of any of
its prefixes, so short prefixes are counted first and only the frequent ones are extended, doubling
in length at each level. Terms with a pruned prefix are filtered out within their partition and are
never shuffled. A prefix shorter than its level's length is a complete term.

The texts are scanned once. Each document belongs to exactly one slice, so a prefix's document
frequency is the sum of its per-slice counts, and every level is pre-aggregated before its shuffle.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    sizes_to_offsets,
    find_run_starts,
    iter_sorted_groups,
    split_words,
    rebatch_by_text_size,
)
from keelbook.llm.sieve import sieve
from keelbook.llm.steps import settle, materialize_with_cleanup
from keelbook.operators.joins import union_all

_TERM_BYTE_MAP = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_SLICE_BYTES = 8 << 20


def find_frequent_terms(
    docs: DataFrame, *, min_documents: int = 10, first_length: int = 4
) -> DataFrame:
    """Find the terms that occur in at least `min_documents` documents of a language.

    Reads `lang` and `text`, treating nulls as empty, and returns `lang`, `term` and `n_documents`.
    Every row counts as a document, including duplicates. Terms may have any length. `first_length`
    is the initial prefix length in bytes and does not affect the result.
    """
    if first_length < 1:
        raise ValueError("a prefix has at least one byte")

    def refine_prefixes() -> DataFrame:
        candidates = settle(_extract_candidate_terms(docs, first_length))
        complete_terms = []
        for level in count():
            prefix_length = first_length << level
            prefix = F.substring("term", 1, prefix_length)
            prefix_counts = candidates.groupBy("lang", prefix.alias("term")).agg(
                F.sum(F.col("n_documents")[level]).alias("n_documents")
            )
            frequent_prefixes = settle(
                prefix_counts.filter(F.col("n_documents") >= min_documents)
            )
            is_extendable = F.length("term") >= prefix_length
            complete_terms.append(frequent_prefixes.filter(~is_extendable))
            to_extend = frequent_prefixes.filter(is_extendable).select("lang", "term")
            if to_extend.isEmpty():
                return union_all(complete_terms).withColumn(
                    "term", F.col("term").cast("string")
                )
            candidates = sieve(
                candidates.filter(is_extendable), ["lang", prefix], to_extend
            )
            # Too many candidates remain after the first level to be worth materializing again.
            candidates = settle(candidates) if level else candidates

    return materialize_with_cleanup(docs.sparkSession, refine_prefixes)


def count_terms_by_source(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the occurrences of each `lang` and `term` in `terms` by source.

    Reads `lang`, `source` and `text`, treating nulls as empty. The `counts` output column has one
    (`source`, `n`) struct for each source that contains the term.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, source), group in iter_sorted_groups(batches, "lang", "source"):
            for batch in rebatch_by_text_size(group, _SLICE_BYTES):
                batch_terms, counts = (
                    split_words(batch["text"], _TERM_BYTE_MAP)[0]
                    .value_counts()
                    .flatten()
                )
                columns = [
                    pa.repeat(lang, len(batch_terms)),
                    pa.repeat(source, len(batch_terms)),
                    batch_terms,
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "source", "term", "n"])

    join_keys = ["lang", "term"]
    vocabulary = terms.select("lang", F.col("term").cast("binary"))
    partial_counts = _sort_texts_by(docs, "lang", "source").mapInArrow(
        count_terms, "lang string, source string, term binary, n long"
    )
    return (
        sieve(partial_counts, join_keys, vocabulary)
        .groupBy(*join_keys, "source")
        .agg(F.sum("n").alias("n"))
        .join(vocabulary, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("source", "n")).alias("counts"))
        .withColumn("term", F.col("term").cast("string"))
    )


def _sort_texts_by(docs: DataFrame, *keys: str) -> DataFrame:
    non_null_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in (*keys, "text")
    )
    return docs.select(*non_null_columns).sortWithinPartitions(*keys)


def _extract_candidate_terms(docs: DataFrame, first_length: int) -> DataFrame:
    """Return the distinct terms of each single-language slice, with `n_documents` per level."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), group in iter_sorted_groups(batches, "lang"):
            for batch in rebatch_by_text_size(group, _SLICE_BYTES):
                words, offsets = split_words(batch["text"], _TERM_BYTE_MAP)
                if len(words):
                    words = words.dictionary_encode()
                    documents = np.repeat(np.arange(len(batch)), np.diff(offsets))
                    counts = _count_documents_by_level(words, documents, first_length)
                    columns = [pa.repeat(lang, len(counts)), words.dictionary, counts]
                    yield pa.record_batch(columns, ["lang", "term", "n_documents"])

    schema = "lang string, term binary, n_documents array<int>"
    return _sort_texts_by(docs, "lang").mapInArrow(extract_terms, schema)


def _count_documents_by_level(
    words: pa.DictionaryArray, documents: np.ndarray, first_length: int
) -> pa.ListArray:
    """Return each term's prefix document counts, up to the level at which the term is complete.

    A prefix's distinct document count is assigned to one representative term, and its other terms
    get 0. The choice is arbitrary, since they are all kept or pruned together up to that level.
    """
    terms = words.dictionary
    n_levels = np.frexp(pc.binary_length(terms).to_numpy() // first_length)[1] + 1
    offsets = sizes_to_offsets(n_levels)
    counts = np.zeros(offsets[-1], np.int32)
    term_ids, documents = _deduplicate_pairs(words.indices.to_numpy(), documents)
    for level in range(n_levels.max()):
        active_terms = np.flatnonzero(n_levels > level)
        is_active = n_levels[term_ids] > level
        term_ids = term_ids[is_active]
        documents = documents[is_active]
        prefixes = pc.binary_slice(terms.take(active_terms), 0, first_length << level)
        prefix_ids = np.zeros(len(terms), np.int32)
        prefix_ids[active_terms] = prefixes.dictionary_encode().indices.to_numpy()
        n_documents = np.bincount(
            _deduplicate_pairs(prefix_ids[term_ids], documents)[0]
        )
        representatives = np.zeros(len(n_documents), np.int64)
        representatives[prefix_ids[active_terms]] = active_terms
        counts[offsets[representatives] + level] = n_documents
    return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
