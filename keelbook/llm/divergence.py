"""Measure term distribution divergence between sources and find each source's distinctive terms.

Each source and each language has a smoothed probability distribution over the frequent terms,
scaled by 10^9. Distributions are compared by triangular discrimination, the sum of
`(p - q)^2 / (p + q)`. All arithmetic is integer, so the result does not depend on partitioning.

Only nonzero counts are stored or shuffled. Each task receives one shard of a language's terms and
its full source list, builds a dense matrix, and compares one band of sources with all the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelbook.llm.frequent_terms import find_frequent_terms, count_terms_by_source
from keelbook.llm.steps import settle

_SMOOTHING = 2
_PARTIAL_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("lang", "source", "part", "item"), pa.string()),
        "value": pa.int64(),
    }
)


def compute_source_divergences(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    n_marking_terms: int = 10,
    shard_cells: int = 1 << 17,
    band_sources: int = 256,
) -> DataFrame:
    """Compute pairwise source divergences and distinctive terms within each language.

    Reads `lang`, `source` and `text`. Returns `lang`, `source`, `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its documents.
    Given N occurrences of those terms in a source or language, a term that occurs n times has the
    scaled probability `1 + 10^9 (n + 2) div (N + 2 V)`.

    - `pair` rows have each other source of the language as `item` and the divergence as `value`.
    - `term` rows have the top `n_marking_terms` terms that occur in the source and are most
      overrepresented relative to the language.

    Ranks start at 1 per source and part, ordered by descending value and then by the item's UTF-8
    bytes. Nulls are treated as empty strings, and duplicate rows are counted separately. Sources
    without terms are still included, all divergences are 0 for a language without frequent terms,
    and empty input gives empty output. Each task holds about `shard_cells` probabilities and emits
    results for up to `band_sources` sources; neither setting affects the result.
    """
    counts = settle(
        count_terms_by_source(
            docs, find_frequent_terms(docs, min_documents=min_documents)
        )
    )
    sources = settle(_compute_source_totals(docs, counts))
    source_flags = sources.selectExpr("lang", "1 AS is_source").union(
        counts.selectExpr("lang", "0")
    )
    language_stats = settle(
        source_flags.groupBy("lang")
        .agg(
            F.expr("sum(is_source) AS n_sources"),
            F.expr("sum(1 - is_source) AS n_terms"),
        )
        .selectExpr(
            "lang",
            "n_terms",
            f"n_terms * n_sources div {shard_cells} + 1 AS n_shards",
            f"(n_sources - 1) div {band_sources} + 1 AS n_bands",
        )
    )
    explode_bands = "explode(sequence(0L, n_bands - 1))"
    term_tiles = counts.join(language_stats, "lang").selectExpr(
        "lang AS term_lang",
        "pmod(xxhash64(term), n_shards) AS term_shard",
        f"{explode_bands} AS term_band",
        "term",
        "counts",
    )
    source_tiles = sources.join(language_stats, "lang").selectExpr(
        "*", "explode(sequence(0L, n_shards - 1)) AS shard", f"{explode_bands} AS band"
    )

    def compare_sources(tile_sources: pa.Table, tile_terms: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_partial_results(tile_sources, tile_terms, n_marking_terms),
            _PARTIAL_RESULT_SCHEMA,
        )

    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        source_tiles.groupBy("lang", "shard", "band")
        .cogroup(term_tiles.groupBy("term_lang", "term_shard", "term_band"))
        .applyInArrow(compare_sources, from_arrow_schema(_PARTIAL_RESULT_SCHEMA))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(f"part = 'pair' OR rank <= {n_marking_terms}")
    )


def compute_smoothed_probabilities(
    counts: np.ndarray, totals: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return additively smoothed probabilities as integers scaled by 10^9.

    Uses long division, three digits at a time, which is exact for up to 10^15 words.
    """
    divisors = np.maximum(totals + _SMOOTHING * n_terms, 1)
    probabilities, remainder = 0, counts + _SMOOTHING
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, divisors)
        probabilities = 1000 * probabilities + digits
    return probabilities + 1


def _compute_source_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the `total` frequent term count for every `lang` and `source`, including zeros."""
    key_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("lang", "source")
    )
    source_counts = docs.selectExpr(*key_exprs, "0L AS n").union(
        counts.selectExpr("lang", "inline(counts)")
    )
    return source_counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))


def _compute_partial_results(
    sources: pa.Table, terms: pa.Table, n_top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's partial divergences and most distinctive terms for each source in a band."""
    sources = sources.sort_by("source")
    terms = terms.sort_by("term")
    tile = sources.slice(0, 1).to_pylist()[0]
    source_names = sources["source"].combine_chunks()
    totals = sources["total"].to_numpy()
    vocabulary = terms["term"].combine_chunks()
    counts = _build_count_matrix(source_names, terms["counts"].combine_chunks())
    source_probs = compute_smoothed_probabilities(
        counts, totals[:, None], tile["n_terms"]
    )
    lang_probs = compute_smoothed_probabilities(
        counts.sum(axis=0), totals.sum(), tile["n_terms"]
    )

    def build_batch(
        source_idx: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        key_columns = (
            pa.repeat(value, len(items))
            for value in (tile["lang"], source_names[source_idx], part)
        )
        return pa.record_batch([*key_columns, items, values], _PARTIAL_RESULT_SCHEMA)

    for source_idx in range(tile["band"], len(source_names), tile["n_bands"]):
        other_indices = np.delete(np.arange(len(source_names)), source_idx)
        divergences = _triangular_discrimination(
            source_probs[source_idx], source_probs[other_indices]
        ).sum(axis=1)
        yield build_batch(
            source_idx, "pair", source_names.take(other_indices), divergences
        )

        overrepresented = np.flatnonzero(
            (counts[source_idx] > 0) & (source_probs[source_idx] > lang_probs)
        )
        scores = _triangular_discrimination(
            source_probs[source_idx, overrepresented], lang_probs[overrepresented]
        )
        top_indices = np.argsort(-scores, kind="stable")[:n_top_terms]
        yield build_batch(
            source_idx,
            "term",
            vocabulary.take(overrepresented[top_indices]),
            scores[top_indices],
        )


def _build_count_matrix(sources: pa.Array, counts: pa.ListArray) -> np.ndarray:
    """Expand sparse counts into a dense source-by-term matrix."""
    source_names, values = counts.flatten().flatten()
    matrix = np.zeros((len(sources), len(counts)), np.int64)
    indices = (
        pc.index_in(source_names, sources).to_numpy(),
        counts.value_parent_indices().to_numpy(),
    )
    matrix[indices] = values.to_numpy()
    return matrix


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
