"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams (n = 1 to 3).
Spherical k-means fits several centroids per language, so that different scripts or registers are
not averaged into one unrepresentative centroid. A text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that similarity is far below the language's
baseline. Short texts always score lower, so the rejection threshold depends on text size.

Only clustering uses a sample. Document frequencies and thresholds are computed from all labelled
texts and collected as fixed-size tables. Prediction needs no shuffle. Fitting and predicting on
the same corpus extracts n-grams twice: once for document frequencies, and once for the scores
used by both the thresholds and the predictions.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    sizes_to_offsets,
    find_run_starts,
    broadcast_model,
    iter_utf8_bytes,
)
from keelbook.llm.model_files import read_model, write_model
from keelbook.llm.steps import settle
from keelbook.sources.workspace import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 400

_MODEL_KIND = "language model"
_N_BUCKETS = 1 << 16
_LONGEST_NGRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
# The baseline is the cosine similarity reached by 90% of a language's texts of a given size.
_BASELINE_QUANTILE = 0.1

RejectionThresholds = dict[str, tuple[np.ndarray, np.ndarray]]

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "n_ngrams": pa.int32(),
    }
)


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class Vectoriser:
    """Encodes text as sparse hashed n-gram weights. Runs of non-letters become one separator."""

    is_letter: np.ndarray = field(default_factory=_build_letter_table)
    idf: np.ndarray = field(default_factory=lambda: np.ones(_N_BUCKETS, np.float32))

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash buckets and their counts, both empty if there are no letters."""
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        letter_mask = self.is_letter.take(code_points)
        if not letter_mask.any():
            return np.zeros(0, np.intp), np.zeros(0, np.intp)
        keep_mask = np.append(True, letter_mask[1:] | letter_mask[:-1])
        code_points = (code_points * letter_mask)[keep_mask] + np.uint32(1)
        hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, _LONGEST_NGRAM):
            prefixes = hashes[-1][:-1]
            hashes.append(
                ((prefixes ^ (prefixes >> 15)) + code_points[length:])
                * _HASH_MULTIPLIER
            )
        buckets = np.sort(np.concatenate(hashes) >> 16)
        starts = find_run_starts(buckets)
        return (
            buckets[starts].astype(np.intp),
            np.append(starts[1:], len(buckets)) - starts,
        )

    def unit_vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's hash buckets and their L2-normalised sublinear TF-IDF weights."""
        buckets, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[buckets]
        return buckets, weights / (np.sqrt(weights @ weights) or np.float32(1))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier fitted by `fit_language_model`.

    Attributes:
        centroids: Matrix with one unit-length column per centroid.
        languages: The language of each centroid, sorted.
        limits: Rejection thresholds per language, as ascending square roots of text sizes and the
            minimum cosine similarity at each size.
    """

    vectoriser: Vectoriser
    centroids: np.ndarray
    languages: tuple[str, ...]
    limits: RejectionThresholds = field(default_factory=dict)

    def verdict(self, text: bytes) -> tuple[str, float, bool, int]:
        """Return a text's language, cosine similarity, rejection flag and distinct n-gram count."""
        buckets, weights = self.vectoriser.unit_vector(text)
        n_ngrams = len(buckets)
        if not n_ngrams or not self.languages:
            return UNDETERMINED, 0.0, not n_ngrams, n_ngrams
        similarities = weights @ self.centroids.take(buckets, axis=0)
        nearest = similarities.argmax()
        language = self.languages[nearest]
        score = min(1.0, float(similarities[nearest]))
        return (
            language,
            score,
            _is_below_threshold(self.limits, language, score, n_ngrams),
            n_ngrams,
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a language classifier on the `text` and `lang` columns.

    Clustering uses a hash-based sample of at most `sample_per_language` distinct texts per
    language. At prediction time, a text is rejected if its cosine similarity is below
    `rejection_ratio` times the baseline.

    Rows with a null language or no letters are ignored; if no rows remain, the model has no
    languages. Duplicate rows all count, except in the sample, which is deduplicated. The model
    does not depend on row order. Each task needs a megabyte of memory per language, so more than
    `MAX_LANGUAGES` languages raise `ValueError`.
    """
    train_df = _select_training_rows(labelled_df)
    model = _fit_centroids(train_df, centroids_per_language, sample_per_language)
    scored_df = train_df.withColumn(
        "verdict", identify_language(train_df.sparkSession, model, "text")
    )
    return replace(model, limits=_fit_rejection_thresholds(scored_df, rejection_ratio))


def fit_and_identify_language(
    docs_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_ratio: float = 0.4,
) -> DataFrame:
    """Fit a model on `docs_df`, add its predictions as a `verdict` column and drop `text`.

    Equivalent to `fit_language_model` followed by `identify_language`, but scores each text only
    once. Set `lang` to null to exclude a row from training. Any existing `verdict` is overwritten.
    """
    model = _fit_centroids(
        _select_training_rows(docs_df), centroids_per_language, sample_per_language
    )
    prediction = identify_language(docs_df.sparkSession, model, "text")
    scored_df = settle(docs_df.withColumn("verdict", prediction).drop("text"))
    thresholds = _fit_rejection_thresholds(scored_df, rejection_ratio)

    @F.arrow_udf("boolean")
    def is_below_threshold_udf(
        languages: pa.Array, scores: pa.Array, ngram_counts: pa.Array
    ) -> pa.Array:
        rows = zip(languages.to_pylist(), scores.to_pylist(), ngram_counts.to_pylist())
        return pa.array(
            [_is_below_threshold(thresholds, *row) for row in rows], pa.bool_()
        )

    below_threshold = is_below_threshold_udf(
        "verdict.lang", "verdict.score", "verdict.n_ngrams"
    )
    rejected = F.col("verdict.rejected") | below_threshold
    return scored_df.withColumn(
        "verdict", F.col("verdict").withField("rejected", rejected)
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct of `lang`, `score` (cosine similarity), `rejected` and `n_ngrams` per text.

    `lang` is the nearest language even when the text is rejected, with ties broken by code point
    order. Null, empty and letterless texts are labelled `und`, score 0 and are rejected. A model
    with no languages also labels all other texts `und`, but does not reject them. Texts are not
    truncated, so a task's memory use is proportional to its longest text.
    """
    get_model = broadcast_model(spark, model)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean,n_ngrams:int>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_model().verdict, iter_utf8_bytes(texts))), _PREDICTION_TYPE
        )

    # Mark as nondeterministic so that a filter on the prediction does not evaluate the UDF twice.
    return predict_udf.asNondeterministic()(text)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model to a new file, so that later batches are classified consistently."""
    thresholds = {
        language: np.stack(curve).tolist() for language, curve in model.limits.items()
    }
    metadata = {"languages": model.languages, "limits": thresholds}
    write_model(
        spark,
        path,
        _MODEL_KIND,
        metadata,
        idf=model.vectoriser.idf,
        centroids=model.centroids,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model saved at `path`."""
    saved = read_model(spark, path, _MODEL_KIND)
    thresholds = {
        language: tuple(np.array(curve)) for language, curve in saved["limits"].items()
    }
    vectoriser = Vectoriser(idf=saved["idf"])
    return LanguageModel(
        vectoriser, saved["centroids"], tuple(saved["languages"]), thresholds
    )


def _is_below_threshold(
    thresholds: RejectionThresholds, language: str, score: float, n_ngrams: int
) -> bool:
    return language in thresholds and bool(
        score < np.interp(n_ngrams**0.5, *thresholds[language])
    )


def _select_training_rows(labelled_df: DataFrame) -> DataFrame:
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key")
    keyed_df = labelled_df.select(F.col("lang").cast("string"), "text", sample_key)
    return keyed_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))


def _fit_centroids(
    train_df: DataFrame, n_centroids: int, sample_size: int
) -> LanguageModel:
    """Fit a model without thresholds, sampling the texts with the smallest `key` per language."""
    with scratch_scope(train_df.sparkSession):
        stats_df = settle(_compute_partition_stats(train_df, sample_size))
        vectoriser = _build_vectoriser(stats_df)
        key_bounds = _compute_sample_key_bounds(stats_df, sample_size)
    sample_df = train_df.filter(F.col("key") <= key_bounds[F.col("lang")]).distinct()
    clusters = _cluster_by_language(sample_df, sample_size, vectoriser, n_centroids)
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_BUCKETS)
    )
    return LanguageModel(
        vectoriser, centroids.T.copy(), tuple(clusters["lang"].to_pylist())
    )


def _compute_partition_stats(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Return one row per partition with document frequencies and each language's smallest keys.

    `n_texts` holds the document frequency of each bucket, followed by the total document count.
    """
    get_vectoriser = broadcast_model(train_df.sparkSession, Vectoriser())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_N_BUCKETS + 1, np.int64)
        min_keys = defaultdict(set)
        for batch in batches:
            doc_freqs[_N_BUCKETS] += len(batch)
            for buckets, _ in map(
                get_vectoriser().counts, iter_utf8_bytes(batch["text"])
            ):
                doc_freqs[buckets] += 1
            for lang, key in zip(batch["lang"].to_pylist(), batch["key"].to_pylist()):
                min_keys[lang].add(key)
            min_keys.update(
                {
                    lang: set(sorted(keys)[:sample_size])
                    for lang, keys in min_keys.items()
                }
            )
        keys = [(lang, key) for lang in min_keys for key in min_keys[lang]]
        key_array = pa.array(
            [keys], pa.list_(pa.struct({"lang": pa.string(), "key": pa.int64()}))
        )
        yield pa.record_batch({"n_texts": [doc_freqs], "least": key_array})

    return train_df.mapInArrow(
        aggregate_partition,
        "n_texts array<long>, least array<struct<lang:string,key:long>>",
    )


def _build_vectoriser(stats_df: DataFrame) -> Vectoriser:
    partial_counts_df = stats_df.selectExpr(
        "posexplode(n_texts) AS (bucket, n)"
    ).filter("n > 0")
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.ones(_N_BUCKETS + 1)
    smoothed[totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return Vectoriser(idf=(1 + np.log(smoothed[-1] / smoothed[:-1])).astype(np.float32))


def _compute_sample_key_bounds(stats_df: DataFrame, sample_size: int) -> Column:
    """Map each language to the smallest upper bound `2 ** n - 1` covering `sample_size` keys.

    The keys are hashes, so at most about twice that many fall within the bound.
    """
    keys_df = stats_df.selectExpr("inline(least)").distinct()
    bit_counts_df = keys_df.groupBy(
        "lang", F.length(F.bin("key")).alias("n_bits")
    ).count()
    histograms_df = bit_counts_df.groupBy("lang").agg(
        F.collect_list(F.struct("n_bits", "count"))
    )
    bounds = {}
    for lang, histogram in histograms_df.limit(MAX_LANGUAGES + 1).collect():
        n_bits, n_keys = zip(*sorted(histogram))
        bounds[lang] = (
            2 ** n_bits[np.searchsorted(np.cumsum(n_keys[:-1]), sample_size)] - 1
        )
    if len(bounds) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    return F.map_from_arrays(
        F.lit([*bounds]).cast("array<string>"),
        F.lit([*bounds.values()]).cast("array<long>"),
    )


def _cluster_by_language(
    sample_df: DataFrame, sample_size: int, vectoriser: Vectoriser, n_centroids: int
) -> pa.Table:
    """Cluster the languages in parallel and return a sorted table of `lang` and `centroid`."""
    get_vectoriser = broadcast_model(sample_df.sparkSession, vectoriser)

    def cluster_group(group: pa.Table) -> pa.Table:
        texts = group.sort_by("key")["text"][:sample_size].combine_chunks()
        centroids = _spherical_kmeans(
            list(map(get_vectoriser().unit_vector, iter_utf8_bytes(texts))), n_centroids
        )
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "number": np.arange(len(centroids)),
                "centroid": pa.array(centroids, pa.list_(pa.float32())),
            }
        )

    schema = "lang string, number long, centroid array<float>"
    clusters = sample_df.groupBy("lang").applyInArrow(cluster_group, schema).toArrow()
    return clusters.sort_by([("lang", "ascending"), ("number", "ascending")])


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> list[np.ndarray]:
    """Fit up to `k` dense unit centroids to sparse unit vectors, initialised round-robin."""
    vectors = [vector for vector in vectors if len(vector[0])]
    if not vectors:
        return []
    buckets, weights = map(np.concatenate, zip(*vectors))
    sizes = np.array([len(vector[0]) for vector in vectors])
    starts = sizes_to_offsets(sizes)[:-1]
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = np.repeat(assignments, sizes) * _N_BUCKETS + buckets
        sums = np.bincount(flat_indices, weights, k * _N_BUCKETS).reshape(k, -1)
        centroids = [
            (row / np.linalg.norm(row)).astype(np.float32) for row in sums if row.any()
        ]
        similarities = [
            np.add.reduceat(centroid[buckets] * weights, starts)
            for centroid in centroids
        ]
        assignments = np.argmax(similarities, axis=0)
    return centroids


def _fit_rejection_thresholds(
    scored_df: DataFrame, rejection_ratio: float
) -> RejectionThresholds:
    """Derive thresholds from the scores of correctly classified texts, by language and size bin.

    Scores are rounded to bound the aggregation state of the exact percentile. Each bin's baseline
    is capped at that of the next larger bin, so that many duplicates of one text cannot raise the
    threshold for other texts.
    """
    bin_rows = (
        scored_df.select(F.col("lang").cast("string"), "verdict")
        .filter("lang = verdict.lang AND verdict.n_ngrams > 0")
        .groupBy("lang", F.expr("ceil(2 * log2(verdict.n_ngrams))"))
        .agg(F.percentile(F.round("verdict.score", 3), _BASELINE_QUANTILE))
        .collect()
    )
    thresholds = {}
    for language in {row["lang"] for row in bin_rows}:
        size_bins, baselines = np.array(
            sorted(row[1:] for row in bin_rows if row[0] == language)
        ).T
        baselines = np.minimum(baselines, np.append(baselines[1:], 1))
        thresholds[language] = np.append(0, 2 ** (size_bins / 4)), np.append(
            0, rejection_ratio * baselines
        )
    return thresholds
