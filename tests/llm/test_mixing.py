"""Tests for resampling sources to target sizes using whole repeats plus one sampled copy."""

import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelbook.llm import jobs, mixing
from tests.llm.by_definition import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows, write_table
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, source_size long, weight double"


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 500_000]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", mixing.word_count("text")
    )
    assert sorted(rows_of(counts_df)) == [
        (n, len(split_words(text))) for n, text in enumerate(texts)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "w", source) for source in (None, "é", "b", "B", "a")],
        DOCUMENT_SCHEMA,
    )
    weighted_df = mixing.with_cycling_weights(
        mixing.compute_source_sizes(docs, F.lit(1)), (1, 2, 3)
    )
    assert dict(rows_of(weighted_df, "source", "weight")) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sources = [
        ("tiny", 10, 1.0),
        ("small", 100, 1.0),
        (None, 890, 1.0),
        ("empty", 0, 1.0),
    ]
    rates = mixing.compute_repetition_rates(
        spark.createDataFrame(sources, WEIGHTS_SCHEMA)
    )
    assert_same_rows(
        rows_of(rates, "source", "target", "rate"),
        [
            ("tiny", 30.0, 3.0),
            ("small", 300.0, 3.0),
            (None, 670.0, 67 / 89),
            ("empty", 0.0, 0.0),
        ],
    )


def test_oversized_budget_caps_every_weighted_source(spark):
    sources = spark.createDataFrame(
        [("a", 10, 5.0), ("b", 20, 1.0), ("c", 5, None)], WEIGHTS_SCHEMA
    )
    rates = mixing.compute_repetition_rates(sources, budget_share=10, max_repeats=2)
    assert dict(rows_of(rates, "source", "rate")) == {"a": 2, "b": 2, "c": 0}


def test_copy_counts_are_floor_or_ceil_of_rate_and_deterministic(spark):
    docs = documents(
        spark,
        [(n, "w", [None, "b", "c", "d"][n % 4]) for n in range(8000)],
        DOCUMENT_SCHEMA,
    )
    rates = spark.createDataFrame(
        [(None, 2.25), ("b", 0.5), ("c", 1.0)], ["source", "rate"]
    )
    resampled_df = mixing.resample_documents(docs, rates)
    assert resampled_df.dtypes == docs.dtypes
    copies = Counter(doc_id for (doc_id,) in rows_of(resampled_df, "doc_id"))
    for remainder, rate, allowed in [
        (0, 2.25, {2, 3}),
        (1, 0.5, {0, 1}),
        (2, 1, {1}),
        (3, 0, {0}),
    ]:
        counts = [copies[n] for n in range(remainder, 8000, 4)]
        assert set(counts) == allowed and sum(counts) == pytest.approx(
            2000 * rate, abs=80
        )
    rerun_df = mixing.resample_documents(docs.repartition(5), rates)
    assert Counter(doc_id for (doc_id,) in rows_of(rerun_df, "doc_id")) == copies
    reseeded_df = mixing.resample_documents(docs, rates, seed=1)
    assert Counter(doc_id for (doc_id,) in rows_of(reseeded_df, "doc_id")) != copies


def test_resamples_null_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "a b", None),
        (1, "a b", None),
        (2, "w " * 100, "big"),
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    resampled_df = mixing.resample_documents(
        docs, jobs.compute_sampling_rates(docs, mixing.word_count("text"))
    )
    assert Counter(rows_of(resampled_df.where("source IS NULL"), "doc_id")) == {
        (None,): 3,
        (1,): 6,
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCUMENT_SCHEMA)
    assert (
        rows_of(
            mixing.resample_documents(
                docs, jobs.compute_sampling_rates(docs, mixing.word_count("text"))
            )
        )
        == []
    )


def test_job_matches_reference_implementation(spark, tmp_path):
    def spark_hash(*values):
        return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)

    sources = ["big"] * 12 + ["a", "a", "a", "b", "b", None, "c"]
    rows = [(n, "w " * (n % 11), sources[n % len(sources)]) for n in range(400)]
    sizes = Counter(source for _, text, source in rows for _ in text.split())
    weights, targets = {"a": 1, "b": 2, "big": 3, "c": 1, None: 2}, {}
    while weights:
        unit_budget = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3.0 * sizes[s]
            for s, weight in weights.items()
            if weight * unit_budget > 3 * sizes[s]
        }
        targets |= capped or {
            source: weight * unit_budget for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    expected = []
    for n, text, source in rows:
        doc_hash = spark_hash(n.to_bytes(8, "little"), text.encode())
        uniform_draw = (
            spark_hash(doc_hash.to_bytes(8, "little"), bytes(4)) >> 11
        ) / 2**53
        full_copies, fraction = divmod(targets[source] / sizes[source], 1)
        sampled_size = n % 11 * int(full_copies + (uniform_draw < fraction))
        expected.append(
            (n, n % 11, sizes[source], targets[source], sampled_size, source)
        )
    data_dir = write_table(spark, tmp_path, "documents", rows, DOCUMENT_SCHEMA)
    assert_same_rows(rows_of(jobs.source_mix(spark, data_dir)), expected)


def test_job_approximates_targets_without_python_udfs(spark, sample_dir, capsys):
    result = jobs.source_mix(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    rows = result.collect()
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert sorted(row[:2] for row in rows) == sorted(
        (n, len(split_words(text))) for n, text in texts
    )
    assert all(row.taken in range(0, 3 * row.size + 1, row.size or 1) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        max_stddev = sum(row.size**2 for row in source_rows) ** 0.5 / 2
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=4 * max_stddev
        )
