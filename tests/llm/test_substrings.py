"""Tests that substring deduplication is exact despite count-min sketch false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.llm import jobs, statements
from keelbook.llm.substrings import (
    remove_repeated_windows,
    partition_documents,
    find_candidate_runs,
)
from keelbook.llm.window_sketch import CountMinSketch, added
from tests.llm.by_definition import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, rows_of


def make_repetitive_rows():
    """Return rows with a small vocabulary, so windows repeat, and null, negative or duplicate IDs."""
    rng = random.Random(1)
    ids = [None, -(2**63), 2**63 - 1, *range(-5, 60)]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("abcdeÉ", k=n % 40))) for n in range(90)
    ]
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 50_000)
    rows += [
        (100 + n, f"{generate_text(rng, 5)}\n{passage}\t{generate_text(rng, 5)}")
        for n in range(50)
    ]
    rows += [
        (200, long_text),
        (201, long_text[100_000:] + " changed " + long_text[:90_000]),
    ]
    return [*rows, *rows[:5], *enumerate(EDGE_CASE_TEXTS * 2, 300)]


@pytest.mark.parametrize(
    "sketch",
    [{}, {"depth": 1, "counters_per_window": 0.5}, {"part_bytes": 2000, "fan_in": 3}],
)
def test_result_matches_brute_force(spark, sketch):
    result = remove_repeated_windows(
        documents(spark, make_repetitive_rows()), window=4, **sketch
    )
    actual = rows_of(result, "doc_id", "n_words", "n_removed", "text")
    assert_same_rows(actual, remove_repeated_substrings(make_repetitive_rows(), 4))


def test_first_document_keeps_internal_repeats(spark):
    docs = documents(spark, [(2, "x a b c y a b z"), (1, "a b c a b c"), (3, "b c y")])
    result = remove_repeated_windows(docs, window=3).orderBy("doc_id")
    assert rows_of(result, "text", "removed_spans") == [
        ("a b c a b c", []),
        ("x y a b z", [(1, 4)]),
        ("", [(0, 3)]),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 60), max_size=20), min_size=1), st.integers(1, 3)
)
def test_merged_sketches_match_global_sketch_and_never_undercount(partitions, depth):
    sketch = CountMinSketch(depth, width_bits=5)
    windows = sum(partitions, [])
    hashes = np.array(windows, np.uint64)
    merged = added(
        sketch.counters(np.array(partition, np.uint64)) for partition in partitions
    )
    assert np.array_equal(merged, sketch.counters(hashes))
    repeated_indices = {
        n for n, window in enumerate(windows) if windows.count(window) > 1
    }
    assert repeated_indices <= set(
        sketch.may_repeat(hashes, merged[merged % 2 == 1] // 2)
    )


@pytest.mark.parametrize("fan_in", [4, 1024])
def test_sketch_flags_all_repeats_with_few_false_positives(spark, fan_in):
    unique_rows = [(n, " ".join(f"w{n}.{m}" for m in range(204))) for n in range(100)]
    partitioned_docs = partition_documents(
        documents(spark, [*unique_rows, (100, unique_rows[0][1])]), part_bytes=15_000
    )
    runs = find_candidate_runs(
        partitioned_docs, window=5, depth=2, counters_per_window=16, fan_in=fan_in
    )
    candidate_counts = dict(rows_of(runs.groupBy("doc_id").sum("n_windows")))
    assert candidate_counts.pop(0) == candidate_counts.pop(100) == 200
    assert sum(candidate_counts.values()) < 0.01 * 99 * 200
    assert (
        get_physical_plan(runs).count("Exchange")
        == get_physical_plan(runs).count("hashpartitioning(sender")
        == 1
    )


def test_handles_empty_input_and_null_text(spark):
    assert rows_of(remove_repeated_windows(documents(spark, []))) == []
    assert rows_of(remove_repeated_windows(documents(spark, [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.substring_dedup(spark, sample_dir)
    assert_matches_corpus_sql(result, statements.SUBSTRING_DEDUP, sample_dir)
