"""Tests that SimHash fingerprints, pairs and groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from keelbook.llm import jobs
from keelbook.llm.simhash import (
    find_near_duplicate_pairs,
    near_duplicate_groups,
    deduplicate_by_group,
)
from tests.llm.by_definition import find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of


def make_near_duplicate_chain():
    """Return a chain of one-word edits whose ends match only transitively, plus edge cases."""
    rng = random.Random(1)
    words, rows = generate_text(rng, 600).split(), []
    for doc_id in rng.sample(range(1000), 120):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    edge_cases = [
        (None, rows[0][1]),
        (None, "only null"),
        (-1, "two words"),
        (7, generate_text(rng, 70_000)),
    ]
    return [*rows, *rows[:3], *enumerate(EDGE_CASE_TEXTS, 2000), *edge_cases]


def test_groups_match_brute_force(spark):
    groups = near_duplicate_groups(documents(spark, make_near_duplicate_chain()))
    actual = rows_of(groups, "doc_id", "fingerprint", "component_id")
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert_same_rows(unsigned_rows, find_near_duplicates(make_near_duplicate_chain()))


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (1, 4), (2, 8), (3, 64)]
)
def test_splitting_skewed_buckets_preserves_all_pairs(spark, max_distance, max_bucket):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 17)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 5))
        for n in range(600)
    }
    fingerprints = sorted(bits - (bits >> 63 << 64) for bits in cluster)
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    assert sorted(
        rows_of(find_near_duplicate_pairs(fingerprints_df, max_distance, max_bucket))
    ) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "repeats", [[], [(3, "a b c d", "y"), (3, "a b c d", "x"), (5, None, "x")]]
)
def test_deduplication_keeps_one_row_per_group(spark, repeats):
    expected = [
        (3, "a b c d", "x"),
        (3, "other text", "x"),
        (5, None, "x"),
        (None, "alone", "x"),
    ]
    near_duplicates = [(None, "A b c d", "x"), (4, "a  B c d", "x"), (6, "", "x")]
    docs = documents(
        spark,
        [*repeats, *near_duplicates, *expected],
        "doc_id long, text string, source string",
    )
    result = deduplicate_by_group(docs, near_duplicate_groups(docs))
    assert result.dtypes == docs.dtypes
    assert_same_rows(rows_of(result, "doc_id", "text", "source"), expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows_of(deduplicate_by_group(docs, near_duplicate_groups(docs))) == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = find_near_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_same_rows(rows_of(jobs.simhash_dedup(spark, sample_dir)), expected_hex)
