"""Test frequent-term prefix refinement and source divergence against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelbook.llm import frequent_terms as refinement
from keelbook.llm import jobs, statements
from keelbook.llm.divergence import (
    compute_smoothed_probabilities,
    compute_source_divergences,
)
from keelbook.llm.frequent_terms import find_frequent_terms
from keelbook.llm.sieve import sieve
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = "text string, lang string, source string"


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def count_frequent_terms(rows, min_documents):
    counts = Counter(
        (lang or "", term)
        for text, lang, _ in rows
        for term in set(extract_terms(text))
    )
    return [(*key, n) for key, n in counts.items() if n >= min_documents]


def compute_smoothed_shares(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def compute_expected_audit(rows, min_documents, n_top_terms):
    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    counts = defaultdict(lambda: defaultdict(Counter))
    expected = []
    frequent = count_frequent_terms(rows, min_documents)
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
    for lang, sources in counts.items():
        vocabulary = [term for term_lang, term, _ in frequent if term_lang == lang]
        q = compute_smoothed_shares(sum(sources.values(), Counter()), vocabulary)
        probs = {
            source: compute_smoothed_shares(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in probs.items():
            pairs = [
                (-sum(divergence(p[t], probs[s][t]) for t in vocabulary), s)
                for s in probs
                if s != source
            ]
            terms = [
                (-divergence(p[t], q[t]), t)
                for t in vocabulary
                if sources[source][t] and p[t] > q[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:n_top_terms]),
            ):
                expected += [
                    (lang, source, part, item, -neg_score, rank)
                    for rank, (neg_score, item) in enumerate(items, 1)
                ]
    return expected


def make_edge_case_rows():
    """Build rows with shared prefixes, multibyte characters, long terms, nulls, ties and duplicates."""
    rng = random.Random(1)
    sources = {
        None: "ka lo é",
        "": "ka KA 漢",
        "b": "lo mi é",
        "ｚ": "ka mi",
        "🌊": "ka mi",
    }
    rows = [
        (
            generate_text(rng, rng.randint(0, 60), sources[source]),
            rng.choice([None, "", "x"]),
            source,
        )
        for source in [*sources] * 20
    ]
    long_term = "a" * 70_000
    rows += [
        (f"{long_term} {long_term}b{n % 2 * 'c'} tie_knot", "x", "b") for n in range(4)
    ]
    rows += [(text, "x", "odd") for text in EDGE_CASE_TEXTS * 3]
    rows += [
        (None, "x", "mute"),
        ("12 3", "x", "digits"),
        (generate_text(rng, 50_000), "lone", "b"),
    ]
    return [*rows, ("rare", "sparse", "a"), ("scarce", "sparse", "b"), *rows[:3]]


@pytest.mark.parametrize("first_length", [1, 5000])
def test_frequent_terms_match_brute_force_count(spark, first_length):
    rows = [
        row
        for row in make_edge_case_rows()
        if first_length > 1 or len(row[0] or "") < 10_000
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    result = find_frequent_terms(docs, min_documents=3, first_length=first_length)
    assert_same_rows(rows_of(result), count_frequent_terms(rows, 3))


def test_prefixes_are_counted_once_per_document_and_pruned_when_rare(
    spark, monkeypatch
):
    extended_terms = []

    def bloom_filter_spy(df, keys, lookup_df):
        filtered = sieve(df, keys, lookup_df)
        extended_terms.append({term for (term,) in rows_of(filtered, "term")})
        return filtered

    monkeypatch.setattr(refinement, "sieve", bloom_filter_spy)
    texts = ["keelson keeled keels mast", "masthead", "mast", "mast"]
    docs = documents(spark, [(text, "x", "a") for text in texts], DOCUMENT_SCHEMA)
    assert rows_of(find_frequent_terms(docs, min_documents=3)) == [("x", "mast", 3)]
    assert extended_terms == [{b"mast", b"masthead"}]


@pytest.mark.parametrize("tiles", [{}, {"shard_cells": 40, "band_sources": 2}])
def test_divergences_match_brute_force_regardless_of_tiling(spark, tiles):
    rows = [
        row for row in make_edge_case_rows() if not tiles or len(row[0] or "") < 10_000
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    result = compute_source_divergences(
        docs, min_documents=3, n_marking_terms=4, **tiles
    )
    assert_same_rows(rows_of(result), compute_expected_audit(rows, 3, 4))


def test_smoothed_probabilities_are_exact_for_large_counts():
    counts = [0, 9_999_999_999, 10**14 + 7]
    total = 10**15 - 3
    n_terms = 10**9
    expected = [1 + 10**9 * (n + 2) // (total + 2 * n_terms) for n in counts]
    assert (
        compute_smoothed_probabilities(
            np.array(counts), np.int64(total), n_terms
        ).tolist()
        == expected
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 10)
    filtered = sieve(df, ["id"], lookup_df)
    assert (
        get_physical_plan(filtered).count("Exchange hash") == 1
        and filtered.count() < 5000 + 0.02 * 45_000
    )
    for result in (filtered, sieve(df, ["id"], lookup_df, max_blocks=2)):
        assert result.filter("id % 10 = 0").count() == 5000


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(compute_source_divergences(documents(spark, [], DOCUMENT_SCHEMA))) == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.source_divergence(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes][-2:] == ["bigint", "int"]
    assert_matches_corpus_sql(result, statements.SOURCE_DIVERGENCE, sample_dir)
