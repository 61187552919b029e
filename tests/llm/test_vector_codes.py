"""Tests that codebooks match Lloyd's algorithm and only reassigned subvectors are shuffled."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from keelbook.llm import jobs, statements
from keelbook.llm.vector_codes import (
    PARTITION_KEY,
    Codebooks,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    assign_subvectors,
    reassign_subvectors,
    load_codebooks,
    aggregate_cluster_totals,
    save_codebooks,
)
from keelbook.sources.workspace import stage
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    get_physical_plan,
    write_table,
)
from tests.support import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [1.0, None] * 16, [math.nan] * 32, [-math.inf] + [0.0] * 31]


def fit_reference_codebooks(rows, n_parts, n_entries, rounds):
    """Fit each subspace in turn and return the codebooks with each row's code and squared error."""
    subvector_dim = len(rows[0][1]) // n_parts
    quantized = [[math.floor(256 * x) for x in row[1]] for row in rows]
    sorted_indices = sorted(
        range(len(rows)), key=lambda n: (rows[n][0] is None, rows[n][0], quantized[n])
    )
    codebooks, assignments = [], []
    for subspace in range(n_parts):
        subvectors = [
            vector[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for vector in quantized
        ]
        centroids = [subvectors[n] for n in sorted_indices[:n_entries]]
        for iteration in range(rounds + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(subvector, c)), n)
                    for n, c in enumerate(centroids)
                )
                for subvector in subvectors
            ]
            for n in range(len(centroids)) if iteration < rounds else ():
                if members := [
                    subvector
                    for subvector, (_, cluster) in zip(subvectors, nearest)
                    if cluster == n
                ]:
                    centroids[n] = [
                        sum(column) // len(members) for column in zip(*members)
                    ]
        codebooks.append(centroids)
        assignments.append(nearest)
    return codebooks, [
        (bytes(n for _, n in row), sum(d for d, _ in row)) for row in zip(*assignments)
    ]


def make_low_cardinality_rows(n_rows, dimensions):
    """Generate vectors with few distinct values to force ties; a third of the rows are identical."""
    rng = random.Random(1)
    values = [-1.0, -0.3, -0.001, 0.0, 0.002, 0.3, 1.0]
    rows = [
        (
            rng.choice([None, n, n, -n]),
            rng.choices(values, k=dimensions),
            rng.choice([None, 1, 2]),
        )
        for n in range(n_rows)
    ]
    return rows + [(7, rows[0][1], 1)] * (n_rows // 2)


@pytest.mark.parametrize("rounds", [0, 3])
def test_codebooks_and_codes_match_lloyd_reference(spark, rounds):
    rows = make_low_cardinality_rows(200, 6)
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    codebooks = fit_codebooks(vectors_df, n_parts=3, n_entries=9, rounds=rounds)
    ref_codebooks, ref_encoded = fit_reference_codebooks(rows, 3, 9, rounds)
    assert codebooks.entries.tolist() == ref_codebooks
    result_df = encode_vectors(vectors_df, codebooks)
    assert result_df.columns == [*vectors_df.columns, "code", "error"]
    expected = [
        (row[0], *code_and_error) for row, code_and_error in zip(rows, ref_encoded)
    ]
    assert_same_rows(rows_of(result_df, "vec_id", "code", "error"), expected)


def test_job_drops_invalid_vectors_and_groups_null_labels(spark, tmp_path):
    rows = make_low_cardinality_rows(30, 32)
    invalid_rows = [(-1000 - n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    data_dir = write_table(
        spark, tmp_path, "embeddings", rows + invalid_rows, VECTOR_SCHEMA
    )
    ref_codebooks, ref_encoded = fit_reference_codebooks(rows, 16, 64, 2)
    digest = sha256(",".join(map(str, np.ravel(ref_codebooks))).encode()).hexdigest()
    error_by_label = {
        k: sum(e for r, (_, e) in zip(rows, ref_encoded) if r[2] == k)
        for k in (None, 1, 2)
    }
    expected = [
        (r[0], c.hex(), e, error_by_label[r[2]], digest)
        for r, (c, e) in zip(rows, ref_encoded)
    ]
    assert_same_rows(rows_of(jobs.vector_compression(spark, data_dir)), expected)


def test_aggregates_locally_and_shuffles_only_reassigned_subvectors(spark):
    old_codebooks, new_codebooks = (
        Codebooks(np.array([[[0], [centroid]]]), 1, 1) for centroid in (100, 60)
    )
    vectors_df = spark.range(100).selectExpr("array(id) AS vector", "id % 4 AS salt")
    assigned_df = stage(
        assign_subvectors(vectors_df, old_codebooks), bucket_by=PARTITION_KEY
    )
    assert "Exchange" not in get_physical_plan(
        aggregate_cluster_totals(assigned_df, old_codebooks)
    )

    reassigned_df = reassign_subvectors(assigned_df, new_codebooks)
    _, shuffle_subplan = get_physical_plan(reassigned_df).split("Exchange")
    assert "NOT (" in shuffle_subplan and shuffle_subplan.count("FileScan") == 1
    totals_df = aggregate_cluster_totals(
        stage(reassigned_df, bucket_by=PARTITION_KEY), new_codebooks
    )
    keys = [(0, int(n > 30), n % 4) for n in range(100)]
    assert_same_rows(
        rows_of(totals_df, *PARTITION_KEY, "n_members"),
        {(*k, keys.count(k)) for k in keys},
    )


def test_vectors_incompatible_with_codebooks_get_null_codes(spark, tmp_path):
    compatible_rows = [(1, [0.5, -0.25, 1.0], 1), (2, [0.0, 0.0, 0.0], 1)]
    wrong_dim_rows = [(0, [1.0], 1), (3, [], 1)]
    path = str(tmp_path / "codebooks.npz")
    fitted_codebooks = fit_codebooks(
        documents(spark, compatible_rows + wrong_dim_rows, VECTOR_SCHEMA), n_parts=2
    )
    save_codebooks(spark, fitted_codebooks, path)
    codebooks = load_codebooks(spark, path)
    vectors_df = documents(
        spark, [*compatible_rows, *wrong_dim_rows, (4, [1e300] * 3, 1)], VECTOR_SCHEMA
    )
    encoded_df = encode_vectors(vectors_df, codebooks)
    decoded_df = encoded_df.select(
        "vec_id", decode_vectors(spark, codebooks, "code"), "error"
    )
    null_rows = [(n, None, None) for n in (0, 3, 4)]
    assert_same_rows(
        rows_of(decoded_df),
        [*((n, vector, 0) for n, vector, _ in compatible_rows), *null_rows],
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="64 bits"):
        fit_codebooks(documents(spark, [(1, [1e9] * 16, 1)], VECTOR_SCHEMA))


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    data_dir = write_table(
        spark, tmp_path, "embeddings", [(1, v, 1) for v in vectors], VECTOR_SCHEMA
    )
    assert rows_of(jobs.vector_compression(spark, data_dir)) == []


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.vector_compression(spark, sample_dir)
    assert_matches_corpus_sql(result_df, statements.VECTOR_COMPRESSION, sample_dir)
