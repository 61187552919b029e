"""Tests for secret candidate detection, offsets and random forest false-positive filtering.

All credentials here are fake test data from a seeded random generator.
"""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from keelbook.llm import jobs
from keelbook.llm.secret_features import (
    FEATURE_NAMES,
    build_ngram_dictionary,
    fit_term_weights,
    extract_features,
)
from keelbook.llm.secret_scan import (
    SecretForest,
    find_secret_candidates,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_table
from tests.support import assert_same_rows, rows_of

FILE_SCHEMA = "doc_id long, text string, path string"
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = "anchor harbour sailing compass lantern voyage captain weather".split()


def generate_labelled_files(seed, n):
    """Return rows with one candidate each, plus labels. No single feature separates the classes."""
    rng = random.Random(seed)

    def random_string(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    factories = [
        lambda: (
            True,
            f'token = "{random_string("0123456789abcdef", 40)}"',
            "src/app.py",
        ),
        lambda: (
            False,
            f'token = "{random_string("0123456789abcdef", 40)}"',
            "tests/test_app.py",
        ),
        lambda: (
            False,
            f"commit {random_string('0123456789abcdef', 40)}",
            "src/app.py",
        ),
        lambda: (True, random_string(string.ascii_letters + string.digits, 24), None),
        lambda: (False, random_string(string.digits, 24), None),
        lambda: (True, random_string(string.ascii_lowercase, 24), "src/app.py"),
        lambda: (False, random_string(WORDS, 4)[:24], "src/app.py"),
    ]
    examples = [factories[doc_id % len(factories)]() for doc_id in range(n)]
    rows = [
        (k, f"{generate_text(rng, 9)} {x} {generate_text(rng, 9)}", path)
        for k, (_, x, path) in enumerate(examples)
    ]
    return rows, {
        doc_id: is_secret for doc_id, (is_secret, _, _) in enumerate(examples)
    }


@pytest.fixture(scope="module")
def words(spark):
    return build_ngram_dictionary(
        documents(spark, enumerate([*WORDS, None])), min_share=0
    )


@pytest.fixture(scope="module")
def forest(spark, words):
    rows, labels = generate_labelled_files(seed=1, n=700)
    labels_df = spark.createDataFrame(
        list(labels.items())[5:], "doc_id long, is_secret boolean"
    )
    findings = find_secret_candidates(documents(spark, rows, FILE_SCHEMA)).join(
        labels_df, "doc_id", "left"
    )
    return fit_secret_forest(findings, words, max_findings=600)


def test_candidates_have_character_offsets_into_full_text(spark):
    key = "Zx81kQ0pLm3vT7wYb2Nc"
    filler = "é⛵ " * 300_000
    text = f'{key} PASSWORD: "s3a!sd" short {filler}{key}=='
    rows = [
        (None, text, None),
        (None, text, None),
        *((1, edge_case, "a") for edge_case in EDGE_CASE_TEXTS),
    ]
    candidates_df = find_secret_candidates(documents(spark, rows, FILE_SCHEMA))
    assert_same_rows(
        rows_of(candidates_df, "doc_id", "start", "value", "before"),
        [
            (None, 0, key, ""),
            (None, 32, "s3a!sd", ' PASSWORD: "'),
            (None, len(text) - 22, f"{key}==", filler[-40:]),
        ],
    )


def test_classifies_held_out_findings_without_python_udfs(
    spark, forest, tmp_path, capsys
):
    rows, labels = generate_labelled_files(seed=2, n=350)
    documents(spark, rows, FILE_SCHEMA).write.parquet(str(tmp_path / "files"))
    result = scan_secrets(spark.read.parquet(str(tmp_path / "files")), forest)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|UDF|RDD", capsys.readouterr().out)
    predictions = dict(rows_of(result, "doc_id", "is_secret"))
    assert predictions.keys() == labels.keys()
    assert sum(predictions[doc_id] != labels[doc_id] for doc_id in labels) <= 3


def test_preview_is_truncated_for_short_and_long_values(spark, forest):
    docs = documents(
        spark, [(1, "a1B2" * 50_000, None), (2, "pwd=a1B2c3!", None)], FILE_SCHEMA
    )
    actual = rows_of(scan_secrets(docs, forest), "doc_id", "length", "preview")
    assert sorted(actual) == [(1, 200_000, "a1B2"), (2, 7, "a")]
    assert rows_of(scan_secrets(documents(spark, [], FILE_SCHEMA), forest)) == []


@pytest.mark.parametrize(
    ("findings", "score"), [([], 1), ([("x", None, None, None, False)], 0)]
)
def test_fit_handles_empty_and_single_class_training_data(
    spark, words, findings, score
):
    model = fit_secret_forest(
        spark.createDataFrame(findings, FINDING_SCHEMA), words, n_trees=2
    )
    docs = documents(spark, [(1, "a" * 20, "p")], FILE_SCHEMA)
    assert rows_of(scan_secrets(docs, model), "score") == [(score,)]


@pytest.mark.parametrize("n_copies", [1, 50])
def test_dictionary_is_independent_of_corpus_size(spark, n_copies):
    docs = documents(
        spark, [(1, "Keel keels, mast mast boom the the the"), (2, None)] * n_copies
    )
    assert sorted(rows_of(build_ngram_dictionary(docs, min_share=0.3))) == [
        ("keel",),
        ("mast",),
    ]


def test_detects_short_passwords_in_urls_and_after_arbitrary_whitespace(spark):
    secret = "aB3!dE6%gH"
    prefixes = [
        "postgres://admin:",
        "redis://:",
        "password  =  ",
        "'pwd'" + " \t" * 500 + "=> '",
        "passphrase := ",
        "A_VERY_LONG_DATABASE_PASSWORD=",
    ]
    texts = [
        f"é {prefix}{secret}{'@db/x' * ('//' in prefix)} end" for prefix in prefixes
    ]
    negatives = ["http://host:8080/a@b", "password" + " " * 200_000, "keys = abcdefgh"]
    candidates_df = find_secret_candidates(
        documents(
            spark, [(n, x, "") for n, x in enumerate(texts + negatives)], FILE_SCHEMA
        )
    )
    rows = sorted(
        rows_of(candidates_df.where("start > 2"), "doc_id", "start", "value", "before")
    )
    assert [row[:3] for row in rows] == [
        (n, x.index(secret), secret) for n, x in enumerate(texts)
    ]
    assert [row[3].removeprefix("é ") for row in rows] == [
        re.sub(r"\s+", " ", x) for x in prefixes
    ]


def test_only_whole_word_path_matches_suppress_findings(spark, forest):
    rng = random.Random(4)
    expected_by_path = {
        "releases/latest/app.py": True,
        "src/attestation.py": True,
        "never/seen.cfg": True,
        "lib/LoginTest.java": False,
    }
    rows = [
        (n, f'token = "{rng.randbytes(20).hex()}"', path)
        for n, path in enumerate([*expected_by_path] * 10)
    ]
    result = scan_secrets(documents(spark, rows, FILE_SCHEMA), forest)
    assert_same_rows(
        rows_of(result, "path", "is_secret"), [*expected_by_path.items()] * 10
    )


def test_detects_secrets_in_alphabet_seen_only_in_negative_examples(spark, words):
    rng = random.Random(5)
    base62 = string.ascii_letters + string.digits
    base16 = "0123456789abcdef"

    def generate_values(alphabet, n):
        return ["".join(rng.choices(alphabet, k=40))[:40] for _ in range(n)]

    training_cases = [
        (base62, "token = ", True),
        (base16, "commit ", False),
        (WORDS, "token = ", False),
    ]
    findings = [
        (x, prefix, "", "", label)
        for alphabet, prefix, label in training_cases
        for x in generate_values(alphabet, 150)
    ]
    model = fit_secret_forest(spark.createDataFrame(findings, FINDING_SCHEMA), words)
    rows = [
        (1, prefix + x, prefix)
        for prefix in ("token = ", "commit ")
        for x in generate_values(base16, 30)
    ]
    flagged_df = scan_secrets(documents(spark, rows, FILE_SCHEMA), model).where(
        "is_secret"
    )
    assert rows_of(flagged_df, "path") == [("token = ",)] * 30


def test_feature_masked_trees_override_score_only_when_confident(spark, forest):
    def build_score_column(*leaf_probs):
        leaves = [
            {**forest.nodes[0], "left": n, "right": n, "share": leaf_probs[n]}
            for n in (0, 1)
        ]
        return SecretForest(leaves, [0], 0, forest.clues, [1]).score(
            F.array(F.lit(0.0))
        )

    actual = (
        spark.range(1)
        .select(
            build_score_column(0.0, 0.9),
            build_score_column(0.1, 0.5),
            build_score_column(0.8, 0.0),
        )
        .first()
    )
    assert list(actual) == pytest.approx([0.81, 0.25, 0.8])


def test_features_match_hand_computed_values(spark, words):
    labelled_rows = [
        ("v", "apiKey=", "", "src/a", True),
        ("v", "md5 ", " sample", "src/docs", False),
    ]
    term_weights = fit_term_weights(
        spark.createDataFrame(labelled_rows * 20, FINDING_SCHEMA), words
    )
    finding = ("Anchor-77b", "a sample KEY = '", None, "src/docs/x", None)
    (feature_row,) = rows_of(
        extract_features(
            documents(spark, [finding], FINDING_SCHEMA), ["path"], term_weights
        )
    )
    assert dict(zip(FEATURE_NAMES, feature_row[1])) == pytest.approx(
        {
            "length": 10,
            "digit_share": 0.2,
            "capital_share": 0.1,
            "letter_digit_transitions": 0.1,
            "case_transitions": 0.1,
            "kind_transitions": 0.1,
            "symbol_transitions": 0.1,
            "repeat_transitions": 0.1,
            "is_number": 0,
            "is_assigned": 1,
            "dictionary_coverage": 3 / 7,
            "name_weight": 0.5,
            "path_against": -0.5,
            "path_for": 0,
            "nearby_against": -0.5,
            "nearby_for": 0.5,
        }
    )


def test_sql_tree_traversal_matches_mllib_probabilities(spark, forest):
    train_df = spark.range(400).select(
        F.array(*(F.rand(seed) for seed in range(4))).alias("values")
    )
    label = F.expr(
        "double(values[0] + values[1] * values[2] > 0.6 + 0.4 * rand(9))"
    ).alias("label")
    train_df = train_df.select(
        "values", array_to_vector(F.col("values")).alias("features"), label
    )
    model = RandomForestClassifier(numTrees=5, maxDepth=6, seed=1).fit(train_df)
    sql_score = SecretForest.from_model(model, forest.clues).score(F.col("values"))
    scores_df = model.transform(train_df).select(
        sql_score, vector_to_array(F.col("probability"))[1]
    )
    actual, expected = zip(*rows_of(scores_df))
    assert actual == pytest.approx(expected) and len(set(actual)) > 20


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "pwd=a1B2c3!", "pwd=a1B2c3!"]]
)
def test_job_reads_labels_from_findings_table(spark, tmp_path, texts):
    findings = [(f"x{n}Y2z3!", "pwd=", None, None, True) for n in range(40)]
    write_table(spark, tmp_path, "findings", findings, FINDING_SCHEMA)
    data_dir = write_table(
        spark, tmp_path, "documents", [(None, x, None) for x in texts], FILE_SCHEMA
    )
    actual = rows_of(jobs.secret_scan(spark, data_dir, path_column="path"))
    assert actual == [(None, None, 4, 7, "a", 1.0, True)] * bool(texts)


def test_save_and_load_preserves_scores(spark, forest, tmp_path):
    path = str(tmp_path / "forest")
    docs = documents(spark, generate_labelled_files(seed=3, n=28)[0], FILE_SCHEMA)
    forest.save(path)
    actual = rows_of(scan_secrets(docs, SecretForest.open(spark, path)))
    assert len(actual) == 28
    assert_same_rows(actual, rows_of(scan_secrets(docs, forest)))


def test_load_raises_on_feature_mismatch(spark, tmp_path):
    (tmp_path / "trees.json").write_text('{"nodes": [], "roots": [], "depth": 0}')
    with pytest.raises(ValueError, match="other features"):
        SecretForest.open(spark, str(tmp_path))
