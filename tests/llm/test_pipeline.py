"""End-to-end corpus pipeline tests on synthetic documents with a targeted case for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from keelbook.sources.workspace import stage
from tests.llm.corpora import documents, generate_text
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("tokenizer_files")

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LANGUAGE_SYLLABLES = {
    "soft": "la le li lo ma me mi na ne no",
    "hard": "krz tsk prt zgr brk dzw skr a",
}
BENCHMARK_TEXT = generate_text(random.Random(0), 30, LANGUAGE_SYLLABLES["soft"])


def make_document_rows():
    rng = random.Random(1)
    clean_rows = [
        (
            n,
            generate_text(rng, rng.randint(40, 300), LANGUAGE_SYLLABLES[lang]),
            lang,
            "rare" if n < 4 else "common",
        )
        for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 30)
    ]
    return [
        *clean_rows,
        (None, generate_text(rng, 50, LANGUAGE_SYLLABLES["soft"]), None, None),
        (60, generate_text(rng, 40_000, LANGUAGE_SYLLABLES["hard"]), "hard", "common"),
        (100, None, "soft", "common"),
        (101, "", "soft", None),
        (102, generate_text(rng, 100, "αβ γδ εζ ηθ"), None, "common"),
        (200, clean_rows[5][1].upper(), "hard", "rare"),
        clean_rows[6],
        (
            300,
            f"{generate_text(rng, 100, LANGUAGE_SYLLABLES['soft'])} {BENCHMARK_TEXT}",
            "soft",
            "common",
        ),
    ]


@pytest.fixture
def tables_of(spark, tmp_path):
    def write_tables(rows):
        documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_affects_only_targeted_rows(spark, tables_of):
    data_dir = tables_of(make_document_rows())
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts_by_stage = [Counter(row[0] for row in make_document_rows())]
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(run_stage(spark, docs, data_dir))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows_of(docs, "doc_id"))
        )
    raw, language_filtered, deduplicated, decontaminated, mixed, encoded = (
        id_counts_by_stage
    )
    assert raw - language_filtered == Counter([100, 101, 102])
    assert language_filtered - deduplicated == Counter([200, 6])
    assert deduplicated - decontaminated == Counter([300])
    assert (
        mixed.keys() <= decontaminated.keys()
        and [mixed[n] for n in (0, 1, 2, 3, None)] == [3] * 5
    )
    assert encoded == mixed


def test_empty_input_returns_no_rows(spark, tables_of):
    result = corpus_pipeline.run(spark, tables_of([]))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and rows_of(result) == []
    )
