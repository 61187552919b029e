"""Tests that token files round-trip token IDs exactly and support metadata-based data skipping."""

import random
import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from keelbook.llm import jobs
from keelbook.llm.encoding import Encoder, read_tokenizer
from keelbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of, new_session_with_conf

pytestmark = pytest.mark.usefixtures("tokenizer_files")

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ᠎   　aZ9é漢⛵à.,'!_-",
    *("'s", "'ll", "  ", " the", "<|endoftext|>", "<|"),
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(jobs.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_piecewise_encoding_matches_full_text_encoding(definition, ids_of):
    encoder = Encoder(definition)
    edge_case_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
    ).map("".join)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.none() | edge_case_strategy | st.text(), max_size=5))
    def assert_ids_match(texts):
        assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]

    assert_ids_match()


def test_encoding_matches_tokenizer_for_each_character_within_words(definition, ids_of):
    texts = [f"{c}{c} a{c}b {c}e" for c in map(chr, range(0x600))]
    assert encode_texts(Encoder(definition), texts) == [ids_of(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(Encoder(definition), EDGE_CASE_TEXTS) == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, definition, ids_of
):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *range(-9, 40)]), generate_text(rng, n)) for n in range(60)
    ]
    rows += [
        *[rows[9]] * 30,
        *enumerate(EDGE_CASE_TEXTS),
        (5, generate_text(rng, 100_000)),
    ]
    no_coalesce_session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    write_token_files(
        documents(no_coalesce_session, rows), str(tmp_path), definition, end_id=7
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 3

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual),
    ][:-1]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, definition
):
    docs_df = spark.range(6000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 512) AS text"
    )
    options = {"stripe_bytes": 1 << 16, "rows_per_index_entry": 1000}
    write_token_files(docs_df.coalesce(1), str(tmp_path), definition, **options)
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert (
        orc.ORCFile(orc_path).nstripes > 3
        and orc.ORCFile(orc_path).row_index_stride == 1000
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(7000) <= 1000
    # These IDs fall within the stripes' min/max ranges, so only a Bloom filter can rule them out.
    assert [count_scanned_rows(doc_id) for doc_id in (1001, 7001)] == [0, 0]

    small_split_session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "100k"}
    )
    partition_ids_df = read_token_files(small_split_session, str(tmp_path)).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(rows_of(partition_ids_df))) > 1


def test_empty_table_round_trips(spark, tmp_path, definition):
    write_token_files(documents(spark, []), str(tmp_path), definition)
    assert rows_of(read_token_files(spark, str(tmp_path))) == []


def test_job_returns_checksum_for_each_sample_document(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*ids_of(text), 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_same_rows(rows_of(jobs.token_output(spark, sample_dir)), expected)
