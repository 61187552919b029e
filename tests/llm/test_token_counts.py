"""Tests that WordPieceAutomaton token counts match greedy longest-match tokenization."""

import json
import random
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from keelbook.llm import jobs
from keelbook.llm.batches import flatten_bytes
from keelbook.llm.encoding import read_tokenizer
from keelbook.llm.token_counts import WordPieceAutomaton, token_counts
from tests.llm.by_definition import count_greedy_pieces, split_words
from tests.llm.corpora import documents, read_sample_rows
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("tokenizer_files")

VOCABULARY_STRATEGY = st.sets(
    st.text("abé", min_size=1, max_size=5).map(str.encode), max_size=25
)


def count(automaton, text):
    return tuple(automaton.count(pa.array([text]))[0].as_py().values())


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", max_size=14).map(str.encode), max_size=20),
)
def test_counts_match_greedy_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    expected = [
        count_greedy_pieces(word, initial_pieces, continuation_pieces) for word in words
    ]
    assert [automaton.n_pieces(word) for word in words] == expected
    batch_counts = automaton.n_pieces_of_all(
        *flatten_bytes(pa.array(words * 30, pa.binary()))
    )
    assert batch_counts.tolist() == [n or 0 for n in expected] * 30


def test_counts_match_wordpiece_tokenizer():
    pieces = "[UNK] a b ab abcdx , ##a ##b ##c ##cd ##cdy ##dz ##bab".split()
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    automaton = WordPieceAutomaton.from_tokenizer(tokenizer.to_str())
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices([*"aabbcdxz  ,!\n", "cd", "dz"], k=30))
        tokens = tokenizer.encode(text).tokens
        assert count(automaton, text)[1:] == (len(tokens), tokens.count("[UNK]"))


def test_byte_level_vocabulary_produces_no_unknown_tokens():
    automaton = WordPieceAutomaton.from_tokenizer(read_tokenizer(jobs.TOKENIZER))
    assert count(automaton, "The international harbour, again.") == (4, 6, 0)
    assert count(automaton, "⛵ 漢字 \x00")[2] == 0


def test_rejects_vocabulary_without_word_boundary_markers():
    with pytest.raises(ValueError, match="neither"):
        WordPieceAutomaton.from_tokenizer(read_tokenizer("word_bpe_49k.json"))


def test_handles_null_duplicate_and_very_long_texts(spark):
    rows = [
        (None, None),
        (1, " "),
        (2, "ab, x"),
        (2, "ab, x"),
        (3, "ab" * 500_000 + " ab"),
    ]
    docs_df = documents(spark, rows)
    counts_col = token_counts(
        spark, WordPieceAutomaton([b"ab", b","], [b"ab", b"a"]), "text"
    ).alias("c")
    assert rows_of(docs_df.select(counts_col), "c.*") == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 3, 1),
        (2, 3, 1),
        (2, 500_001, 0),
    ]
    assert rows_of(documents(spark, []).select(counts_col)) == []


def test_job_matches_greedy_reference_on_sample_documents(spark, sample_dir):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    tokens = json.loads(read_tokenizer(jobs.TOKENIZER))["model"]["vocab"]
    pieces = {bytes(map(char_to_byte.get, token)) for token in tokens}
    initial_pieces = {piece[1:] for piece in pieces if piece[:1] == b" "} | {
        bytes([n]) for n in range(256)
    }

    @cache
    def count_tokens(word):
        parts = re.split(r"([!-/:-@\[-`{-~])", word)
        return sum(
            count_greedy_pieces(part.encode(), initial_pieces, pieces) for part in parts
        )

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(split_words(text)), sum(map(count_tokens, split_words(text))), 0)
        for doc_id, text in rows
    ]
    assert sorted(rows_of(jobs.token_count(spark, sample_dir))) == sorted(expected)
