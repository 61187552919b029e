"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation
pieces. When the next byte has no edge, greedy matching would emit some pieces and restart on the
remainder. That outcome is precomputed for each node: the number of pieces emitted (failure pops)
and the node the remainder leads to (failure link), so matching never backtracks. This is
LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021) with counts instead of piece lists.

The automaton is stored as a few flat arrays, and matching is vectorized across all distinct words
in a batch of several megabytes of text.
"""

from __future__ import annotations

import json
import string
from collections import deque
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keelbook.llm.batches import (
    WHITE_SPACE_BYTE_MAP,
    sizes_to_offsets,
    flatten_bytes,
    broadcast_model,
    split_words,
    rebatch_by_text_size,
)

_FIRST_ROOT, _LATER_ROOT, _NO_LINK = 0, 1, -1
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_SLICE_BYTES = 8 << 20
# Below this many words, a vectorized step costs more than matching each word individually.
_MIN_VECTORIZED_BATCH = 48

_COUNTS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_tokens": pa.int64(), "n_unknown": pa.int64()}
)


class WordPieceAutomaton:
    """Longest-match automaton for a vocabulary, operating on UTF-8 bytes."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_FIRST_ROOT, initial_pieces),
            (_LATER_ROOT, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)

        edges = [
            (src << 8 | byte, dst)
            for src, out_edges in enumerate(children)
            for byte, dst in out_edges.items()
        ]
        self._edges = np.array(edges, np.int64).reshape(-1, 2)
        self._links = [_NO_LINK] * len(children)
        self._pops = [0] * len(children)
        queue = deque((_FIRST_ROOT, _LATER_ROOT))
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _LATER_ROOT, 1
                    continue
                link = self._links[parent]
                n_popped = self._pops[parent]
                while link != _NO_LINK and byte not in children[link]:
                    link, n_popped = self._links[link], n_popped + self._pops[link]
                if link != _NO_LINK:
                    self._links[node], self._pops[node] = children[link][byte], n_popped

    @classmethod
    def from_tokenizer(cls, tokenizer_json: str) -> WordPieceAutomaton:
        """Build the automaton from the JSON of a WordPiece or byte-level BPE tokenizer.

        In a byte-level vocabulary, tokens with a leading space are word-initial and the rest are
        continuations. Any single byte may also start a word, so no word is out of vocabulary.
        """
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] == "WordPiece":
            prefix = model["continuing_subword_prefix"].encode()
            pieces = [token.encode() for token in model["vocab"]]
            continuation_pieces = [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ]
            return cls(pieces, continuation_pieces)
        if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer is neither WordPiece nor byte-level")
        char_to_byte = _byte_level_alphabet()
        pieces = [
            bytes(char_to_byte[char] for char in token) for token in model["vocab"]
        ]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(b" ")]
        continuation_pieces = [piece for piece in pieces if not piece.startswith(b" ")]
        return cls(
            [*initial_pieces, *(bytes([byte]) for byte in range(256))],
            continuation_pieces,
        )

    def n_pieces(self, word: bytes) -> int | None:
        """Count a word's pieces under greedy longest matching; return None if matching fails."""
        row_offsets, children, links, pops = map(memoryview, self._tables)
        node, n_popped = _FIRST_ROOT, 0
        for byte in word:
            while not (
                child := children[row_offsets[node << 4 | byte >> 4] | byte & 15]
            ):
                node, n_popped = links[node], n_popped + pops[node]
                if node == _NO_LINK:
                    return None
            node = child
        while node > _LATER_ROOT:
            node, n_popped = links[node], n_popped + pops[node]
        return None if node == _NO_LINK else n_popped

    def n_pieces_of_all(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Vectorized `n_pieces` for the words delimited by `offsets`, with 0 instead of None."""
        row_offsets, children, links, pops = self._tables
        counts, data = np.zeros(len(offsets) - 1, np.int64), np.append(
            data, np.uint8(0)
        )
        word_ids, pos, end = np.arange(len(counts)), offsets[:-1], offsets[1:]
        node, n_popped = np.full(len(counts), _FIRST_ROOT), np.zeros_like(counts)
        while len(word_ids) >= _MIN_VECTORIZED_BATCH:
            byte = data.take(pos)
            child = children.take(row_offsets.take(node << 4 | byte >> 4) | byte & 15)
            follow_link = (child == 0) | (pos == end)
            n_popped += pops.take(node) * follow_link
            node, pos = (
                np.where(follow_link, links.take(node), child),
                pos + ~follow_link,
            )
            is_unknown = node == _NO_LINK
            is_done = (pos == end) & (node <= _LATER_ROOT)
            finished = np.flatnonzero(is_done & ~is_unknown)
            counts[word_ids[finished]] = n_popped[finished]
            active = np.flatnonzero(~(is_done | is_unknown))
            word_ids, pos, end, node, n_popped = (
                x.take(active) for x in (word_ids, pos, end, node, n_popped)
            )
        counts[word_ids] = [
            self.n_pieces(data[offsets[i] : offsets[i + 1]].tobytes()) or 0
            for i in word_ids
        ]
        return counts

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Count the words, tokens and unknown tokens in each text."""
        words, text_offsets = split_words(texts, WHITE_SPACE_BYTE_MAP)
        words = words.dictionary_encode()
        data, word_offsets = flatten_bytes(words.dictionary)
        is_punctuation = _IS_PUNCTUATION.take(data)
        is_boundary = np.append(is_punctuation, False) | np.append(
            False, is_punctuation
        )
        is_boundary[word_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        n_pieces = self.n_pieces_of_all(data, segment_offsets)
        first_segments = np.searchsorted(segment_offsets, word_offsets)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_totals = np.diff(sizes_to_offsets(values)[first_segments])
            return np.diff(
                sizes_to_offsets(word_totals.take(words.indices.to_numpy()))[
                    text_offsets
                ]
            )

        columns = (
            np.diff(text_offsets),
            sum_per_text(np.maximum(n_pieces, 1)),
            sum_per_text(n_pieces == 0),
        )
        return pa.StructArray.from_arrays(columns, fields=list(_COUNTS_TYPE))

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        """Build the two-level transition table and the failure link and pop count arrays.

        A node and a byte's high nibble select a row of 16 children; child 0 means no edge.
        """
        keys, targets = self._edges.T
        row_keys, row_indices = np.unique(keys >> 4, return_inverse=True)
        row_offsets = np.zeros(16 * len(self._links), np.int32)
        row_offsets[row_keys] = 16 * np.arange(1, len(row_keys) + 1)
        children = np.zeros(16 * (len(row_keys) + 1), np.int32)
        children[16 * (row_indices + 1) | keys & 15] = targets
        return (
            row_offsets,
            children,
            np.array(self._links, np.int32),
            np.array(self._pops, np.int32),
        )


def token_counts(
    spark: SparkSession, automaton: WordPieceAutomaton, text: Column | str
) -> Column:
    """Return a struct of `n_words`, `n_tokens` and `n_unknown` for each text, without a shuffle.

    Words are split on ASCII whitespace. Each ASCII punctuation character is matched separately,
    and no normalization is applied. An out-of-vocabulary segment counts as one token and as one
    unknown. Texts and words may have any length. All counts are 0 for a null or empty text.
    """
    get_automaton = broadcast_model(spark, automaton)

    @F.arrow_udf("struct<n_words:long,n_tokens:long,n_unknown:long>")
    def count_pieces(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], _SLICE_BYTES)
        counts = [get_automaton().count(batch["text"]) for batch in batches]
        return pa.chunked_array(counts, _COUNTS_TYPE).combine_chunks()

    return count_pieces(text)


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 characters map to their own byte; characters from U+0100 map to the other bytes.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
