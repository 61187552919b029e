"""Encode texts as token ids with a tokenizer from the `tokenizers` library."""

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keelbook.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes
from keelbook.llm.memo import FixedSizeCache

TOKENIZER_DIR = "TOKENIZER_DIR"
# Number of text pieces cached per Python worker (88 MB).
CACHE_ENTRIES = 3 << 19

_PIECES_PER_CALL = 256

# An optional space followed by Latin, Greek or Cyrillic letters; never split by the pre-tokenizer.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
# Byte-level vocabularies map each byte to a character, with non-printable bytes starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION, _NON_ASCII = range(5)
_BYTE_KIND = bytes(
    (
        _NON_ASCII
        if byte > 127
        else (
            _SPACE
            if chr(byte) in string.whitespace
            else (
                _ALPHANUMERIC
                if chr(byte).isalnum()
                else _PUNCTUATION if chr(byte) in string.punctuation else _OTHER
            )
        )
    )
    for byte in range(256)
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a local tokenizer JSON file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ[TOKENIZER_DIR], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    Output is never truncated or padded.

    Plain byte-level BPE never merges across word boundaries, so texts are split at those boundaries
    and each distinct piece is tokenized once, using a fixed-size cache. This is several times
    faster and produces the same ids. All other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str, cache_entries: int = CACHE_ENTRIES):
        self._json = tokenizer_json
        self._memo_entries = cache_entries
        config = json.loads(tokenizer_json)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._by_pieces = _is_plain_byte_level(config)

    @cached_property
    def _memo(self) -> FixedSizeCache:
        return FixedSizeCache(self._memo_entries)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        """A tokenizer that applies only the BPE merges, without pre-tokenization."""
        return Tokenizer(self._tokenizer.model)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each token's text in bytes, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._added:
            sizes[vocabulary[token.decode()]] = len(token)
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_pieces:
            return _encode_batch(self._tokenizer, texts.fill_null("").to_pylist())
        data, offsets = flatten_bytes(texts)
        split_offsets = self._safe_cuts(data, offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        packed_ids = self._memo.get(pieces.dictionary, self._packed_ids)
        ids, id_offsets = flatten_bytes(packed_ids.take(pieces.indices))
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text offsets plus the positions where the tokenizer is guaranteed to split.

        It splits where punctuation follows a letter or digit, and at the start of whitespace.
        Texts that contain an added token are not split.
        """
        raw_bytes = data.tobytes()
        kinds = np.frombuffer(raw_bytes.translate(_BYTE_KIND), np.uint8)
        prev_kind, next_kind = kinds[:-1], kinds[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (prev_kind == _ALPHANUMERIC) & (next_kind == _PUNCTUATION)
        is_split[1:-1] |= (prev_kind != _SPACE) & (next_kind == _SPACE)
        # Every non-ASCII whitespace character has one of these values as its second-to-last byte.
        ambiguous_splits = (
            np.flatnonzero((prev_kind == _NON_ASCII) & (next_kind == _SPACE)) + 1
        )
        is_split[ambiguous_splits] = ~np.isin(
            data[ambiguous_splits - 2], (0x80, 0x81, 0x9A, 0xA0, 0xC2)
        )
        for token in self._added:
            match_pos = raw_bytes.find(token)
            while match_pos >= 0:
                end_idx = np.searchsorted(offsets, match_pos, side="right")
                is_split[offsets[end_idx - 1] : offsets[end_idx]] = False
                match_pos = raw_bytes.find(token, offsets[end_idx])
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as a binary value of packed 32-bit integers."""
        is_word = pc.match_substring_regex(
            pieces.cast(pa.string()), _SINGLE_WORD_PATTERN
        )
        is_other = pc.invert(is_word)
        packed_ids = pc.replace_with_mask(
            pieces, is_word, self._merge(pieces.filter(is_word))
        )
        return pc.replace_with_mask(
            packed_ids, is_other, self._tokenize(pieces.filter(is_other))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to single words, which need no pre-tokenization.

        Words are batched by concatenating them with a separator that never merges.
        """
        data, offsets = flatten_bytes(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_PIECES_PER_CALL].tolist()
        ids, _ = _encode_batch(
            self._merger,
            [byte_level_text[start:end] for start, end in pairwise([*starts, None])],
        )
        is_separator = ids == self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(ids[~is_separator], np.append(0, ends))

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = _encode_batch(self._tokenizer, chunks, is_pretokenized=True)
        _, piece_offsets = flatten_bytes(pieces)
        return to_binary_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), piece_offsets),
        )


def _encode_batch(
    tokenizer: Tokenizer, inputs: list, **options: bool
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(inputs, add_special_tokens=False, **options)
    ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
    return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE with standard pre-tokenization."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and sum(chr(_SEPARATOR_BYTE) in token for token in model["vocab"]) == 1
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
