"""Brute-force, single-machine reference implementations of the operators."""

import re
import string
from collections import defaultdict

from xxhash import xxh64_intdigest

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def remove_repeated_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Return the `doc_id`, word count, removed word count and remaining text of each row."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            doc_ids_by_ngram[tuple(words[start : start + window])].add(doc_id)
    min_doc_id_by_ngram = {
        ngram: min(doc_ids) for ngram, doc_ids in doc_ids_by_ngram.items()
    }
    result = []
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), remaining_text))
    return result


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicates(rows: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return each row's `doc_id`, unsigned SimHash and the smallest id in its connected component."""
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    unvisited, cluster_ids = {simhash for _, simhash in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for simhash in component:
            neighbours = {
                other
                for other in unvisited
                if (simhash ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component.extend(neighbours)
        doc_ids = [
            doc_id
            for doc_id, simhash in fingerprints
            if simhash in component and doc_id is not None
        ]
        cluster_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, simhash, cluster_ids[simhash]) for doc_id, simhash in fingerprints]


def index_phrases_by_first_word(
    items: list[tuple], window: int
) -> dict[str, set[tuple]]:
    phrases = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(1, len(terms) - window + 1)) if terms else ():
            phrases[terms[start]].add((item_id, tuple(terms[start : start + window])))
    return phrases


def find_phrase_matches(
    text: str | None, phrases: dict[str, set[tuple]], slop: int = 0
) -> dict:
    """Map each item id to the word positions its phrases span, allowing up to `slop` extra words."""
    terms = extract_terms(text)
    matches = defaultdict(set)
    for start, term in enumerate(terms):
        for item_id, phrase in phrases.get(term, ()):
            span = terms[start : start + len(phrase) + slop]
            end = 0
            for phrase_term in phrase:
                if phrase_term not in span[end:]:
                    break
                end = span.index(phrase_term, end) + 1
            else:
                matches[item_id].update(range(start, start + end))
    return matches


def count_greedy_pieces(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int | None:
    n_pieces = 0
    while word:
        vocabulary = continuation_pieces if n_pieces else initial_pieces
        match_length = next(
            (n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0
        )
        if not match_length:
            return None
        word, n_pieces = word[match_length:], n_pieces + 1
    return n_pieces
