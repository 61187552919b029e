"""Tests that the cache avoids recomputation and stays correct when full or when hashes collide."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.llm.memo import FixedSizeCache

# These keys differ only in the middle byte, which the hash function ignores.
COLLIDING_KEYS = [b"x" * 8 + bytes([n]) + b"y" * 8 for n in range(4)]


def mirrored(keys):
    return pa.array([key + b"|" + key[::-1] for key in keys.to_pylist()], pa.binary())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from([1, 4, 100]),
    st.lists(
        st.lists(st.binary(max_size=2) | st.binary() | st.sampled_from(COLLIDING_KEYS))
    ),
)
def test_cached_values_match_uncached_at_any_capacity(max_entries, batches):
    cache = FixedSizeCache(max_entries)
    for batch in batches * 2:
        keys = pa.array(batch, pa.binary())
        assert cache.get(keys, mirrored) == mirrored(keys)


def test_only_cache_misses_are_computed():
    cache, calls = FixedSizeCache(1000), []

    def compute_spy(keys):
        calls.append(keys.to_pylist())
        return mirrored(keys)

    for batch in ([b"keel", b"mast"], [b"mast", b"sail", b"keel"], [b"sail"]):
        cache.get(pa.array(batch), compute_spy)
    assert calls == [[b"keel", b"mast"], [b"sail"]]
