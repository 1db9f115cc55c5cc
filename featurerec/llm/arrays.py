"""Flat NumPy representations of texts and their words. Segment ``i`` always spans ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BITS = 21
_KEY_BATCH_SIZE = 1 << 14


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For large integers, sorting is faster than NumPy's hash table."""
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def approx_deduplicate(
    chunks: Iterable[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Remove most duplicates from chunks of 64-bit keys. Return the retained keys and each chunk's indices into them.

    A direct-mapped cache tracks the latest key in each bucket. Cache misses are always retained, so a collision
    only costs memory.
    """
    deduped = np.empty(0, np.uint64)
    size = 0
    indices = []
    cache = np.zeros(1 << _CACHE_BITS, np.int32)
    for keys in chunks:
        previous = deduped[:size] if size else keys[:1]
        deduped = np.empty(len(previous) + len(keys), np.uint64)
        size = len(previous)
        deduped[:size] = previous
        indices.append(np.empty(len(keys), np.int32))
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = keys[start : start + _KEY_BATCH_SIZE]
            batch_indices = indices[-1][start : start + _KEY_BATCH_SIZE]
            buckets = (batch * _GOLDEN_RATIO >> np.uint64(64 - _CACHE_BITS)).view(
                np.int64
            )
            misses = np.flatnonzero(
                deduped.take(cache.take(buckets, out=batch_indices, mode="clip"))
                != batch
            )
            batch_indices[misses] = cache[buckets.take(misses)] = np.arange(
                size, size + len(misses), dtype=np.int32
            )
            deduped[size : size + len(misses)], size = batch.take(misses), size + len(
                misses
            )
    return deduped[:size].copy(), indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit ``keys`` in ascending order and each input key's index into them.

    A value sort is far faster than an argsort, so each index is packed into its key, replacing some middle bits.
    Keys that differ only in those bits, which is rare for hashes, are sorted in a second pass.
    """
    index_bits = len(keys).bit_length()
    low_mask = np.uint64((16 << index_bits) - 1)
    order = np.arange(len(keys), dtype=np.uint64)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = keys[start : start + _KEY_BATCH_SIZE]
        order[start : start + _KEY_BATCH_SIZE] |= (
            batch & ~low_mask | (batch & 15) << index_bits
        )
    order.sort()
    order &= low_mask >> 4
    order = order.view(np.int64)
    sorted_keys = keys.take(order)
    unsorted_prefixes = distinct(
        sorted_keys[1:][sorted_keys[1:] < sorted_keys[:-1]] & ~low_mask
    )
    starts = np.searchsorted(sorted_keys, unsorted_prefixes)
    ties = concat_ranges(
        starts,
        np.searchsorted(sorted_keys, unsorted_prefixes | low_mask, "right") - starts,
    )
    sorted_ties = ties[np.argsort(sorted_keys[ties])]
    order[ties], sorted_keys[ties] = order[sorted_ties], sorted_keys[sorted_ties]
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = sorted_keys[1:] != sorted_keys[:-1]
    sorted_keys = sorted_keys.compress(is_new_key)
    inverse = np.empty(len(keys), np.int32)
    is_new_key[:1] = False
    inverse[order] = np.cumsum(is_new_key, dtype=np.int32)
    return sorted_keys, inverse


def hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash integers to ``2 ** bits`` buckets."""
    return (
        keys.astype(np.uint64, copy=False) * _GOLDEN_RATIO >> np.uint64(64 - bits)
    ).astype(np.int32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def string_bytes(
    strings: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of non-null strings, each wrapped in ``before`` and ``after``."""
    strings = strings.cast(pa.large_binary())
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(marker, pa.large_binary()) for marker in (before, after, b"")
        )
        strings = pc.binary_join_element_wise(prefix, strings, suffix, separator)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its offsets as an Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window ending at each position, read as a big-endian integer."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    return np.ndarray(len(data), ">u8", padded, offset=1, strides=(1,)).astype(
        np.uint64
    )


@dataclass(frozen=True)
class KeyIndex:
    """A hash table that maps distinct 64-bit ``keys`` to their indices."""

    keys: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Build the index, resolving collisions by linear probing."""
        bits = len(keys).bit_length() + 1
        table = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(keys), dtype=np.int32)
        buckets = hash_to_buckets(keys, bits)
        while len(pending):
            is_free = table[buckets] < 0
            table[buckets[is_free]] = pending[is_free]
            collided = table[buckets] != pending
            pending = pending[collided]
            buckets = (buckets[collided] + 1) % len(table)
        return cls(keys, table)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(query_keys), -1)
        buckets = hash_to_buckets(query_keys, len(self.table).bit_length() - 1)
        indices = self.table.take(buckets).astype(np.intp)
        pending = np.flatnonzero(
            (self.keys.take(indices) != query_keys) & (indices >= 0)
        )
        while len(pending):
            buckets[pending] += 1
            indices[pending] = candidates = self.table.take(
                buckets[pending], mode="wrap"
            )
            pending = pending[
                (self.keys.take(candidates) != query_keys[pending]) & (candidates >= 0)
            ]
        return indices


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. ``bounds`` holds each text's offsets into ``ids``.

    String operations run on the ``vocabulary``, so each distinct word is processed only once.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        is_blank = pc.equal(
            pc.binary_length(pc.list_element(word_lists, 0)), 0
        ).to_numpy(zero_copy_only=False)
        sizes = pc.list_value_length(word_lists).to_numpy() - is_blank
        encoded = (
            (word_lists.filter(~is_blank) if is_blank.any() else word_lists)
            .flatten()
            .dictionary_encode()
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per vocabulary entry."""
        return segment_sums(values.take(self.ids), self.bounds)
