"""Dictionary-encode texts as short *excerpts*, so that contexts are hashed only once per distinct excerpt.

An excerpt's *target bytes* are those after its first ``LOOKBACK_BYTES``, and it contains all of their contexts.
The excerpt for a byte near the start of a word is a *window*: that byte and the ``LOOKBACK_BYTES`` bytes before it.
The contexts of later bytes stay within the word, so their excerpt is the word and its trailing space. Every byte of
a stream is therefore a target of exactly one excerpt.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurerec.llm.arrays import (
    Words,
    sizes_to_offsets,
    byte_strings,
    factorize_keys,
    string_bytes,
    approx_deduplicate,
)
from featurerec.llm.contexts import CONTEXTS, END, ORDERS, SPACE, Contexts

LOOKBACK_BYTES = max(ORDERS)

_TOKEN_BATCH_SIZE = 1 << 12


def entry_counts(chunks: list[pa.DictionaryArray]) -> np.ndarray:
    """Count the occurrences of each dictionary entry across one or more chunks that share a dictionary."""
    counts = np.zeros(len(chunks[0].dictionary), np.int64)
    for chunk in chunks:
        np.add.at(counts, chunk.indices.to_numpy(), 1)
    return counts


def excerpt_stream(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpts as one stream, a mask of its target bytes, and the number of target bytes per excerpt."""
    stream, offsets = string_bytes(excerpts, before=b" ")
    target_mask = np.ones(len(stream), bool)
    for position in range(LOOKBACK_BYTES + 1):
        target_mask[offsets[:-1] + position] = False
    return stream, target_mask, np.diff(offsets) - (LOOKBACK_BYTES + 1)


@dataclass(frozen=True)
class Cells:
    """The distinct cells referenced by a set of excerpts, with ``keys`` in ascending order.

    ``bounds`` holds the excerpts' nibble offsets. Each nibble has a depth within its word and, for each context,
    the cell index ``places[context][nibble]``.
    """

    keys: np.ndarray
    places: list[np.ndarray]
    depths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, contexts: Contexts, excerpts: pa.Array) -> "Cells":
        """Hash the contexts of every nibble in the excerpts' target bytes."""
        stream, target_mask, sizes = excerpt_stream(excerpts)
        offsets = sizes_to_offsets(
            contexts.nibble_counts(stream[target_mask], sizes_to_offsets(sizes))
        )
        columns = [np.empty(offsets[-1], np.uint64) for _ in range(CONTEXTS)]
        depths = np.empty(offsets[-1], np.uint8)
        cursor = 0
        for keys, depth in contexts.keys(stream, 0, len(stream), target_mask):
            for column, values in zip([*columns, depths], [*keys, depth], strict=True):
                column[cursor : cursor + len(depth)] = values
            cursor += len(depth)
        # Short contexts repeat so often that hash-based deduplication is faster than leaving them all to the sort.
        inverse_by_context = {}
        for context in range(len(ORDERS)):
            columns[context], [inverse_by_context[context]] = approx_deduplicate(
                [columns[context]]
            )
        keys = np.concatenate(columns)
        ends = np.cumsum(list(map(len, columns)))
        columns.clear()
        keys, cell_indices = factorize_keys(keys)
        cell_indices = np.split(cell_indices, ends[:-1])
        for context, inverse in inverse_by_context.items():
            cell_indices[context] = cell_indices[context][inverse]
        return cls(keys, cell_indices, depths, offsets)

    def counts(self, excerpt_counts: np.ndarray) -> np.ndarray:
        """Aggregate per-excerpt counts into per-cell counts."""
        counts = np.zeros(len(self.keys), np.int64)
        weights = np.repeat(excerpt_counts, np.diff(self.bounds))
        for cell_indices in self.places:
            np.add.at(counts, cell_indices, weights)
        return counts


@dataclass(frozen=True)
class ExcerptedTexts:
    """Streams of whole texts, each with one chunk of ``windows`` and one of ``tokens``, using shared dictionaries.

    A token is either a word with its trailing space or an end-of-text marker.
    """

    streams: list[np.ndarray]
    windows: list[pa.DictionaryArray]
    tokens: list[pa.DictionaryArray]

    @classmethod
    def of(
        cls, streams: list[np.ndarray], tokens: list[pa.DictionaryArray] | None = None
    ) -> "ExcerptedTexts":
        """Extract the excerpts from one or more streams, reusing precomputed ``tokens`` if given."""
        if tokens is None:
            chunks = [
                byte_strings(
                    stream, _bounds_after(_separator_mask(stream))
                ).dictionary_encode()
                for stream in streams
            ]
            tokens = pa.chunked_array(chunks).unify_dictionaries().chunks
        return cls(streams, _windows(streams), tokens)

    def excerpts(self) -> pa.Array:
        """Return the excerpts: windows first, then long words."""
        long_words = self.tokens[0].dictionary.filter(
            self._token_sizes() > LOOKBACK_BYTES
        )
        return pa.concat_arrays([self.windows[0].dictionary, long_words])

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each entry in :meth:`excerpts`."""
        return np.concatenate(
            [
                entry_counts(self.windows),
                entry_counts(self.tokens)[self._token_sizes() > LOOKBACK_BYTES],
            ]
        )

    def sizes(self) -> np.ndarray:
        """Return the length of each text in bytes."""
        return np.concatenate(
            [np.diff(_bounds_after(stream == END)) for stream in self.streams]
        )

    def words(self) -> Words:
        """Return the words of each text, followed by an empty word as the end-of-text marker."""
        vocabulary = pc.binary_slice(self.tokens[0].dictionary, 0, -1).cast(pa.string())
        ids = np.concatenate([chunk.indices.to_numpy() for chunk in self.tokens])
        return Words(vocabulary, ids, _bounds_after((self._token_sizes() == 1)[ids]))

    def nibbles(
        self, contexts: Contexts, excerpt_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as indices into the nibbles delimited by ``excerpt_offsets``, and the text offsets."""
        nibbles_per_text = [
            contexts.nibble_counts(stream, _bounds_after(stream == END))
            for stream in self.streams
        ]
        text_offsets = sizes_to_offsets(np.concatenate(nibbles_per_text))
        cursor = 0
        nibbles = np.ones(text_offsets[-1], np.int32)
        spans = np.stack(
            [excerpt_offsets[:-1], excerpt_offsets[1:] - 1], axis=1
        ).astype(np.int32)
        # Indices are consecutive within an excerpt, so take a cumulative sum of ones and the deltas between excerpts.
        for windows, words, prev_windows in self._in_order():
            (first, last), (word_first, word_last) = (
                spans.take(ids, axis=0).T.copy() for ids in (windows, words)
            )
            sizes = last - first + 1
            word_sizes = word_last - word_first + 1
            deltas = word_first - last[prev_windows]
            sizes[prev_windows] += word_sizes
            last[prev_windows], ends = word_last, np.cumsum(sizes, dtype=np.intp)
            batch = nibbles[cursor : cursor + ends[-1]]
            cursor = cursor + ends[-1]
            batch[0], batch[ends[:-1]], batch[ends[prev_windows] - word_sizes] = (
                first[0],
                first[1:] - last[:-1],
                deltas,
            )
            np.cumsum(batch, dtype=np.int32, out=batch)
        return nibbles, text_offsets

    def _in_order(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per token batch, yield the excerpt IDs of windows and long words, and each word's preceding window index."""
        sizes = self._token_sizes()
        excerpt_ids = (
            len(self.windows[0].dictionary) + np.cumsum(sizes > LOOKBACK_BYTES) - 1
        ).astype(np.int32)
        sizes = np.minimum(sizes, LOOKBACK_BYTES + 1).astype(np.uint8)
        for window_chunk, token_chunk in zip(self.windows, self.tokens, strict=True):
            window_ids = window_chunk.indices.to_numpy()
            token_ids = token_chunk.indices.to_numpy()
            for start in range(0, len(token_ids), _TOKEN_BATCH_SIZE):
                batch_ids = token_ids[start : start + _TOKEN_BATCH_SIZE]
                batch_sizes = sizes.take(batch_ids)
                ends = np.cumsum(np.minimum(batch_sizes, LOOKBACK_BYTES), dtype=np.intp)
                long_words = np.flatnonzero(batch_sizes > LOOKBACK_BYTES)
                yield window_ids[: ends[-1]], excerpt_ids.take(
                    batch_ids.take(long_words)
                ), ends.take(long_words) - 1
                window_ids = window_ids[ends[-1] :]

    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self.tokens[0].dictionary).to_numpy()


def _windows(streams: list[np.ndarray]) -> list[pa.DictionaryArray]:
    """For each stream, return the dictionary-encoded windows of all bytes near the start of a word."""
    deduplicated, inverse_indices = approx_deduplicate(map(_window_numbers, streams))
    encoded = pa.array(deduplicated).dictionary_encode()
    for ids in inverse_indices:
        ids[:] = encoded.indices.take(ids).to_numpy()
    data = (
        encoded.dictionary.to_numpy()
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : LOOKBACK_BYTES + 1]
    )
    windows = byte_strings(
        data.flatten(), np.arange(len(data) + 1) * (LOOKBACK_BYTES + 1)
    )
    return [
        pa.DictionaryArray.from_arrays(ids, windows, safe=False)
        for ids in inverse_indices
    ]


def _window_numbers(stream: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.full(7, END, np.uint8), stream])
    is_separator = _separator_mask(padded[7 - LOOKBACK_BYTES :])
    has_window = reduce(
        np.logical_or,
        (is_separator[shift : shift + len(stream)] for shift in range(LOOKBACK_BYTES)),
    )
    packed_windows = np.ndarray(len(stream), "<u8", padded, strides=(1,))[has_window]
    packed_windows >>= 8 * (7 - LOOKBACK_BYTES)
    return packed_windows


def _separator_mask(stream: np.ndarray) -> np.ndarray:
    return (stream == SPACE) | (stream == END)


def _bounds_after(end_mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(end_mask) + 1])
