"""Context hashing and counting for a bitwise language model.

Bytes are encoded as four-bit *nibbles* using a prefix code that gives common bytes a single nibble. Each context
has a *slot* of 16 *cells* that count the values of the next nibble, so one memory access covers four bits.
A context's *key* is a 60-bit hash, and a cell's key is that hash followed by its nibble. Distinct context keys
never share a slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from featurerec.llm.arrays import KeyIndex, byte_windows, distinct, string_bytes

# One context of the last n bytes for each order n, plus one for the current word prefix.
ORDERS = (3, 5)
CONTEXTS = len(ORDERS) + 1
# Log-odds are quantized to integers in units of STEP and clipped to [-STEPS, STEPS].
STEP = 1 / 10
STEPS = 127
SPACE, END = b" \n"

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_HISTORY = 32
_SECTION_BYTES = 1 << 14
_COUNT_PRIOR = np.float32(0.3)


def text_stream(texts: pa.Array) -> np.ndarray:
    """Build the byte stream to predict: lowercase A-Z, end each word with a space and each text with a line feed."""
    data, offsets = string_bytes(texts, after=b"  ")
    stream = np.frombuffer(bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = stream == SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    stream[offsets[1:] - 1], is_extra_space[offsets[1:] - 1] = END, False
    return stream[~is_extra_space]


@dataclass(frozen=True)
class Contexts:
    """A mapping from text to cells. Each context in ``slots`` has its own slot; all others read a final, empty one.

    A byte's code has ``lengths[byte]`` nibbles, and ``spelling[byte, n]`` holds the first ``n + 1`` as an integer.
    """

    slots: KeyIndex
    lengths: np.ndarray
    spelling: np.ndarray

    @classmethod
    def suited_to(cls, stream: np.ndarray) -> "Contexts":
        """Assign the shortest codes to the most frequent bytes in ``stream``."""
        return cls.for_bytes(np.bincount(stream, minlength=256))

    @classmethod
    def for_bytes(cls, counts: np.ndarray) -> "Contexts":
        """Assign the shortest codes to the bytes with the highest ``counts``. Every byte gets a code."""
        codes = [*range(0xE), *range(0xE0, 0xF2), *range(0xF20, 0x1000)]
        lengths = np.zeros(256, np.uint8)
        code_prefixes = np.zeros((256, 4), np.uint32)
        for byte, code in zip(np.argsort(-counts, kind="stable"), codes, strict=True):
            digits = f"{code:x}"
            lengths[byte] = len(digits)
            code_prefixes[byte, : len(digits)] = [
                int(digits[: end + 1], 16) for end in range(len(digits))
            ]
        return cls(KeyIndex.of(np.empty(0, np.uint64)), lengths, code_prefixes)

    def with_slots(self, keys: np.ndarray) -> "Contexts":
        """Return a copy with the same prefix code and one slot per context key. ``keys`` must be distinct."""
        return replace(self, slots=KeyIndex.of(keys))

    def covering(self, stream: np.ndarray) -> "Contexts":
        """Return a copy with the same prefix code and one slot per context in ``stream``."""
        context_keys = [
            distinct(np.concatenate(keys) >> 4)
            for keys, _ in self.keys(stream, 0, len(stream))
        ]
        return self.with_slots(
            distinct(np.concatenate([np.empty(0, np.uint64), *context_keys]))
        )

    def new_counts(self, dtype: type) -> np.ndarray:
        """Allocate a zeroed count table indexed by cell."""
        return np.zeros(16 * (len(self.slots.keys) + 1), dtype)

    def count(self, stream: np.ndarray, counts: np.ndarray, increment: int = 1) -> None:
        """Add ``increment`` to each nibble's cell in every context that has a slot."""
        for cells, _ in self.cells(stream, 0, len(stream)):
            for indices in cells:
                np.add.at(counts, indices, counts.dtype.type(increment))
        counts[-16:] = 0

    def cells(
        self, stream: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Like :meth:`keys`, but yield table indices instead of cell keys."""
        for keys, depth in self.keys(stream, start, stop):
            yield list(map(self.places, keys)), depth

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Look up the table index of each cell key."""
        return self.slots.find(keys >> 4) << 4 | (keys & 15).view(np.int64)

    def nibble_counts(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the nibbles that encode each segment of ``stream``. Segments must not be empty."""
        lengths = np.frombuffer(stream.tobytes().translate(self.lengths), np.uint8)
        return np.add.reduceat(lengths, offsets[:-1], dtype=np.uint32).astype(np.int64)

    def keys(
        self, stream: np.ndarray, start: int, stop: int, mask: np.ndarray | None = None
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield each nibble's cell key per context and its depth (byte offset in its word), in CPU-cache-sized batches.

        If ``mask`` is given, only the selected bytes produce keys; the rest are used only as context.
        """
        powers = np.cumprod(
            np.full((_HISTORY + _SECTION_BYTES, 2), [_MULTIPLIER, _INVERSE]), axis=0
        ).T.copy()
        nibble_masks = (np.arange(4) < self.lengths[:, None]).view(np.uint32)
        code_prefixes = self.spelling.astype(np.uint64)
        offset_table = (code_prefixes >> 4) * np.uint64(
            0xC2B2AE3D27D4EB4F
        ) << 4 | code_prefixes & 15
        for batch_start in range(start, stop, _SECTION_BYTES):
            batch_end = min(batch_start + _SECTION_BYTES, stop)
            section = np.full(_HISTORY + batch_end - batch_start, END, np.uint8)
            section[max(_HISTORY - batch_start, 0) :] = stream[
                max(batch_start - _HISTORY, 0) : batch_end
            ]
            positions = (
                np.arange(batch_end - batch_start)
                if mask is None
                else np.flatnonzero(mask[batch_start:batch_end])
            )
            hashes, depth = _context_hashes(section, positions + (_HISTORY - 1), powers)
            target_bytes = stream[batch_start:batch_end].take(positions).astype(np.intp)
            nibble_indices = np.flatnonzero(nibble_masks.take(target_bytes).view(bool))
            byte_indices = nibble_indices >> 2
            offsets = offset_table.take(
                target_bytes.take(byte_indices) << 2 | nibble_indices & 3
            )
            yield [
                (hashed & ~np.uint64(15)).take(byte_indices) + offsets
                for hashed in hashes
            ], depth.take(byte_indices)


def bit_log_odds(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Compute the log-odds of each cell's four bits from its slot's counts, packed as signed bytes in one integer.

    Each cell is scored with ``left_out`` of its own occurrences excluded.
    """
    slots = counts.reshape(-1, 16)
    log_odds = np.zeros((len(slots), 16, 4), np.int8)
    nonempty_slots = np.flatnonzero(slots.any(axis=1))
    for batch in np.array_split(nonempty_slots, len(nonempty_slots) // 4096 + 1):
        prefix_counts = np.maximum(slots[batch], 0).astype(np.float32).ravel()
        batch_log_odds = np.empty((len(prefix_counts), 4), np.int8)
        for bit in (3, 2, 1, 0):
            zeros = prefix_counts[0::2]
            ones = prefix_counts[1::2]
            one_log_odds = _quantized_log_odds(ones - left_out, zeros)
            zero_log_odds = (
                _quantized_log_odds(zeros - left_out, ones)
                if left_out
                else -one_log_odds
            )
            batch_log_odds[:, bit] = (
                np.stack([zero_log_odds, one_log_odds], axis=1)
                .astype(np.int8)
                .repeat(8 >> bit)
            )
            prefix_counts = zeros + ones
        log_odds[batch] = batch_log_odds.reshape(-1, 16, 4)
    return log_odds.view(np.uint32).reshape(counts.shape)


def _quantized_log_odds(hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    return np.rint(
        np.log((np.maximum(hits, 0) + _COUNT_PRIOR) / (misses + _COUNT_PRIOR)) / STEP
    ).clip(-STEPS, STEPS)


def _context_hashes(
    section: np.ndarray, positions: np.ndarray, powers: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the contexts ending at ``positions``, and the byte length of the word prefix at each."""
    windows, text_ends = byte_windows(section), np.flatnonzero(section == END)
    # Truncate contexts so that they do not extend into the previous text.
    for size in range(max(ORDERS) if len(text_ends) else 0):
        windows[text_ends[text_ends + size < len(section)] + size] &= np.uint64(
            (256 << 8 * size) - 1
        )
    windows = windows.take(positions) << 8
    hashes = [
        (windows & np.uint64((256 << 8 * order) - 1)) * _MULTIPLIER for order in ORDERS
    ]

    # Words use a polynomial hash: the difference of two prefix sums, rescaled to the start of the word.
    forward_powers, inverse_powers = powers[:, : len(section)]
    prefix_sums = np.cumsum((section + np.uint64(1)) * forward_powers)
    indices = np.arange(len(section), dtype=np.int32)
    last_separator = np.maximum.accumulate(
        indices * ((section == SPACE) | (section == END))
    )
    starts = np.maximum(last_separator.take(positions), positions - (_HISTORY - 2))
    hashes.append(
        (prefix_sums.take(positions) - prefix_sums.take(starts))
        * inverse_powers.take(starts)
    )
    # All context types share one table, so offset the hashes by type to avoid collisions.
    return [
        hashed + np.uint64(context_type << 4)
        for context_type, hashed in enumerate(hashes)
    ], positions - starts
