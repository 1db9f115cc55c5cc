"""Detect benchmark contamination using approximate string matching based on the pigeonhole principle.

If an item occurs with at most ``k`` edits, at least one of its ``k + 1`` pieces matches exactly. Exact piece matches
are therefore the only candidates. They are verified with Myers's bit-parallel edit distance: first on a few adjacent
pieces, which rejects most false positives (Navarro and Baeza-Yates, 1999), then on the whole item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import sizes_to_offsets, concat_ranges
from featurerec.llm.columns import text_or_empty
from featurerec.llm.tasks import expand_struct, map_texts, broadcast_model
from featurerec.plans.scratch import materialize

ERROR_RATE = 0.1
MIN_CHARS = 20
BLOCK_CHARS = 2 << 20

_MATCH_FIELDS = ("item_id", "start", "end", "edits")
_MATCHES_TYPE = f"array<struct<{','.join(f'{name}:bigint' for name in _MATCH_FIELDS)}>>"
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 20
_PREFILTER_BITS = 22
_POSITION_BATCH_SIZE = 1 << 16
_HIT_BATCH_SIZE = 1 << 13
# The first verification pass fits a group of pieces in one machine word and compares only each character's low bits.
_GROUP_CHARS = 31
_ALPHABET_SIZE = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id, contaminated, matches`` for every input row, including duplicates and null IDs.

    Documents and the ``item_id, text`` rows of ``benchmark`` are normalized by lowercasing and collapsing each
    run of non-alphanumeric characters to one space. An item of ``n`` normalized characters matches with up to
    ``floor(n * error_rate)`` insertions, deletions and substitutions. ``matches`` holds the best match for each
    item (the earliest on a tie) as ``item_id, start, end, edits``, with offsets in code points of the original text.

    Null items are ignored, as are items shorter than ``min_chars``, which would match ordinary text by chance.
    Duplicate items count once. Null and empty texts are never contaminated. The benchmark is broadcast in blocks of
    about ``block_chars`` characters, with one pass over the documents per block. The documents are never shuffled.
    """
    first_matches, *remaining_matches = _block_matches(
        benchmark, error_rate, min_chars, block_chars
    )
    matches_df = documents.select("doc_id", "text", first_matches.alias("matches"))
    for block_matches in remaining_matches:
        matches_df = materialize(matches_df).withColumn(
            "matches", F.concat("matches", block_matches)
        )
    return matches_df.select(
        "doc_id", expand_struct(F.struct(F.sort_array("matches").alias("matches")))
    ).select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no matches."""
    first_matches, *remaining_matches = _block_matches(
        benchmark, error_rate, min_chars, block_chars
    )
    clean_df = documents.where(F.size(first_matches) == 0)
    for block_matches in remaining_matches:
        clean_df = materialize(clean_df).where(F.size(block_matches) == 0)
    return clean_df


def myers_distances(
    match_masks: Iterable, pattern_length: int | np.ndarray
) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and any substring ending there.

    A character's mask has a bit set for each position where it occurs in the pattern (Myers, 1999). Masks are
    either arbitrary-width integers or arrays, which process many patterns at once.
    """
    full_mask = (1 << pattern_length) - 1
    top_bit = pattern_length - 1
    v_plus = full_mask
    v_minus = full_mask & 0
    distance = pattern_length
    for match_mask in match_masks:
        vertical = match_mask | v_minus
        horizontal = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
        h_plus = v_minus | ~(horizontal | v_plus)
        h_minus = v_plus & horizontal
        distance = distance + (h_plus >> top_bit & 1) - (h_minus >> top_bit & 1)
        h_plus, h_minus = h_plus << 1, h_minus << 1
        v_plus = (h_minus | ~(vertical | h_plus)) & full_mask
        v_minus = h_plus & vertical
        yield distance


class ItemMatcher:
    """An approximate matcher that indexes pieces of benchmark items by rolling hash.

    An item's pieces form groups of two or three. If the item occurs within its edit budget, some group of ``g``
    pieces occurs with fewer than ``g`` edits, and one of those pieces matches exactly.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int
    ) -> None:
        self._folding = _normalization_table()
        self._items, pieces, groups = [], [], []
        for item_id, text in items:
            pattern = self._fold([text])[0][:-1]
            if len(pattern) < max(min_chars, 1):
                continue
            max_edits = int(len(pattern) * error_rate)
            splits = [
                len(pattern) * piece // (max_edits + 1)
                for piece in range(max_edits + 2)
            ]
            for first, last in pairwise(
                [*range(0, max(max_edits, 1), 2), max_edits + 1]
            ):
                pieces += [
                    (pattern[start:end], len(groups), start)
                    for start, end in pairwise(splits[first : last + 1])
                ]
                subpattern = pattern[splits[first] : splits[last]][:_GROUP_CHARS]
                groups.append(
                    (subpattern, len(self._items), splits[first], last - first - 1)
                )
            self._items.append((item_id, pattern, max_edits))

        self._masks = np.zeros((len(groups), _ALPHABET_SIZE), np.uint32)
        for masks, (subpattern, *_) in zip(self._masks, groups, strict=True):
            np.add.at(
                masks,
                subpattern % _ALPHABET_SIZE,
                1 << np.arange(len(subpattern), dtype=np.uint32),
            )
        self._groups = _rows_to_columns(
            [(len(subpattern), *rest) for subpattern, *rest in groups],
            "length item start budget",
        )
        hashed_pieces = sorted(
            (_rolling_hash(subpattern), len(subpattern), *rest)
            for subpattern, *rest in pieces
        )
        self._pieces = _rows_to_columns(hashed_pieces, "hash length group start")
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._pieces["hash"] >> (32 - _PREFILTER_BITS)] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match of every item that occurs within its edit budget."""
        chars, source_positions, offsets = self._fold(texts.to_pylist())
        normalized_offsets = np.searchsorted(source_positions, offsets)
        candidates = defaultdict(set)
        for positions, pieces in self._piece_hits(chars):
            positions, pieces = self._confirm_groups(chars, positions, pieces)
            text_indices = (
                np.searchsorted(normalized_offsets, positions, side="right") - 1
            )
            items = self._groups["item"][self._pieces["group"][pieces]]
            starts = positions - self._pieces["start"][pieces]
            for text_idx, item_idx, start in zip(
                text_indices.tolist(), items.tolist(), starts.tolist(), strict=True
            ):
                candidates[text_idx, item_idx].add(start)

        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidates.items():
            item_id, pattern, max_edits = self._items[item_idx]
            windows = _candidate_windows(
                sorted(starts),
                len(pattern),
                max_edits,
                normalized_offsets[text_idx],
                normalized_offsets[text_idx + 1] - 1,
            )
            edits, start, end = min(
                _find_best_match(pattern.tolist(), chars, *window) for window in windows
            )
            if edits <= max_edits:
                results[text_idx].append(
                    (
                        item_id,
                        source_positions[start] - offsets[text_idx],
                        source_positions[end - 1] + 1 - offsets[text_idx],
                        edits,
                    )
                )
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _fold(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and space-terminate texts. Return the characters, their source positions and the source offsets."""
        chars = self._folding.take(
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        )
        is_extra_space = chars == _SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        source_positions = np.flatnonzero(~is_extra_space)
        return (
            chars.take(source_positions),
            source_positions,
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    def _piece_hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and piece indices of rolling-hash matches, in bounded batches."""
        lengths = set(np.flatnonzero(np.bincount(self._pieces["length"])))
        piece_hashes = self._pieces["hash"]
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.int64)]
        for batch_start in range(0, len(chars), _POSITION_BATCH_SIZE):
            window_hashes = np.zeros(_POSITION_BATCH_SIZE, np.uint32)
            for length in range(1, max(lengths, default=0) + 1):
                next_chars = chars[batch_start + length - 1 :][:_POSITION_BATCH_SIZE]
                window_hashes = (
                    window_hashes[: len(next_chars)] + next_chars
                ) * _MULTIPLIER
                if length in lengths:
                    candidates = np.flatnonzero(
                        self._sieve.take(window_hashes >> (32 - _PREFILTER_BITS))
                    )
                    positions.append(batch_start + candidates)
                    hashes.append(window_hashes[candidates])
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes)
        first_pieces = np.searchsorted(piece_hashes, hashes)
        counts = np.searchsorted(piece_hashes, hashes, side="right") - first_pieces
        splits = np.flatnonzero(np.diff(np.cumsum(counts) // _HIT_BATCH_SIZE)) + 1
        for start, stop in pairwise([0, *splits, len(counts)]):
            yield np.repeat(positions[start:stop], counts[start:stop]), concat_ranges(
                first_pieces[start:stop], counts[start:stop]
            )

    def _confirm_groups(
        self, chars: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep the hits where the piece's group matches the surrounding text within the group's edit budget."""
        groups = self._pieces["group"][pieces]
        lengths = self._groups["length"][groups]
        edit_budgets = self._groups["budget"][groups]
        starts = (
            positions
            - self._pieces["start"][pieces]
            + self._groups["start"][groups]
            - edit_budgets
        )
        row_offsets = groups * _ALPHABET_SIZE
        masks = (
            self._masks.take(
                row_offsets
                + (chars.take(starts + step, mode="clip") & (_ALPHABET_SIZE - 1))
            )
            for step in range((lengths + 2 * edit_budgets).max(initial=0))
        )
        confirmed = np.zeros(len(positions), bool)
        max_edits = edit_budgets.astype(np.uint32)
        for distances in myers_distances(masks, lengths.astype(np.uint32)):
            confirmed |= distances <= max_edits
        return positions[confirmed], pieces[confirmed]


def _block_matches(
    benchmark: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, containing that block's matches in ``text``."""
    if not 0 <= error_rate <= 0.5:
        raise ValueError("The error rate must be from 0 to 0.5.")
    items_df = benchmark.select("item_id", text_or_empty().alias("text"))
    num_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    for block_id in range(num_blocks):
        items = (
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .collect()
        )
        yield _matches_column(
            broadcast_model(
                benchmark.sparkSession, ItemMatcher(items, error_rate, min_chars)
            )
        )


def _matches_column(matcher: Broadcast) -> Column:
    return map_texts(
        lambda texts: matcher.value.matches(texts), _MATCHES_TYPE, size=_SLICE_BYTES
    )


def _normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    chars = table.view("U1")
    table[~np.strings.isalnum(chars)] = _SPACE
    needs_lowercase = np.strings.isupper(chars) | np.strings.istitle(chars)
    table[needs_lowercase] = [ord(char.lower()[0]) for char in chars[needs_lowercase]]
    return table


def _rows_to_columns(rows: list[tuple], names: str) -> dict[str, np.ndarray]:
    columns = np.array(rows, np.int64).reshape(-1, len(names.split())).T.copy()
    return dict(zip(names.split(), columns, strict=True))


def _rolling_hash(chars: np.ndarray) -> int:
    hash_value = 0
    for char in chars.tolist():
        hash_value = (hash_value + char) * int(_MULTIPLIER) & 0xFFFFFFFF
    return hash_value


def _candidate_windows(
    starts: list[int], length: int, max_edits: int, text_start: int, text_end: int
) -> list[list[int]]:
    """Return the ranges of one text that may contain an item, merging overlaps so no character is scanned twice."""
    windows = []
    for start in starts:
        left = max(start - max_edits, text_start)
        right = min(start + length + max_edits, text_end)
        if windows and left <= windows[-1][1]:
            windows[-1][1] = right
        else:
            windows.append([left, right])
    return windows


def _find_best_match(
    pattern: list[int], chars: np.ndarray, left: int, right: int
) -> tuple[int, int, int]:
    """Return ``edits, start, end`` for the best match in a window. A reverse scan from its end finds its start."""
    edits, size = _find_best_match_end(pattern, chars[left:right].tolist())
    end = left + size
    _, size = _find_best_match_end(
        pattern[::-1], chars[max(left, end - len(pattern) - edits) : end][::-1].tolist()
    )
    return edits, end - size, end


def _find_best_match_end(pattern: list[int], window: list[int]) -> tuple[int, int]:
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    distances = [
        len(pattern),
        *myers_distances(map(masks.__getitem__, window), len(pattern)),
    ]
    return min(distances), distances.index(min(distances))
