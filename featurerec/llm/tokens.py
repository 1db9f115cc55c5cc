"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from featurerec.llm.arrays import (
    Words,
    sizes_to_offsets,
    byte_strings,
    parent_indices,
    concat_ranges,
)
from featurerec.llm.columns import text_or_empty
from featurerec.llm.tasks import broadcast_model, slice_texts

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_PUNCTUATION = "!#$%&)*,.:;?"
# Latin, Greek and Cyrillic. Other letters, and the dotted capital I, may end in a combining mark once normalized.
_STABLE_LETTER = r"[A-Za-z\x{C0}-\x{12F}\x{131}-\x{52F}]"
_PROBE_TEXT = " It's 12,\tOr\n\nso:  Naïve\x0b(words)\x0cEND?!\r\n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``ids`` holds little-endian unsigned 32-bit integers, and
    ``start`` is the piece's token offset in the document. A null or empty text yields one piece containing only
    ``eos_id``. Duplicate rows and null document ids are processed like any other row.
    """
    encoder = broadcast_model(
        documents.sparkSession, Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in slice_texts(batch["text"]):
                encoded = encoder.value.encode(texts)
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // max_length)
                doc_indices = parent_indices(sizes_to_offsets(piece_counts))
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * max_length, max_length
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_length,
                        "length": lengths,
                        "ids": byte_strings(
                            ids, sizes_to_offsets(lengths) * ids.itemsize
                        ).cast(pa.binary()),
                    }
                )
                row_offset += len(texts)

    texts = documents.select(
        documents["doc_id"].cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, PIECES_SCHEMA)


class Encoder:
    """A tokenizer with a size-bounded cache of encoded words.

    If the tokenizer uses an end-of-word suffix and ignores case and whitespace, a text's token ids are the
    concatenation of its words' ids, so each distinct word is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._word_ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._word_ends[
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = 1
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(suffix) and self._encode_each(probe).equals(
            self._encode_by_word(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        return (
            self._encode_by_word(texts.cast(pa.string()))
            if self._by_word
            else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encoded], self._ids.type)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as a single text, then split the ids at end-of-word tokens."""
        ids = self._encode_each(
            pa.array([" ".join(words.to_numpy(zero_copy_only=False))])
        ).values
        end_offsets = np.flatnonzero(self._word_ends[ids.to_numpy()]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_indices[cache_indices < 0] = self._learn(
            words.vocabulary.filter(cache_indices < 0)
        )
        ids_by_word = self._ids.take(cache_indices).take(words.ids)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )

    def _learn(self, new_words: pa.Array) -> np.ndarray:
        """Encode and cache words, returning their cache indices. ``Word,`` is composed from ``word`` and ``,``."""
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(new_words),
            f"({_STABLE_LETTER})([{_PUNCTUATION}]+)$",
            r"\1 \2",
        )
        is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(new_words, _PUNCTUATION)).to_numpy(
            zero_copy_only=False
        )
        is_composite = is_alpha & pc.not_equal(normalized, new_words).to_numpy(
            zero_copy_only=False
        )
        cache_indices = np.empty(len(new_words), np.int64)
        for mask, encode in (
            (is_alpha & ~is_composite, self._encode_letters),
            (~is_alpha, self._encode_each),
        ):
            words = new_words.filter(mask)
            batches = (
                words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(words), _WORDS_PER_CALL)
            )
            cache_indices[mask] = self._store(words, list(map(encode, batches)))
        if is_composite.any():
            cache_indices[is_composite] = self._store(
                new_words.filter(is_composite),
                [self._encode_by_word(normalized.filter(is_composite))],
            )
        return cache_indices

    def _store(self, words: pa.Array, ids: list[pa.ListArray]) -> np.ndarray:
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *ids])
        return np.arange(len(self._words) - len(words), len(self._words))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
