"""Corpus inventory: one row per block of texts, holding its distinct windows and tokens with their counts.

Texts are tokenized once and stored in the inventory as token IDs. The counts are used to train a language model.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import sizes_to_offsets, byte_strings, string_bytes
from featurerec.llm.context_table import Blocks, CellCounts
from featurerec.llm.contexts import Contexts, text_stream
from featurerec.llm.excerpts import LOOKBACK_BYTES, Cells, ExcerptedTexts, entry_counts
from featurerec.llm.tasks import release_memory, slice_texts
from featurerec.plans.scratch import materialize

TEXT_COLUMNS = ("tokens", "documents", "texts")

# The binary columns hold small serialized Arrow tables, so Spark stores and moves them without per-value overhead.
_SCHEMA = "block int, windows binary, tokens binary, documents binary, texts binary"


def build_inventory(texts: DataFrame, block_bytes: int) -> Blocks:
    """Build an inventory from ``doc_id, held_out, text``. Entries from held-out texts are stored but not counted."""

    def encode_block(block: pa.Table) -> pa.Table:
        splits = [
            block.filter(pc.invert(block["held_out"])),
            block.filter(block["held_out"]),
        ]
        training, held_out = (
            list(map(text_stream, slice_texts(split["text"].combine_chunks())))
            for split in splits
        )
        excerpted = ExcerptedTexts.of(training + held_out)
        tables = {
            "windows": _encode_entry_counts(excerpted.windows[: len(training)]),
            "tokens": _encode_entry_counts(excerpted.tokens[: len(training)]),
            "documents": pa.concat_tables(splits).select(["doc_id", "held_out"]),
            "texts": pa.table(
                {
                    "token": pa.chunked_array(
                        [chunk.indices for chunk in excerpted.tokens]
                    )
                }
            ),
        }
        return pa.table(
            {
                "block": block["block"][:1],
                **{name: [_serialize_table(table)] for name, table in tables.items()},
            }
        )

    blocks = Blocks.of(texts, "text", block_bytes)
    return Blocks(
        materialize(blocks.map(encode_block, _SCHEMA)), blocks.ways, one_row_each=True
    )


def token_counts(inventory: Blocks) -> DataFrame:
    """Return ``token, count`` over all training texts. The empty token is the end-of-text marker."""
    token = F.substring("entry", 1, F.length("entry") - 1).cast("string")
    return _aggregate_counts(inventory, "tokens").select(token.alias("token"), "count")


def excerpt_counts(inventory: Blocks, tokens: DataFrame) -> DataFrame:
    """Return ``excerpt, count`` over all training texts, given their :func:`token_counts`."""
    long_tokens = tokens.where(F.octet_length("token") >= LOOKBACK_BYTES).select(
        F.concat("token", F.lit(" ")).cast("binary"), "count"
    )
    return (
        _aggregate_counts(inventory, "windows")
        .union(long_tokens)
        .toDF("excerpt", "count")
    )


def cell_counts(contexts: Contexts, row: pa.Table) -> CellCounts:
    """Return the cell keys and counts for the texts in one inventory row."""
    windows, tokens = (
        _decode_entry_counts(row[name][0]) for name in ("windows", "tokens")
    )
    excerpts = pa.concat_tables(
        [
            windows,
            tokens.filter(
                pc.greater(pc.binary_length(tokens["entry"]), LOOKBACK_BYTES)
            ),
        ]
    )
    release_memory()
    cells = Cells.of(contexts, excerpts["entry"].combine_chunks())
    return cells.keys, cells.counts(excerpts["count"].to_numpy().astype(np.int64))


def decode_inventory_texts(row: pa.Table) -> tuple[pa.Table, ExcerptedTexts]:
    """Decode the ``TEXT_COLUMNS`` of one inventory row into a ``doc_id, held_out`` table and its texts."""
    entries = (
        _decode_entry_counts(row["tokens"][0])["entry"]
        .combine_chunks()
        .cast(pa.large_binary())
    )
    tokens = [
        pa.DictionaryArray.from_arrays(ids, entries)
        for ids in _read(row["texts"][0])["token"].chunks
    ]
    streams = [string_bytes(chunk.dictionary_decode())[0] for chunk in tokens]
    return _read(row["documents"][0]), ExcerptedTexts.of(streams, tokens)


def _aggregate_counts(inventory: Blocks, column: str) -> DataFrame:
    def decode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in map(_decode_entry_counts, batch[column]):
                yield from entries.filter(pc.greater(entries["count"], 0)).to_batches()

    block_counts = inventory.rows.select(column).mapInArrow(
        decode_entries, "entry binary, count int"
    )
    # Counts are already aggregated per block, so repartition first to skip a redundant map-side aggregation.
    return (
        block_counts.repartition("entry")
        .groupBy("entry")
        .agg(F.sum("count").alias("count"))
    )


def _encode_entry_counts(chunks: list[pa.DictionaryArray]) -> pa.Table:
    """Encode entries and counts as one row of lists. Stores sizes, which compress far better than Arrow offsets."""
    data, offsets = string_bytes(chunks[0].dictionary)
    columns = {
        "data": data,
        "sizes": np.diff(offsets).astype(np.int32),
        "counts": entry_counts(chunks).astype(np.int32),
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _decode_entry_counts(written: pa.BinaryScalar) -> pa.Table:
    data, sizes, counts = (
        column[0].values.to_numpy() for column in _read(written).columns
    )
    return pa.table(
        {
            "entry": byte_strings(data, sizes_to_offsets(sizes)).cast(pa.binary()),
            "count": counts,
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _read(written: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        written.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
