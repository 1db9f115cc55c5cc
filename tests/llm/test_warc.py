"""Test WARC round trips with whole-file and byte-range reads. The pages and the corruption are synthetic."""

import gzip
import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest

from featurerec.llm.queries import ARCHIVED_PAGES_SQL, archive_round_trip
from featurerec.llm.warc import extract_pages, read_warc, write_warc
from featurerec.llm.warc_format import Archive, encode_record
from tests.llm.corpus import TextGenerator, create_documents_df
from tests.support import assert_same_rows, rows, sql_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def encode_gzip_member(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    byte_ranges = pairwise(range(0, len(data) + split_bytes, split_bytes))
    return [
        record
        for start, stop in byte_ranges
        for record in Archive(pa.BufferReader(data)).records(start, stop)
    ]


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    generator = TextGenerator(13)
    large_html = "é" * 500
    small_html = "x" * 999
    pages = [
        (n, f"http://host.test/{n}", generator.prose(100)) for n in range(100, 160)
    ] + [
        (1, "http://host.test/a b\r\nWARC-Type: forged", large_html),
        (1, "http://host.test/a b\r\nWARC-Type: forged", large_html),
        (None, "http://host.test/ü", large_html),
        (9, None, large_html),
        (9, None, large_html),
        (2, "", small_html),
        (3, "", small_html),
        (4, None, None),
        (5, None, ""),
        (6, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08"),
        (7, None, generator.prose(60_000)),
    ]
    archive_dir = tmp_path / "my 100% archive"
    manifest = rows(
        write_warc(create_documents_df(spark, pages, PAGES_SCHEMA), str(archive_dir))
    )
    assert sum(record_count for _, record_count, _ in manifest) == len(pages)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("*.warc.gz")
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    split_df = read_warc(spark, str(archive_dir), split_bytes=3000)
    actual = rows(extract_pages(split_df))
    assert_same_rows([row[:5] for row in actual], expected)
    assert {row[5] for row in actual} > {
        "about:blank",
        "http://host.test/ü",
        "http://host.test/100",
    }
    assert_same_rows(split_df, read_warc(spark, str(archive_dir)))
    with pytest.raises(FileExistsError):
        write_warc(create_documents_df(spark, pages, PAGES_SCHEMA), str(archive_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        rows(write_warc(create_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path)))
        == []
    )
    assert rows(extract_pages(read_warc(spark, str(tmp_path)))) == []


def test_round_trip_matches_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_same_rows(
        archive_round_trip(spark, data_dir), sql_rows(data_dir, ARCHIVED_PAGES_SQL)
    )


@pytest.mark.parametrize("size", [1, 2, 61, 10**6])
def test_records_are_assigned_to_ranges_by_start_offset(size):
    blocks = [b"", b"\x1f\x8b\x08" * 20, gzip.compress(b"no archive"), b"plain" * 50]
    data = b"".join(
        encode_gzip_member(block, level) for block in blocks for level in (0, 6)
    )
    assert [record.block for record in read_in_ranges(data, size)] == [
        block for block in blocks for _ in range(2)
    ]
    for start in range(0, len(data), size):
        assert all(
            start <= r.start < start + size
            for r in Archive(pa.BufferReader(data)).records(start, start + size)
        )


@pytest.mark.parametrize("size", [977, 50_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    rng = random.Random(14)
    nested_archive = b"".join(
        encode_gzip_member(rng.randbytes(3000)) for _ in range(60)
    )
    blocks = [b"first", nested_archive, b"between", encode_gzip_member(b"small inner")]
    assert [
        record.block
        for record in read_in_ranges(
            b"".join(encode_gzip_member(b, 0) for b in blocks), size
        )
    ] == blocks


@pytest.mark.parametrize("size", [7, 500, 10**6])
def test_corrupt_records_are_reported_once_without_affecting_others(size):
    members = [encode_gzip_member(b"record %d " % i * 9) for i in range(12)]
    members[5] = members[5][:30] + b"\0\0\0\0" + members[5][34:]
    records = read_in_ranges(b"".join(members)[:-3], size)
    assert [bool(record.headers) for record in records] == [
        i not in (5, 11) for i in range(12)
    ]
