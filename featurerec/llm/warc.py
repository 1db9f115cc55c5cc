"""WARC I/O: a writer that deduplicates large payloads, and a splittable reader for files of any size."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurerec.llm.warc_format import Archive, encode_record
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.sources.files import Folder

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 8 << 20
RECORDS_SCHEMA = (
    "path string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
    "url string, headers map<string,string>, payload binary"
)

_MANIFEST_SCHEMA = "path string, records bigint, length bigint"
_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SPLITS_PER_TASK = 16
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 1024
_ROWS_PER_SLICE = 64


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``page_id, url, html`` rows to a new WARC directory, and return ``path, records, length`` per file.

    Every row, including duplicates, becomes one record whose payload is the UTF-8 HTML (empty if null).
    Among identical payloads of at least ``min_revisit_bytes``, the highest id is a ``response`` and the others are
    ``revisit`` records that refer to it. Rows that tie for that id are all responses, and a null id sorts
    lowest. A null URL is written as ``about:blank``; spaces and control characters are percent-encoded.

    Each task writes a hidden temporary file and renames it on completion, so task failures and retries are safe.
    The directory must be on a file system accessible to both Spark and Arrow.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    target = folder.qualified
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        name, (file_system, location) = (
            f"part-{TaskContext.get().partitionId():05d}.warc.gz",
            _resolve_filesystem(target),
        )
        file_system.create_dir(location)
        temp_path = f"{location}/.{name}.{uuid.uuid4().hex}"
        num_records = 0
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for row in chain([first_row], rows):
                file.write(
                    _encode_page_record(**row, date=date, level=compression_level)
                )
                num_records += 1
            length = file.tell()
        file_system.move(temp_path, f"{location}/{name}")
        yield pa.record_batch(
            {"path": [f"{target}/{name}"], "records": [num_records], "length": [length]}
        )

    manifest_path = f"{target}/manifest"
    _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(manifest_path)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of the ``*.warc.gz`` files at a path into a DataFrame with ``RECORDS_SCHEMA``.

    Files are divided into splits of ``split_bytes``, without an index. A task scans its split for the gzip magic,
    validates each candidate by decoding it, and reads the records that start in the split. The result does not
    depend on ``split_bytes``. Corrupt bytes produce a row of type ``damaged``, and reading resumes after them.
    An empty file or directory produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", F.explode(split_offsets).alias("start"))
    num_splits = splits.count()
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    num_partitions = max(
        min(num_splits, spark.sparkContext.defaultParallelism),
        num_splits // _SPLITS_PER_TASK,
        1,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in _iter_rows(batches):
            for row in _read_split(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + _RECORD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(num_partitions).mapInArrow(read_partition, RECORDS_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each archived page.

    Size and SHA-1 are computed from the payload that was read. A revisit uses the payload of its response, whose
    page id is ``refers_to``. All three are null for a revisit whose response is missing.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            F.try_element_at("headers", F.lit(_PAGE_ID.lower()))
            .try_cast("bigint")
            .alias("page_id"),
            "record_type",
            "url",
            F.coalesce("refers_to", "record_id").alias("original"),
            F.struct(
                F.length("payload").cast("bigint").alias("size"),
                F.sha1("payload").alias("digest"),
            ).alias("body"),
        )
    )
    responses = captures.where(F.col("record_type") == "response").groupBy("original")
    payload_metadata = responses.agg(
        F.max("body").alias("body"), F.max("page_id").alias("original_page")
    )
    return lookup(captures.drop("body"), payload_metadata, "original", "left").select(
        "page_id",
        F.col("body.size").alias("payload_bytes"),
        F.col("body.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original_page")).alias(
            "refers_to"
        ),
        "url",
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload, digest, original``, where ``original`` is the page a revisit refers to.

    Duplicates are resolved on digests alone. Payloads are then joined by page, so large groups cannot cause skew.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    captures = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha1("payload")).withColumn(
        "key", F.struct("page_id", "digest")
    )
    candidates = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest", "key"
        )
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup(candidates, digest_groups.where(F.col("copies") > 1), "digest")
    revisits = (
        duplicates.where(~F.col("page_id").eqNullSafe(F.col("original")))
        .select("key", "original")
        .distinct()
    )
    return captures.join(materialize(revisits), "key", "left").drop("key")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
    level: int,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page} {digest}').urn}>"

    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        _PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload), level
    )


def _read_split(path: str, start: int, stop: int) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as file:
        for record in Archive(file).records(start, stop):
            yield {
                "path": path,
                "offset": record.start,
                "length": record.end - record.start,
                "record_type": record.headers.get("warc-type", "damaged"),
                "record_id": record.headers.get("warc-record-id"),
                "refers_to": record.headers.get("warc-refers-to"),
                "url": record.headers.get("warc-target-uri"),
                "headers": record.headers,
                "payload": record.payload,
            }


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, percent-encoding it and normalizing S3 schemes."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe="/:@")
    )
