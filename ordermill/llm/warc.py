"""Write WARC archives, convert them to a seekable layout, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with
a sidecar index of member offsets. The result is still a standard ``.warc.gz`` file, but supports
random access to records and parallel reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import warc_records, workers
from ordermill.llm.workers import Batches
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.scratch import materialize, release

INDEX_SUFFIX = ".index.jsonl"

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The wbits value that selects the gzip container format in zlib.
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_SPLIT_SCHEMA = (
    "file string, origin string, index_start long, index_bytes long, records long"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to WARC files and return each file's ``path``.

    Each task writes one gzip stream. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and the others as revisits.
    Null html is treated as empty, a null url becomes ``about:blank``, and a null id sorts lowest.
    Rows with the same id and html each produce the same record. Empty input produces no archives.
    """
    folder = workers.resolve_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    page_key = F.struct(
        F.col("page_id").cast("long").alias("id"), F.sha2(payload, 256).alias("digest")
    )
    rows = pages.select(
        page_key.alias("page"), workers.sanitise_utf8("url").alias("url"), payload
    )

    # Find revisits from digests alone, so payloads avoid a shuffle when there are few revisits.
    revisits = _find_revisits(
        rows.filter(F.length("payload") >= min_revisit_bytes).select("page.*")
    )
    rows = rows.join(revisits, "page", "left").select(
        "page.id", "url", "payload", "refers_to"
    )
    written_files = workers.map_batches(
        rows, partial(_write_archive, folder, date, level), "file string"
    )
    manifest = workers.write_manifest(written_files, folder)
    release(revisits)
    return manifest


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 4, split_bytes: int = 32 << 20
) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` into a new ``folder``, one member per record.

    Record bytes and order are preserved, and memory use is bounded regardless of record size. Each
    file gets a sidecar index with one JSON line per record. The returned manifest lists each file's
    ``origin`` and divides its index into splits covering about ``split_bytes`` of compressed data.
    Null and duplicate paths are ignored. A corrupt archive fails the job with an error naming it.
    """
    folder = workers.resolve_output_folder(archives.sparkSession, folder)
    paths = workers.repartition_by_file(archives.select("path").dropna().distinct())
    splits = workers.map_batches(
        paths, partial(_normalise_batches, folder, level, split_bytes), _SPLIT_SCHEMA
    )
    return workers.write_manifest(splits, folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's records as ``path``, ``offset``, ``headers`` and ``payload``."""
    splits = workers.read_manifest(spark, folder).select(
        "path", "index_start", "index_bytes"
    )
    schema = "path string, offset long, headers map<string, string>, payload binary"
    return workers.map_batches(
        workers.repartition_by_file(splits), _read_splits, schema
    )


def fetch_record(path: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Return the header fields and payload of the record that an index entry points to."""
    with workers.open_file(path) as archive:
        return _decode_member(archive.read_at(length, offset))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the payload size and SHA-1 of each ``write_archives`` record, resolving revisits."""
    headers = F.col("headers")
    metadata = records.select(
        headers[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata = materialize(metadata, "records")
    is_revisit = F.col("record_type") == "revisit"
    responses = metadata.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "payload_digest")
    revisits = revisits.join(prepare_for_skew_join(originals), "response_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return each duplicate ``page``, with the largest ``id`` for its digest as ``refers_to``."""
    pages = materialize(pages, "digests")
    digest_stats = pages.groupBy("digest").agg(
        F.max("id").alias("refers_to"), F.count("*").alias("rows")
    )
    duplicates = pages.join(
        prepare_for_skew_join(digest_stats.filter(F.col("rows") > 1)), "digest"
    )
    non_canonical = duplicates.filter(~F.col("id").eqNullSafe(F.col("refers_to")))
    page_key = F.struct("id", "digest").alias("page")
    revisits = materialize(
        non_canonical.select(page_key, "refers_to").distinct(), "revisits"
    )
    release(pages)
    return revisits


def _write_archive(folder: str, date: str, level: int, batches: Batches) -> Batches:
    pages = workers.records(batches)
    if (first_page := next(pages, None)) is None:
        return
    file_name = workers.unique_file_name(".warc.gz")
    with workers.create_file(f"{folder}/{file_name}") as sink:
        _write_member(
            sink,
            (_encode_page_record(page, date) for page in chain([first_page], pages)),
            level,
        )
    yield pa.record_batch({"file": [file_name]})


def _encode_page_record(page: dict[str, Any], date: str) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(page['payload']).digest()).decode()}"

    def make_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}#{page_id}')}>"

    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["refers_to"]) if is_revisit else None,
        _PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    body = b"" if is_revisit else page["payload"]
    return warc_records.encode_record(
        fields, _HTTP_HEADER % len(page["payload"]) + body
    )


def _write_member(sink: pa.NativeFile, chunks: Iterable[bytes], level: int) -> int:
    """Write ``chunks`` as one gzip member and return its compressed length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    length = sum(
        sink.write(compressed)
        for chunk in chunks
        if (compressed := compressor.compress(chunk))
    )
    return length + sink.write(compressor.flush())


def _normalise_batches(
    folder: str, level: int, split_bytes: int, archives: Batches
) -> Batches:
    for archive in workers.records(archives):
        source_path, file_name = archive["path"], workers.unique_file_name(".warc.gz")
        with (
            workers.open_file(source_path) as source,
            io.BufferedReader(
                gzip.GzipFile(fileobj=source, mode="rb"), _BUFFER_BYTES
            ) as stream,
            workers.create_file(f"{folder}/{file_name}") as sink,
            workers.create_file(f"{folder}/{file_name}{INDEX_SUFFIX}") as index,
        ):
            try:
                splits = list(
                    _write_index(
                        index, _recompress_records(stream, sink, level), split_bytes
                    )
                )
            except (
                warc_records.MalformedArchive,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                raise warc_records.MalformedArchive(
                    f"{source_path}: {error}"
                ) from error
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "origin": source_path, **s} for s in splits]
        )


def _recompress_records(
    stream: BinaryIO, sink: pa.NativeFile, level: int
) -> Iterator[dict[str, Any]]:
    """Write each record as a separate gzip member and yield its index entry."""
    offset = 0
    while header := warc_records.read_header(stream):
        length = _write_member(
            sink, warc_records.iter_record_chunks(stream, header), level
        )
        yield {
            "offset": offset,
            "length": length,
            "type": header.fields.get("warc-type"),
            "id": header.fields.get("warc-record-id"),
            "uri": header.fields.get("warc-target-uri"),
        }
        offset += length


def _write_index(
    index: pa.NativeFile, entries: Iterable[dict[str, Any]], split_bytes: int
) -> Iterator[dict[str, int]]:
    """Write the index entries and yield each split's index byte range and record count."""
    start = size = record_count = split_offset = 0
    for entry in entries:
        if entry["offset"] - split_offset >= split_bytes:
            yield {"index_start": start, "index_bytes": size, "records": record_count}
            start = start + size
            size = 0
            record_count = 0
            split_offset = entry["offset"]
        size += index.write(json.dumps(entry).encode() + b"\n")
        record_count += 1
    yield {"index_start": start, "index_bytes": size, "records": record_count}


def _read_splits(splits: Batches) -> Batches:
    for split in workers.records(splits):
        path, rows, buffered_bytes = split["path"], [], 0
        with (
            workers.open_file(path + INDEX_SUFFIX) as index,
            workers.open_file(path) as archive,
        ):
            lines = index.read_at(
                split["index_bytes"], split["index_start"]
            ).splitlines()
            reader = io.BufferedReader(archive, _BUFFER_BYTES)
            for entry in map(json.loads, lines):
                reader.seek(entry["offset"])
                headers, payload = _decode_member(reader.read(entry["length"]))
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (path, entry["offset"], headers, payload),
                        )
                    )
                )
                buffered_bytes += len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _decode_member(member: bytes) -> tuple[dict[str, str], bytes]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    header = warc_records.read_header(stream)
    block = b"".join(warc_records.read_block(stream, header))
    return header.fields, warc_records.extract_payload(header, block)
