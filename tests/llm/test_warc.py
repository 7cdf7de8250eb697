import gzip
import io
import json
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ordermill.catalogue import definition
from ordermill.llm import warc, warc_records
from ordermill.llm.queries import archived_pages
from tests.comparison import assert_matches_sql
from tests.llm.corpora import write_table
from tests.shops import create_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"

# The second URL and the payload that mimics a WARC record are synthetic inputs to test framing.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://example.test/ü\r\nWARC-Type: revisit", ""),
    (3, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *((n, "http://example.test", "é" * 499 + "x") for n in (4, 5)),
    *((n, "http://example.test", "é" * 500) for n in (None, 6, 7, 7, 9, 9, 8)),
    *((None, None, "y" * 1000) for _ in range(2)),
    *((n, "http://example.test", "long " * 700_000) for n in (-1, 10)),
]


def members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def normalise(spark, tmp_path, *archives, **options):
    paths = [tmp_path / f"{i} %.warc.gz" for i in range(len(archives))]
    for path, archive in zip(paths, archives):
        path.write_bytes(archive)
    paths_df = create_dataframe(
        spark, [(None,), *((str(path),) for path in paths * 2)], "path string"
    )
    return warc.normalise_archives(paths_df, str(tmp_path / "out put"), **options)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_through_warc(scattered, tmp_path, pages):
    source = write_table(tmp_path, "pages", pages, PAGES_SCHEMA)
    assert_matches_sql(
        archived_pages(scattered, source), definition("archived_pages"), source
    )


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    rng = random.Random(4)
    blocks = [rng.randbytes(size) for size in (0, 10, 3_000_000, *[900] * 20)]
    records = [
        warc_records.encode_record(
            {"WARC-Type": "resource", "WARC-Target-URI": i}, block
        )
        for i, block in enumerate(blocks)
    ]
    archive = gzip.compress(b"".join(records), 1)
    splits = normalise(spark, tmp_path, archive, split_bytes=5000).collect()
    [path] = {split.path for split in splits}
    assert len(splits) > 3 and sum(split.records for split in splits) == len(records)
    assert list(members(Path(path.removeprefix("file:")).read_bytes())) == records

    index_lines = (
        Path(path.removeprefix("file:") + warc.INDEX_SUFFIX).read_text().splitlines()
    )
    for entry in map(json.loads, reversed(index_lines)):
        fields, payload = warc.fetch_record(path, entry["offset"], entry["length"])
        assert (fields["warc-target-uri"], payload) == (
            entry["uri"],
            blocks[int(entry["uri"])],
        )
    records_df = warc.read_records(spark, str(tmp_path / "out put")).select(
        "offset", "payload"
    )
    assert [payload for _, payload in sorted(records_df.collect())] == blocks

    with pytest.raises(FileExistsError):
        normalise(spark, tmp_path, archive)


def test_empty_archive_yields_no_records(spark, tmp_path):
    assert [split.records for split in normalise(spark, tmp_path, b"").collect()] == [0]
    assert warc.read_records(spark, str(tmp_path / "out put")).isEmpty()


def test_corrupt_archive_error_includes_filename(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    archive = gzip.compress(warc_records.encode_record({}, b"block" * 100))[:-12]
    with pytest.raises(PythonException, match="MalformedArchive: .*0 %.warc.gz"):
        normalise(spark, tmp_path, archive)


# Synthetic malformed records.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.0\r\nContent-Length: 1",
        b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort",
    ],
)
def test_rejects_malformed_records(content):
    stream = io.BytesIO(content)
    with pytest.raises(warc_records.MalformedArchive):
        list(warc_records.read_block(stream, warc_records.read_header(stream)))


def test_read_header_lowercases_names_and_unfolds_values():
    header = warc_records.read_header(
        io.BytesIO(b"\nWARC/1.0\nNote: a\n\tb\ncontent-LENGTH:0\n\n")
    )
    assert header.fields == {"note": "a b", "content-length": "0"}
