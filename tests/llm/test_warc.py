"""Tests that pages round-trip through WARC archives regardless of file split boundaries."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from fareweather.llm import warc
from fareweather.llm.queries import warc_round_trip
from fareweather.llm.warc_format import (
    CorruptArchiveError,
    compress_record,
    iter_records_in_range,
)
from fareweather.sources.literals import literal_table
from tests.llm.samples import counted, generate_text, with_conflicting_columns

# Synthetic pages and URLs.
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(n % 40, 200)}</p>")
    for n in range(100)
] + [
    (101, None, None),
    (102, "https://example.org/a b\r\nWARC-Type: revisit", ""),
    (103, "https://example.org/long", generate_text(1, 40_000)),
    (104, "https://example.org/é", "\r\n\r\nWARC/1.1\r\n\x00\x1f\x8b\x08 😀"),
    (104, "https://example.org/é", "\r\n\r\nWARC/1.1\r\n\x00\x1f\x8b\x08 😀"),
    (None, "https://example.org/copy", f"<p>{generate_text(3, 200)}</p>"),
    (None, "https://example.org/alone", "alone"),
]


@pytest.fixture
def pages(spark):
    pages_df = literal_table(spark, PAGES, "page_id bigint, url string, html string")
    return with_conflicting_columns(pages_df)


def test_round_trip_returns_each_page_as_response_or_revisit(spark, folder_of, pages):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in PAGES
            if (other_html or "") == (html or "") and n is not None
        ]
        original_id = max(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert counted(
        warc_round_trip(spark, folder_of(pages=pages)).drop("url")
    ) == counted(expected)


def test_restores_exact_html_from_small_splits(spark, as_if_huge, tmp_path, pages):
    archive_dir = tmp_path / "crawl 100%"
    assert warc.write_archives(pages, str(archive_dir), min_revisit_bytes=1) == len(
        PAGES
    )
    records_df = warc.read_archives(spark, str(archive_dir), split_bytes=700)
    restored = warc.restore_pages(records_df).collect()
    assert counted((n, html) for n, _, html in restored) == counted(
        (n, html or "") for n, _, html in PAGES
    )
    assert {"about:blank", "https://example.org/%C3%A9"} <= {
        row.url for row in restored
    }

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Type: revisit\r\n") == 61
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(archive_dir))


def test_ignores_temp_file_from_failed_task(spark, tmp_path, pages):
    Path(tmp_path, ".draft-lost").write_bytes(_make_gzip_member(b"half")[:20])
    warc.write_archives(pages.filter("page_id = 1"), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 1


def test_retry_publishes_remaining_files_and_raises_on_missing_temp_file(tmp_path):
    def publish(*names: str) -> None:
        temp_files = [
            {"draft": f".{name}", "name": name, "records": 1} for name in names
        ]
        list(warc._publish([pa.RecordBatch.from_pylist(temp_files)], tmp_path.as_uri()))

    for name in "ab":
        Path(tmp_path, f".{name}").write_text(name)
    publish("a")
    publish("a", "b")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "a": "a",
        "b": "b",
    }
    with pytest.raises(FileNotFoundError):
        publish("c")


def _make_gzip_member(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def _read_in_ranges(content: bytes, step: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(content), step)
        for record in iter_records_in_range(
            io.BytesIO(content), len(content), start, min(start + step, len(content))
        )
    ]


@pytest.mark.parametrize("step", [53, 4_096, 70_001, 10**9])
def test_splits_read_each_record_once_when_payloads_contain_archives(step):
    rng = random.Random(0)
    nested_archive = b"".join(
        _make_gzip_member(rng.randbytes(3_000)) for _ in range(30)
    )
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"WARC/1.1"),
        nested_archive,
        b"a",
        _make_gzip_member(b"last"),
    ]
    # Compression level 0 stores the nested gzip members verbatim, including their checksums.
    members = (
        zlib.compress(gzip.decompress(_make_gzip_member(block)), 0, wbits=31)
        for block in blocks
    )
    assert _read_in_ranges(b"".join(members), step) == blocks


def test_reads_all_records_for_every_split_size():
    blocks = [b"one", b"", b"three" * 9]
    content = b"".join(map(_make_gzip_member, blocks))
    assert all(
        _read_in_ranges(content, step) == blocks for step in range(1, len(content))
    )


@pytest.mark.parametrize("step", [999, 90_000, 10**9])
@pytest.mark.parametrize("place", [0, 100_000, -1])
def test_detects_corruption_regardless_of_split_boundaries(step, place):
    # Build an archive and corrupt it by inverting one byte.
    rng = random.Random(0)
    content = bytearray(
        b"".join(_make_gzip_member(rng.randbytes(5_000)) for _ in range(40))
    )
    content[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        _read_in_ranges(bytes(content), step)
