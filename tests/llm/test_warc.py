"""Tests that WARC archives round-trip and are readable by a standard Zstandard decoder."""

import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tallyweek.llm import queries, warc
from tallyweek.llm.seekable import SeekableReader
from tests.llm.corpus import TextGenerator, table
from tests.support import rows

CRAWL_TIME = datetime(2024, 9, 10, tzinfo=UTC)
# Synthetic pages, including a payload that resembles a WARC record and a URL that attempts header injection.
PAGES = [
    (7, "http://example.com/7", "<p>é</p>"),
    (3, "http://example.com/3", "<p>é</p>"),
    (3, "http://example.com/3", "<p>é</p>"),
    (None, "http://example.com/none", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (8, "http://example.com/long", TextGenerator(1).text(100_000)),
    *(
        (page_id, f"http://example.com/{page_id}", f"page {page_id}")
        for page_id in range(10, 40)
    ),
]


def write(spark, folder, pages, **options) -> str:
    warc.write_archive(
        table(spark, "page_id long, url string, html string", pages),
        str(folder),
        CRAWL_TIME,
        **options,
    )
    return str(folder)


def test_pages_round_trip_and_duplicates_refer_to_lowest_id(spark, tmp_path):
    records = warc.read_archive(
        spark, write(spark, tmp_path / "an archive", PAGES, frame_bytes=1500)
    )
    assert rows(
        records.filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (None, 3, 9, None),
        (5, 4, 0, None),
        (7, 3, 9, None),
    ]
    restored = rows(warc.restore_pages(records))
    assert len(restored) == len(PAGES)
    assert set(restored) - set(PAGES) == {
        (4, "about:blank", ""),
        (5, "about:blank", ""),
        (6, "http://example.com/a%20b%0D%0AWARC-Type:%20revisit", PAGES[6][2]),
    }


def test_bundles_are_valid_zstandard_with_seek_table(spark, tmp_path):
    index = warc.read_index(
        spark, write(spark, tmp_path, PAGES, frame_bytes=1500)
    ).collect()
    assert max(row.frame for row in index) > 1 and max(row.offset for row in index) > 0
    for path in (tmp_path / "bundles").iterdir():
        bundle = SeekableReader(io.BytesIO(path.read_bytes()))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(path.read_bytes(), read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(bundle.frame, range(len(bundle))))
        for row in (row for row in index if row.bundle == path.name):
            record = bundle.frame(row.frame)[row.offset : row.offset + row.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert (
                f"WARC-Record-ID: {row.record_id}\r\nWARC-Date: 2024-09-10T00:00:00Z".encode()
                in record
            )


def test_lookup_reads_only_its_frame_and_full_scan_detects_corruption(spark, tmp_path):
    index = warc.read_index(spark, write(spark, tmp_path, PAGES, frame_bytes=1500))
    entry = index.filter("frame > 0 and page_id >= 10").first()
    path = tmp_path / "bundles" / entry.bundle
    # Corrupt the first frame and add a truncated file to simulate an interrupted task.
    path.write_bytes(path.read_bytes()[:30] + b"damage" + path.read_bytes()[36:])
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"cut off")
    result = warc.read_archive(
        spark, str(tmp_path), index.filter(index.record_id == entry.record_id)
    )
    assert rows(result, "payload") == [(f"page {entry.page_id}".encode(),)]
    with pytest.raises(PythonException, match="Zstd"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_small_payloads_skip_deduplication_and_overwrite_is_rejected(spark, tmp_path):
    records = warc.read_archive(
        spark, write(spark, tmp_path, PAGES[:6], min_revisit_bytes=9)
    )
    assert rows(records.filter("record_type = 'revisit'"), "page_id") == [(None,), (7,)]
    with pytest.raises(AnalysisException):
        write(spark, tmp_path, PAGES[:1])


def test_orphan_files_from_failed_attempts_are_ignored(spark, tmp_path):
    archive_dir = write(spark, tmp_path, PAGES)
    expected = rows(warc.read_archive(spark, archive_dir), "page_id", "record_id")
    # Simulate two task attempts: one that finished without committing, and one interrupted mid-write.
    content = next((tmp_path / "bundles").iterdir()).read_bytes()
    (tmp_path / "bundles" / "uncommitted.warc.zst").write_bytes(content)
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(
        content[: len(content) // 2]
    )
    assert (
        rows(warc.read_archive(spark, archive_dir), "page_id", "record_id") == expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.read_archive(spark, write(spark, tmp_path, [])).collect() == []


def test_archived_pages_matches_reference_on_sample_data(spark, sample_dir):
    first_ids, expected = {}, []
    for page_id, html in rows(
        queries.read(spark, sample_dir, "pages"), "page_id", "html"
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None)
            if first_ids.setdefault(payload, page_id) == page_id
            else ("revisit", first_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert rows(queries.archived_pages(spark, sample_dir).drop("record_id")) == expected
