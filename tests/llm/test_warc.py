"""Tests for writing and reading WARC archives. The pages and URLs here are synthetic test data."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from lobbyflow.llm.definitions import definition
from lobbyflow.llm.queries import PAGES, warc_round_trip
from lobbyflow.llm.warc import ByteRange, coalesce_ranges, read_pages, write_archives
from tests.llm.support import create_documents, generate_text, select

DUPLICATE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
ROWS = [
    (9, "https://example.org/copy", DUPLICATE_HTML),
    (3, "https://example.org/first", DUPLICATE_HTML),
    (3, "https://example.org/first", DUPLICATE_HTML),
    (None, None, DUPLICATE_HTML),
    (10, "https://example.org/a b\r\nWARC-Type: x", None),
    (11, "", ""),
    *(
        (page_id, "https://example.org/ü", "x" * size)
        for page_id, size in [(12, 99), (13, 99), (14, 100), (15, 100)]
    ),
    (16, "https://example.org/long", generate_text(1, 500_000)),
    *(
        (page_id, f"https://example.net/{page_id}", DUPLICATE_HTML)
        for page_id in range(100, 400)
    ),
]
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def expected_original_id(page_id: int | None, html: str | None) -> int | None:
    return (
        3 if html == DUPLICATE_HTML and page_id != 3 else 14 if page_id == 15 else None
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_round_trip_preserves_all_pages(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    archive_dir = str(tmp_path / "an archive")
    index_df = write_archives(
        create_documents(spark, ROWS, PAGES.schema), archive_dir, max_file_bytes=20_000
    )
    assert index_df.select("file").distinct().count() > 4
    expected = Counter()
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        original_id = expected_original_id(page_id, html)
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            url,
            record_type,
            original_id,
            hashlib.sha256(payload).hexdigest(),
            payload,
        ] += 1
    assert Counter(map(tuple, read_pages(spark, archive_dir).collect())) == expected


def test_writes_valid_warc_files_and_indexes_every_record(spark, tmp_path):
    index = write_archives(
        create_documents(spark, ROWS, PAGES.schema), str(tmp_path), NOON
    ).collect()
    files = {file.name: file.read_bytes() for file in (tmp_path / "archives").iterdir()}
    assert sum(map(len, files.values())) == sum(entry.length for entry in index)
    headers = []
    for entry in index:
        record = gzip.decompress(
            files[entry.file][entry.offset : entry.offset + entry.length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            entry.record_type,
            "2024-05-01T12:00:00Z",
        )
        assert (DUPLICATE_HTML.encode() in block) == (entry.page_id == 3)
        headers.append(fields)
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    assert {
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    } < response_ids


def test_reads_only_selected_records_and_raises_on_corruption(spark, tmp_path):
    corrupt_entry = (
        write_archives(create_documents(spark, ROWS, PAGES.schema), str(tmp_path))
        .where("page_id = 12")
        .first()
    )
    with (tmp_path / "archives" / corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + 30)
        file.write(b"deliberately overwritten")
    assert [
        page.payload
        for page in read_pages(spark, str(tmp_path), "page_id = 15").collect()
    ] == [b"x" * 100]
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_pages(spark, str(tmp_path), "page_id = 12").collect()


def test_write_fails_if_archive_exists(spark, tmp_path):
    pages_df = create_documents(spark, ROWS[:2], PAGES.schema)
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(tmp_path))


def test_coalesces_nearby_ranges_in_same_file():
    nearby_ranges = [
        ByteRange("a", 0, 10),
        ByteRange("a", 10, 5),
        ByteRange("a", 5000, 10),
    ]
    distant = ByteRange("a", 900_000, 10)
    oversized = ByteRange("a", 900_010, 1 << 24)
    other_file = ByteRange("b", 0, 10)
    assert list(
        coalesce_ranges(
            [other_file, oversized, distant, *nearby_ranges[::-1], nearby_ranges[0]]
        )
    ) == [nearby_ranges, [distant], [oversized], [other_file]]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_warc_round_trip_matches_reference_sql_with_column_name_collisions(
    spark, tmp_path, rows
):
    pages_df = create_documents(spark, rows, PAGES.schema).selectExpr(
        "*", "1 AS payload", "2 AS first", "3 AS payload_digest"
    )
    pages_df.write.parquet(PAGES.path(tmp_path))
    expected = select(str(tmp_path), definition("warc_round_trip"))
    assert Counter(
        map(tuple, warc_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)
    assert write_archives(pages_df, str(tmp_path / "direct")).count() == len(rows)


def test_warc_round_trip_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = sorted(select(sample_dir, definition("warc_round_trip")))
    assert sorted(warc_round_trip(spark, sample_dir).collect()) == expected
