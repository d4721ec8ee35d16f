"""Tests for WARC round trips and recovery of intact records. All corruption is synthetic."""

import gzip
import io
import random
import tracemalloc
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from ledgerloom.llm import queries, warc, warc_format
from ledgerloom.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    encode_record,
    compress_gzip_member,
    recover_records,
    format_sha1_digest,
)
from tests.llm.support import PAGES_SCHEMA, generate_text, write_corpus
from tests.support import create_df, collect_sorted_rows

FETCH_TIME = datetime(2025, 1, 2, 3, 4, 5)


def record(record_id: int, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2025-01-02",
    }
    return encode_record(fields, block)


def read(
    archive: bytes, max_record_bytes: int = 1 << 20
) -> tuple[list[bytes], list[CorruptRange]]:
    items = list(recover_records(io.BytesIO(archive), max_record_bytes))
    payloads = [item.payload for item in items if isinstance(item, WarcRecord)]
    return payloads, [item for item in items if isinstance(item, CorruptRange)]


CORRUPTIONS = {
    "cut short": lambda data: data[: len(data) // 2],
    "cut in the header": lambda data: data[:40],
    "start lost": lambda data: data[5:],
    "byte changed": lambda data: data[:-30] + bytes([data[-30] ^ 1]) + data[-29:],
    "false starts": lambda data: b"\x1f\x8b\x08junk WARC/1.1\r\nnot a field\r\n\r\n"
    * 3,
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("victim", [0, 2, 4])
@pytest.mark.parametrize("is_compressed", [False, True])
def test_corrupt_record_is_reported_with_exact_byte_range(
    damage, victim, is_compressed
):
    blocks = [generate_text(random.Random(n), 100).encode() for n in range(5)]
    records = [record(n, block) for n, block in enumerate(blocks)]
    records = (
        [compress_gzip_member(data, 6) for data in records]
        if is_compressed
        else records
    )
    records[victim] = CORRUPTIONS[damage](records[victim])
    payloads, corrupt_ranges = read(b"".join(records))
    start = sum(map(len, records[:victim]))
    assert payloads == blocks[:victim] + blocks[victim + 1 :]
    assert [(r.start, r.end) for r in corrupt_ranges] == [
        (start, start + len(records[victim]))
    ]


def test_records_nested_in_valid_payload_are_not_parsed():
    nested = record(1, b"inner") + compress_gzip_member(record(2, b"inner"), 1)
    assert read(record(0, nested)) == ([nested], [])


def test_recovers_valid_records_within_single_gzip_member():
    corrupt_record = record(1, b"b").replace(b"\nb", b"\nx")
    member = compress_gzip_member(record(0, b"a") + corrupt_record + record(2, b"c"), 1)
    assert read(member) == (
        [b"a", b"c"],
        [CorruptRange(0, len(member), "wrong digest")],
    )


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_archive_yields_records_before_truncation(level):
    blocks = [generate_text(random.Random(n), 400).encode() for n in range(5)]
    archive = compress_gzip_member(
        b"".join(record(n, block) for n, block in enumerate(blocks)), level
    )
    payloads, corrupt_ranges = read(archive[:-100])
    assert payloads == blocks[:4]
    assert corrupt_ranges[0].reason == "truncated member"
    assert (corrupt_ranges[0].start, corrupt_ranges[-1].end) == (0, len(archive) - 100)


def test_gzip_member_with_bad_checksum_yields_no_records():
    member = compress_gzip_member(record(0, b"a" * 500), 6)
    archive = member[:-8] + bytes(4) + member[-4:]
    assert read(archive) == ([], [CorruptRange(0, len(archive), "corrupt member")])


def test_repeated_spurious_version_lines_form_one_corrupt_range():
    junk = b"WARC/1.1\r\n" * 200_000
    assert read(junk + record(0, b"a")) == (
        [b"a"],
        [CorruptRange(0, len(junk), "bad header")],
    )


def test_record_exceeding_decompressed_size_limit_is_quarantined():
    oversized_member = compress_gzip_member(record(0, bytes(100_000)), 9)
    archive = oversized_member + compress_gzip_member(record(1, b"small"), 9)
    assert read(archive, 50_000) == (
        [b"small"],
        [CorruptRange(0, len(oversized_member), "oversized record")],
    )


def test_reads_gzip_member_larger_than_buffer_with_bounded_memory():
    block = generate_text(random.Random(0), 3000).encode()
    count = 5000
    assert count * len(block) > 20 * warc_format.BUFFER_BYTES
    archive = io.BytesIO(
        compress_gzip_member(b"".join(record(n, block) for n in range(count)), 1)
    )
    tracemalloc.start()
    actual = [
        (r.fields["warc-record-id"], r.payload == block)
        for r in recover_records(archive, 50_000)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [(str(n), True) for n in range(count)]
    assert peak_bytes < 3 * warc_format.BUFFER_BYTES


@pytest.mark.parametrize("is_one_member", [False, True])
def test_recovers_record_after_junk_of_any_length(is_one_member):
    for length in [*range(1000, 1040), *range(3040, 3080), 9_000_000]:
        content = b"x" * length + record(0, b"a")
        assert read(compress_gzip_member(content, 1) if is_one_member else content)[
            0
        ] == [b"a"]


def test_streamed_read_matches_whole_file_read(spark, tmp_path, configure):
    junk = b"x" * 9_000_000
    archive = (
        compress_gzip_member(b"".join(record(n, b"%d" % n) for n in range(500)), 1)
        + junk
    )
    (tmp_path / "a 100%.warc.gz").write_bytes(archive + record(500, b"last"))
    whole_file_rows = collect_sorted_rows(warc.read_warc(spark, str(tmp_path)))
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    streamed_df = warc.read_warc(spark, str(tmp_path), whole_file_bytes=1000)
    assert (
        collect_sorted_rows(streamed_df) == whole_file_rows
        and len(whole_file_rows) == 501 + 3
    )
    corrupt_ranges = collect_sorted_rows(
        streamed_df.filter("record_type = 'gap'"), "start", "payload"
    )
    assert b"".join(payload for _, payload in corrupt_ranges) == junk


def test_round_trip_fails_when_written_archive_is_corrupt(spark, tmp_path, monkeypatch):
    original_write = warc.write_warc

    def write_and_corrupt(pages, folder, fetched_at):
        original_write(pages, folder, fetched_at)
        Path(folder.removeprefix("file:"), "part-cut").write_bytes(record(0, b"a")[:-9])

    monkeypatch.setattr(warc, "write_warc", write_and_corrupt)
    with pytest.raises(PythonException, match="part-cut has a gap from 0"):
        queries.archived_pages(
            spark, write_corpus(tmp_path, pages=[(1, "http://a.test/", "a")])
        )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    long_text = "é" * 9_000_000
    delimiter_text = "\r\n\r\nWARC/1.1\r\n\x00"
    long_url = "http://g.test/" + "u" * 17_000_000
    pages = [
        (1, "http://a.test/", "same"),
        (3, "http://b.test/ x\r\nWARC-Type: forged", "same"),
        (None, None, "same"),
        (4, "http://c.test/", None),
        (5, "http://d.test/", ""),
        (6, "http://e.test/", long_text),
        (7, "http://f.test/", delimiter_text),
        (7, "http://f.test/", delimiter_text),
        (8, long_url, "x"),
    ]
    folder = str(tmp_path / "archives")
    conflicting_columns = {
        name: lit("x") for name in ("page", "text", "copy", "original")
    }
    warc.write_warc(
        create_df(spark, PAGES_SCHEMA, pages).withColumns(conflicting_columns),
        folder,
        FETCH_TIME,
    )
    entries_df = warc.read_warc(spark, folder)

    def digest(text):
        return format_sha1_digest(text.encode()).removeprefix("sha1:")

    assert warc.build_quarantine_log(entries_df).isEmpty()
    assert collect_sorted_rows(warc.build_page_index(entries_df)) == [
        (None, 4, digest("same"), "revisit", 3, "about:blank"),
        (1, 4, digest("same"), "revisit", 3, "http://a.test/"),
        (
            3,
            4,
            digest("same"),
            "response",
            None,
            "http://b.test/%20x%0D%0AWARC-Type:%20forged",
        ),
        (4, 0, digest(""), "revisit", 5, "http://c.test/"),
        (5, 0, digest(""), "response", None, "http://d.test/"),
        (6, 18_000_000, digest(long_text), "response", None, "http://e.test/"),
        (7, 15, digest(delimiter_text), "response", None, "http://f.test/"),
        (7, 15, digest(delimiter_text), "revisit", 7, "http://f.test/"),
        (8, 1, digest("x"), "response", None, long_url),
    ]
    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*/part-*")
    )
    assert decompressed.count(b"\r\n\r\nsame") == 1
    assert decompressed.count(b"WARC-Date: 2025-01-02T03:04:05Z") == len(pages)


def test_corrupt_file_yields_intact_pages_and_logs_corrupt_range(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, f"http://a.test/{n}", "short") for n in range(40)]
    )
    intact_folder = str(tmp_path / "whole")
    warc.write_warc(
        pages_df, intact_folder, FETCH_TIME, min_revisit_bytes=6, archive_bytes=3000
    )
    entries_df = warc.read_warc(spark, intact_folder)
    assert collect_sorted_rows(entries_df, "page_id", "record_type") == [
        (n, "response") for n in range(40)
    ]
    assert entries_df.select("archive").distinct().count() > 3

    target_entry = entries_df.filter("page_id = 17").first()
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "whole").glob("part-*"):
        content = bytearray(file.read_bytes())
        if target_entry.archive.endswith(file.name):
            content[target_entry.start + 50] ^= 0xFF
        (tmp_path / "damaged" / file.name).write_bytes(content)
    recovered_df = warc.read_warc(spark, str(tmp_path / "damaged"))
    assert collect_sorted_rows(warc.build_page_index(recovered_df), "page_id") == [
        (n,) for n in range(40) if n != 17
    ]
    assert collect_sorted_rows(
        warc.build_quarantine_log(recovered_df), "start", "end"
    ) == [(target_entry.start, target_entry.end)]
