"""Write pages to WARC archives with payload deduplication, and read possibly corrupt archives."""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import warc_format
from ledgerloom.llm.words import CHUNK_BYTES, map_text_partitions, sanitize_text
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "reason": pa.string(),
    }
)

_Item = TypeVar("_Item")


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    compression_level: int = 1,
) -> None:
    """Write one record per page to gzipped WARC files of up to roughly `archive_bytes` each.

    `folder` must not exist yet, and can be on any file system that Spark can write to. The payload
    is the UTF-8 encoded `html`, and `page_id` is stored in the `WARC-Page-ID` field. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response and the others become revisits of it. Each record is a separate gzip member. Files
    keep Spark's `part-*.txt` names, because a rename is a copy on an object store.

    Edge cases: null HTML becomes an empty payload, and long HTML and URLs are not truncated. A null
    URL becomes `about:blank`, and whitespace in a URL is percent-encoded. A null id sorts lowest
    and is omitted from the record. Among duplicate rows, one is the response and the rest are
    revisits. Empty input produces a folder with no records. Other columns are ignored.
    """
    date = fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at
    encode = partial(
        _encode_archives,
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    archives = map_text_partitions(
        _plan_records(pages, min_revisit_bytes), encode, "content binary"
    )
    # Spark's text writer passes arbitrary bytes through and commits safely on task retries.
    # The line separator restores the trailing zero byte that `_encode_archives` strips.
    contents = archives.select(col("content").cast("string"))
    contents.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\0"
    )


def open_with_arrow(path: str) -> BinaryIO:
    """Open a local, HDFS, S3, GCS or Azure file, given its path as reported by Spark."""
    uri = re.sub(r"\As3[an]:", "s3:", quote(path, safe="/:@"))
    filesystem, file_path = FileSystem.from_uri(uri)
    return io.BufferedReader(
        filesystem.open_input_file(file_path), warc_format.BUFFER_BYTES
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    names: str = "*",
    strict: bool = False,
    max_record_bytes: int = 1 << 30,
    whole_file_bytes: int = 128 << 20,
    open_archive: Callable[[str], BinaryIO] = open_with_arrow,
) -> DataFrame:
    """Read valid records and corrupt ranges from the archives in `folder` matching glob `names`.

    Each record's gzip checksum, version line, required fields, length and digest are validated.
    After a failure the reader resynchronizes at the next valid record, so only the corrupt data is
    lost. Each row has its `archive`, byte range (`start`, `end`), `record_type` and `payload`. Rows
    of type `gap` hold quarantined bytes as their payload, and `reason` names the failed check.
    A long gap is split across several rows. A record must fit in one row, so one larger than
    `max_record_bytes` is also reported as a gap. In `strict` mode, any gap raises an error instead.

    Spark loads files of up to `whole_file_bytes` directly, from any file system it supports. Larger
    files of any size are streamed by a task through the seekable file returned by `open_archive`.
    Missing record fields are null, and empty files and folders produce no rows.
    """

    def decode_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else open_archive(path)
                )
                with file:
                    entries = _entries(path, file, strict, max_record_bytes)
                    for entry_batch in _batch_by_size(
                        ((row, _size(row)) for row in entries), CHUNK_BYTES
                    ):
                        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)

    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=names)
    is_small = col("length") <= whole_file_bytes
    small_files = files.where(is_small).select("path", "content")
    archives = small_files.union(files.where(~is_small).select("path", lit(None)))
    decoded = archives.mapInArrow(decode_archives, from_arrow_schema(_ENTRY_SCHEMA))
    return decoded.withColumn("page_id", col("page_id").try_cast("long"))


def build_quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_warc` quarantined, with the reason for each."""
    return entries.where(col("record_type") == GAP).select(
        "archive", "start", "end", "reason"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return the size and digest of the full payload for each response and revisit.

    For a revisit, `refers_to` is resolved to the page id of its response. If that response is
    missing, both `refers_to` and the size are null.
    """
    is_response = col("record_type") == RESPONSE
    records = materialize_as_table(
        entries.where(col("record_type").isin(RESPONSE, REVISIT))
        .withColumn("own_bytes", octet_length("payload").cast("long"))
        .withColumn(
            "holder", when(is_response, col("record_id")).otherwise(col("refers_to"))
        )
        .drop("payload")
    )
    responses = records.where(is_response).groupBy("holder")
    response_lookup = responses.agg(
        F.max("page_id").alias("held_by"), F.max("own_bytes").alias("held_bytes")
    )
    return salted_left_join(records, response_lookup, ["holder"], ["record_id"]).select(
        "page_id",
        col("held_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(~is_response, col("held_by")).alias("refers_to"),
        "url",
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each page with the `original` page for its payload and an `is_revisit` flag."""
    url = coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url")
    keyed_pages = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), url).alias("page"),
        sanitize_text("html").alias("text"),
    ).withColumns({"payload_key": sha2("text", 256), "page_key": to_json("page")})
    key_cols = ["payload_key", "page_key"]
    # Select originals without the payloads, so payloads are shuffled only once and without skew.
    distinct_pages = materialize_as_table(
        keyed_pages.select(*key_cols, "page").distinct()
    )
    originals = distinct_pages.groupBy("payload_key").agg(
        F.max("page").alias("original")
    )
    original_lookup = salted_left_join(
        distinct_pages.drop("page"), originals, ["payload_key"], ["page_key"]
    )
    is_duplicate = (col("page") != col("original")) | (col("copy") > 0)
    return (
        keyed_pages.withColumn(
            "copy", row_number().over(Window.partitionBy(*key_cols).orderBy("page")) - 1
        )
        .join(original_lookup, key_cols, "left")
        .withColumn(
            "is_revisit", is_duplicate & (octet_length("text") >= min_revisit_bytes)
        )
    )


def _encode_archives(
    chunks: Iterable[pa.RecordBatch], date: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield the content of each archive with its trailing zero byte stripped.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MB. If the final
    member is larger, an empty member is appended to supply the zero.
    """
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    members = (
        warc_format.compress_gzip_member(_encode_page(row, date), level) for row in rows
    )
    for archive_members in _batch_by_size(
        ((member, len(member)) for member in members), archive_bytes
    ):
        if archive_members[-1][-1] != 0:
            archive_members.append(warc_format.compress_gzip_member(b"", level))
        archive_members[-1] = archive_members[-1][:-1]
        yield pa.record_batch(
            {"content": pa.array([b"".join(archive_members)], pa.binary())}
        )


def _encode_page(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["text"].encode()
    fields = {
        "WARC-Type": REVISIT if row["is_revisit"] else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, row["payload_key"], row["copy"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = page["page_id"]
    if row["is_revisit"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            original, row["payload_key"], 0, date
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return warc_format.encode_record(
        fields, http_header if row["is_revisit"] else http_header + payload
    )


def _make_record_id(page: dict, payload_key: str, copy: int, date: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record in another file."""
    name = f"{page['page_id']} {payload_key} {copy} {date} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _entries(
    path: str, file: BinaryIO, strict: bool, max_record_bytes: int
) -> Iterator[dict]:
    for item in warc_format.recover_records(file, max_record_bytes):
        if isinstance(item, warc_format.WarcRecord):
            yield {"archive": path, **_record_to_entry(item)}
        elif strict:
            raise ValueError(
                f"{path} has a gap from {item.start} to {item.end}: {item.reason}"
            )
        else:
            yield from (
                {"archive": path, **entry} for entry in _iter_gap_entries(file, item)
            )


def _size(entry: dict) -> int:
    return sum(len(value) for value in entry.values() if isinstance(value, str | bytes))


def _iter_gap_entries(file: BinaryIO, gap: warc_format.CorruptRange) -> Iterator[dict]:
    for start in range(gap.start, gap.end, CHUNK_BYTES):
        chunk = gap._replace(start=start, end=min(start + CHUNK_BYTES, gap.end))
        file.seek(start)
        yield {
            **chunk._asdict(),
            "record_type": GAP,
            "payload": file.read(chunk.end - start),
        }


def _record_to_entry(record: warc_format.WarcRecord) -> dict:
    fields = record.fields
    declared_digest = fields.get("warc-payload-digest")
    is_revisit = fields["warc-type"] == REVISIT
    return {
        "start": record.start,
        "end": record.end,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "fetched_at": fields["warc-date"],
        "page_id": fields.get("warc-page-id"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": (
            declared_digest
            if is_revisit
            else warc_format.format_sha1_digest(record.payload)
        ),
        "payload": record.payload,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[_Item, int]], limit: int
) -> Iterator[list[_Item]]:
    """Batch consecutive items, flushing each batch once its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
