"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O uses Spark's text source and sink, which preserve raw bytes. As a result, archives can be stored on any
file system Spark supports, executor failures leave no partial files, and compressed archives of any size
are read as streams.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname, join
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, rows_to_columns, map_partitions, iter_rows
from tallyhouse.llm.warc_records import (
    BLANK_LINE,
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import materialize, delete_materialized
from tallyhouse.sources.sinks import move_to_backup

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_ARCHIVE = 100_000
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")

_HEADER_TYPE = """struct<record_id: string, record_type: string, page_id: bigint, url: string, refers_to: string,
    content_type: string, declared_digest: string>"""
_PAYLOAD_SCHEMA = f"header {_HEADER_TYPE}, segments int, payload binary, payload_digest string, fault string"


@dataclass(frozen=True)
class ArchiveLayout:
    """Minimum payload size for revisit deduplication, and maximum sizes of record blocks and HTTP chunks."""

    revisit_from_bytes: int = 0
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError("segment_bytes and chunk_bytes must be positive")


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files, with one gzip member per record.

    Among pages with identical payloads, the one with the largest (id, URL) is written as the response and the
    rest as revisit records. Large responses are split into continuation records. The output folder is published
    only once complete, and any existing one is moved to ``_replaced``.

    Null html is treated as empty. Null ids sort first, and null ids and URLs are omitted from the header. Spaces
    and control characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Other columns
    are ignored. Empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
    )
    pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )

    content_hashes = materialize(
        pages.select("content", "page", length("payload").alias("size"))
    )
    by_content = content_hashes.filter(
        col("size") >= layout.revisit_from_bytes
    ).groupBy("content")
    duplicates = by_content.agg(
        F.max("page").alias("response"), count("*").alias("pages")
    ).filter("pages > 1")
    responses = materialize(duplicates.drop("pages"))
    joined = join_dimension(
        pages, responses, "content", "left", HotKeys(content_hashes, "content")
    )

    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    members = map_partitions(
        joined.drop("content"),
        partial(_build_gzip_members, layout, timestamp),
        "value binary",
    )
    with folders.staging(spark, dirname(folder)) as staging_dir:
        # The text sink appends a separator to every row, so use it to supply each gzip member's final zero byte.
        writer = members.select(col("value").cast("string")).write.option(
            "maxRecordsPerFile", _RECORDS_PER_ARCHIVE
        )
        writer.text(staging_dir, compression="none", lineSep="\0")
        for name in folders.list_children(spark, staging_dir):
            if name.endswith(".txt"):
                folders.rename(
                    spark,
                    join(staging_dir, name),
                    join(staging_dir, name.removesuffix(".txt") + ".warc.gz"),
                )
        move_to_backup(spark, folder)
        folders.rename(spark, staging_dir, folder)
    delete_materialized(content_hashes, responses)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc.gz`` and ``*.warc`` files in ``folder``. Each uncompressed file must fit in a task's memory.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id), ``content_type``,
    ``declared_digest``, the number of ``segments``, the ``payload`` without HTTP framing, its base32 SHA-1
    ``payload_digest``, and ``fault``.

    Segments may appear in any file and order, and are deduplicated. Only segmented records are shuffled. Corrupt
    records are kept, with a null payload and the reason in ``fault``. Revisit records have no payload.
    """
    compressed = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.text(folder, wholetext=True, pathGlobFilter="*.warc")
    compressed_rows, uncompressed_rows = (
        df.select(xxhash64("_metadata.file_path"), col("value").cast("binary"))
        for df in (compressed, uncompressed)
    )
    paragraphs = compressed_rows.union(uncompressed_rows).toDF("file", "paragraph")
    schema = f"origin string, number long, total_length long, header {_HEADER_TYPE}, block binary"
    reassembled = _reassemble_segments(
        map_partitions(paragraphs, _read_segments, schema)
    )
    unsegmented = map_partitions(paragraphs, _read_unsegmented, _PAYLOAD_SCHEMA)
    records = unsegmented.union(
        map_partitions(reassembled, _extract_payloads, _PAYLOAD_SCHEMA)
    )
    return records.select("header.*", "segments", "payload", "payload_digest", "fault")


def index_pages(records: DataFrame) -> DataFrame:
    """Index each distinct response and revisit record with the size and digest of its full payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page id that a
    revisit references), ``url``, ``segments`` and ``fault``.
    """
    with_size = records.filter("record_type IN ('response', 'revisit')").withColumn(
        "size", length("payload")
    )
    metadata = materialize(
        with_size.drop("payload", "content_type", "declared_digest").distinct()
    )
    source = struct("page_id", "size", "payload_digest", "fault").alias("source")
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'")
    revisits = join_dimension(
        revisits,
        responses.select(col("record_id").alias("refers_to"), source),
        "refers_to",
        "left",
    )
    return revisits.unionByName(responses.select("*", source)).select(
        "page_id",
        col("source.size").cast("bigint").alias("payload_bytes"),
        "source.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("source.page_id")).alias("refers_to"),
        "url",
        "segments",
        coalesce(
            "fault", "source.fault", when(isnull("source"), "response missing")
        ).alias("fault"),
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record_id(page: dict, digest: str, segment: int = 1) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest, segment))).urn}>"


def _build_gzip_members(
    layout: ArchiveLayout, timestamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compress each record as a gzip member and strip the trailing zero byte.

    For records of 16 MB or more the last byte is nonzero, so an empty member is appended first.
    """
    for batch in batches:
        records = (
            record
            for row in iter_rows([batch])
            for record in _build_page_records(layout, timestamp, *row)
        )
        members = (
            gzip.compress(record, compresslevel=3, mtime=0) for record in records
        )
        yield [
            [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
        ]


def _build_page_records(
    layout: ArchiveLayout,
    timestamp: str,
    page: dict,
    payload: bytes,
    response: dict | None,
) -> Iterator[bytes]:
    digest = _compute_digest(payload)
    origin_id = _build_record_id(page, digest)
    target_uri = page["url"] and _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"]
    )
    common_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "WARC-Date": timestamp,
        "WARC-Target-URI": target_uri,
    }
    response_fields = common_fields | {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response not in (None, page):
        revisit_fields = {
            "WARC-Refers-To": _build_record_id(response, digest),
            "WARC-Profile": _REVISIT_PROFILE,
        }
        yield serialize_record(
            response_fields | {"WARC-Type": "revisit"} | revisit_fields, _HTTP_HEAD
        )
        return

    block = _HTTP_HEAD + encode_chunked(payload, layout.chunk_bytes)
    first, *rest = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    yield serialize_record(
        response_fields | {"WARC-Segment-Number": 1 if rest else None}, first
    )
    for number, segment in enumerate(rest, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _build_record_id(page, digest, number),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number > len(rest) else None,
        }
        yield serialize_record(common_fields | continuation_fields, segment)


def _parse_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield from parse_records(
            paragraph for _, text in rows for paragraph in text.split(BLANK_LINE)
        )


def _parse_integer(text: str | None) -> int | None:
    return (
        int(text)
        if text and _INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_header(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_integer(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "content_type": fields.get("content-type"),
        "declared_digest": fields.get("warc-payload-digest"),
    }


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of the record this segment belongs to, or None if the record is not segmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id", fields.get("warc-record-id"))


def _read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return rows_to_columns(
        _extract_payload_row(
            _parse_header(fields),
            1,
            block,
            None if block is not None else "cut off" if fields else "no record",
        )
        for fields, block in _parse_slices(batches)
        if not _get_segment_origin_id(fields)
    )


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    integer_fields = ("warc-segment-number", "warc-segment-total-length")
    return rows_to_columns(
        (
            origin_id,
            *(_parse_integer(fields.get(name)) for name in integer_fields),
            _parse_header(fields),
            block,
        )
        for fields, block in _parse_slices(batches)
        if (origin_id := _get_segment_origin_id(fields))
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, flagging missing segments and length mismatches in ``fault``."""
    parts = sort_array(
        collect_list(struct("number", "total_length", "block", "header"))
    ).alias("parts")
    records = segments.repartition("origin").distinct().groupBy("origin").agg(parts)
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    declared_length = element_at("parts.total_length", -1)
    is_complete = col("parts.number").eqNullSafe(
        sequence(lit(1).cast("bigint"), size("parts"))
    )
    fault = when(~is_complete | declared_length.isNull(), "segments missing")
    fault = fault.when(length("block") != declared_length, "wrong length")
    return records.withColumn("block", block).select(
        col("parts.header")[0].alias("header"),
        size("parts").alias("segments"),
        "block",
        fault.alias("fault"),
    )


def _extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return rows_to_columns(_extract_payload_row(*row) for row in iter_rows(batches))


def _extract_payload_row(
    header: dict, num_segments: int, block: bytes | None, fault: str | None
) -> tuple:
    """Build a record's output row by extracting the payload from its block and validating it."""
    if fault or header["record_type"] == "revisit":
        return header, num_segments, None, None, fault
    payload = (
        extract_http_payload(block)
        if (header["content_type"] or "").startswith("application/http")
        else block
    )
    if payload is None:
        return header, num_segments, None, None, "broken chunks"
    digest = _compute_digest(payload)
    declared_digest = (header["declared_digest"] or "").upper()
    if re.fullmatch(
        "SHA1:[A-Z2-7]{32}", declared_digest
    ) and not declared_digest.endswith(digest):
        return header, num_segments, None, None, "wrong digest"
    return header, num_segments, payload, digest, None
