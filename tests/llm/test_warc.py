"""Test WARC round trips and parsing of hand-built archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import zlib

from tallyhouse.llm import queries, warc
from tests.llm.corpora import EDGE_CASE_TEXTS, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_index(
    pages: list[tuple[int, str | None]], revisit_from: int = 0
) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    rows = []
    for page_id, payload in payloads.items():
        is_response = (
            max_id_by_payload[payload] == page_id or len(payload) < revisit_from
        )
        type_and_ref = (
            ("response", None)
            if is_response
            else ("revisit", max_id_by_payload[payload])
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


def make_warc_record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"warc-{name.replace('_', '-')}:  {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}content-type: application/http\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_matches_reference_on_sample(spark, sample_store):
    expected = reference_index(
        [
            (row["page_id"], row["html"])
            for row in read_table_rows(sample_store, "pages")
        ]
    )
    assert_same_rows(
        queries.archived_pages(spark, sample_store).toArrow().select(range(5)), expected
    )


def test_edge_case_pages_round_trip_with_small_segments(large_cluster, tmp_path):
    framing_like_texts = ["\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n"]
    framing_like_texts += ["\r\n" * 301, "\r\r\n\r\r\n\r\n\r" * 50]
    pages = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *framing_like_texts, *["shared " * 99] * 30, "one"]
        )
    )
    rows = [
        (
            page_id,
            None if page_id % 2 else f"http://a.example/{page_id} x\r\nA: b",
            html,
        )
        for page_id, html in pages
    ]
    folder = str(tmp_path / "archives")
    layout = warc.ArchiveLayout(revisit_from_bytes=4, segment_bytes=101, chunk_bytes=37)
    warc.write_archives(
        add_conflicting_columns(make_df(large_cluster, PAGES_SCHEMA, rows * 2)),
        folder,
        layout,
    )

    records_df = warc.read_archives(large_cluster, folder)
    index = warc.index_pages(records_df).toArrow()
    assert_same_rows(index.select(range(5)), reference_index(pages, revisit_from=4))
    assert "http://a.example/0%20x%0D%0AA:%20b" in index["url"].to_pylist()
    for row in records_df.filter("record_type = 'response'").collect():
        assert row.payload == (pages[row.page_id][1] or "").encode()


def test_every_record_is_a_gzip_member_and_null_id_sorts_first(spark, tmp_path):
    folder = tmp_path / "archives"
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, [(None, "u", "same"), (-5, "v", "same")]).coalesce(
            1
        ),
        str(folder),
    )
    members = []
    for file in folder.glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 2
    index_df = warc.index_pages(warc.read_archives(spark, str(folder)))
    assert_same_rows(index_df.select("page_id", "refers_to"), [(None, -5), (-5, None)])


def test_reassembles_segments_across_files_and_reports_every_fault_type(
    spark, tmp_path
):
    body = b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: v\r\n\r\n"
    message = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body

    def make_segments(record_id: str, total_length: int = len(message)) -> list[bytes]:
        continuation_fields = {"type": "continuation", "segment_origin_id": record_id}
        return [
            make_warc_record(
                message[:20], type="response", record_id=record_id, segment_number=1
            ),
            make_warc_record(message[20:55], **continuation_fields, segment_number=2),
            make_warc_record(
                message[55:],
                **continuation_fields,
                segment_number=3,
                segment_total_length=total_length,
            ),
        ]

    valid_segments = make_segments("sound")
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            b"".join([valid_segments[2], *make_segments("gap")[::2], valid_segments[1]])
        )
    )
    remaining_records = [
        *valid_segments[:2],
        *make_segments("endless")[:2],
        *make_segments("short", total_length=5),
        b"noise\r\n\r\nmore noise\r\n\r\n",
        make_warc_record(message[:-18], type="response", record_id="torn"),
        make_warc_record(
            message,
            type="response",
            record_id="forged",
            payload_digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain", type="response", record_id="plain"
        ),
        make_warc_record(message, type="response", record_id="last")[:-30],
    ]
    (tmp_path / "b.warc").write_bytes(b"".join(remaining_records))
    expected = [
        ("sound", b"abc0123456789", None),
        ("plain", b"plain", None),
        ("gap", None, "segments missing"),
        ("endless", None, "segments missing"),
        ("short", None, "wrong length"),
        (None, None, "no record"),
        ("torn", None, "broken chunks"),
        ("forged", None, "wrong digest"),
        ("last", None, "cut off"),
    ]
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "payload", "fault"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert (
        warc.index_pages(
            warc.read_archives(spark, str(tmp_path / "archives"))
        ).collect()
        == []
    )
