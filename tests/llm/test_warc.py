"""Test WARC write/read round trips and error reporting on deliberately corrupted archives."""

import gzip
from base64 import b32encode
from hashlib import sha1
from random import Random

from aftercast.cli import main
from aftercast.llm.queries import QUERIES
from aftercast.llm.tables import read_text_table
from aftercast.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from aftercast.llm.warc_format import parse_http_payload
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    generate_prose,
    table,
    with_colliding_columns,
    with_edge_case_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def build_expected_records(rows, min_revisit_bytes=0):
    pages = [(page_id, (html or "").encode()) for page_id, html in rows]
    for page_id, payload in pages:
        max_page_id = max(
            (
                other_id
                for other_id, other_payload in pages
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = page_id != max_page_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", max_page_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference, None, payload


def make_warc_record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    record_header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return record_header.encode() + block + b"\r\n\r\n"


def test_parses_chunked_transfer_encoding():
    chunks = b"2;note=1\r\n\r\n\r\nA \r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
    assert parse_http_payload(CHUNKED_RESPONSE_HEADER + chunks) == b"\r\n0123456789"
    assert parse_http_payload(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"
    for malformed_body in (
        b"3\r\nabc\r\n",
        b"4\r\nabc\r\n0\r\n\r\n",
        b"xyz\r\n",
        b"f" * 30 + b"\r\n",
    ):
        assert parse_http_payload(CHUNKED_RESPONSE_HEADER + malformed_body) is None


def test_round_trip_with_segments_across_multiple_files(spark, tmp_path):
    rng = Random(1)
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    texts = [
        generate_prose(rng, 300),
        "日本" * 500,
        fake_warc_header * 20,
        generate_prose(rng, 9000),
        "ab",
        "ab",
        *[generate_prose(rng, 99)] * 40,
    ]
    rows = with_edge_case_rows(texts)
    urls = [None, "", "http://a.test/é x\r\nWARC-Type: revisit", "http://b.test/"]
    pages_df = with_colliding_columns(
        table(
            spark,
            [(page_id, urls[(page_id or 0) % 4], html) for page_id, html in rows],
            PAGES_SCHEMA,
        )
    )
    layout = WarcLayout(
        segment_bytes=101, chunk_bytes=7, records_per_file=50, revisit_bytes=3
    )
    write_warc(pages_df, f"{tmp_path}/out", layout)
    files = list(tmp_path.glob("out/part-*.warc.gz"))
    assert len(files) > 20 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
        "payload",
    ]
    assert_same_rows(
        resolve_revisits(read_warc(spark, f"{tmp_path}/out")).select(columns),
        build_expected_records(rows, 3),
    )


def test_reports_corrupt_records_without_dropping_them(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n0\r\n\r\n"

    def make_segments(record_id, total_length=len(block)):
        continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
        return [
            make_warc_record(
                block[:20], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            make_warc_record(block[20:50], Segment_Number=2, **continuation_headers),
            make_warc_record(
                block[50:],
                Segment_Number=3,
                Segment_Total_Length=total_length,
                **continuation_headers,
            ),
        ]

    records = [
        *make_segments("sound")[::-1],
        make_segments("sound")[1],
        *make_segments("short", total_length=999),
        *make_segments("gap")[::2],
    ]
    records += [
        *make_segments("headless")[1:],
        *make_segments("tailless")[:2],
        make_warc_record(block[:-5], Record_ID="unframed"),
    ]
    records += [
        make_warc_record(block, Record_ID="altered", Payload_Digest="sha1:" + "A" * 32)
    ]
    records += [
        make_warc_record(
            CHUNKED_RESPONSE_HEADER, Type="revisit", Record_ID="orphan", Refers_To="gap"
        )
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + make_warc_record(block, Record_ID="cut")[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert dict(
        collect_sorted_rows(
            resolve_revisits(read_warc(spark, str(tmp_path))), "record_id", "problem"
        )
    ) == {
        **dict.fromkeys(["gap", "headless", "tailless"], "missing_segment"),
        "sound": None,
        "short": "wrong_length",
        "unframed": "bad_framing",
        "altered": "wrong_digest",
        "orphan": "missing_original",
        "cut": "unreadable",
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/out")).collect() == []


def test_cli_writes_archive_and_report_for_sample_data(spark, sample_dir, tmp_path):
    main(
        [
            "warc_round_trip",
            "--data",
            sample_dir,
            "--archive",
            f"{tmp_path}/a",
            "--output",
            f"{tmp_path}/b",
        ],
        QUERIES,
    )
    assert list(tmp_path.glob("a/*.warc.gz"))
    rows = collect_sorted_rows(
        read_text_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/b"),
        [row[:-1] for row in build_expected_records(rows)],
    )
