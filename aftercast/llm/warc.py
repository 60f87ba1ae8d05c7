"""Write pages to WARC archives and read them back, reassembling segmented records.

All I/O goes through Spark's built-in writer and reader, so any file system available to the session is supported
and output from failed tasks is never visible. The segments of one record may span multiple files.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from aftercast.llm.texts import with_small_arrow_batches, text_chunks, text_or_empty
from aftercast.llm.warc_format import (
    build_gzip_record,
    parse_http_payload,
    build_http_response,
    parse_records,
    payload_digest,
)
from aftercast.operators.joins import skew_safe_join
from aftercast.sources.filesystem import HadoopPath
from aftercast.sources.scratch import materialise

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22

# Maps the reader's output columns to WARC header names. The page id is stored in a custom header.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
}
_SEGMENT_HEADERS = {
    "segment": "warc-segment-number",
    "origin_id": "warc-segment-origin-id",
    "total_length": "warc-segment-total-length",
}


@dataclass(frozen=True)
class WarcLayout:
    """Size settings for WARC output. ``segment_bytes`` and ``records_per_file`` together bound the file size.

    Blocks are split into records of ``segment_bytes``. Payloads of at least ``revisit_bytes`` are deduplicated.
    """

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    records_per_file: int = 2048
    revisit_bytes: int = 0


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_page_records(page: dict, date: str, layout: WarcLayout) -> Iterator[bytes]:
    digest = payload_digest(page["payload"])
    original = page["original"]
    origin_id = _make_record_id(page["page_id"], page["url"], digest)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", punctuation),
    }
    headers = common_headers | {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": origin_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": original and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original
        and _make_record_id(original["page_id"], original["url"], digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = build_http_response(
        None if original else page["payload"], layout.chunk_bytes
    )
    offsets = range(0, len(block), layout.segment_bytes)
    headers["WARC-Segment-Number"] = 1 if len(offsets) > 1 else None
    yield build_gzip_record(headers, block[: layout.segment_bytes])
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = common_headers | {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(origin_id, segment_number),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield build_gzip_record(
            continuation_headers, block[offset : offset + layout.segment_bytes]
        )


def _with_revisit_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and the ``original`` page it duplicates, if any."""
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed_pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    groups = hashed_pages.filter(length("payload") >= revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    ).filter("n > 1")
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    return hashed_pages.join(materialise(duplicates), "content", "left").select(
        *pages.columns, original.alias("original")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads, the largest id is written as the response and the rest as revisits. Null ids
    sort lowest, and rows tied for the largest id are all responses. Null html becomes an empty payload and a null URL
    becomes ``about:blank``. Invalid URL characters are percent-encoded. Empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["payload"]):
                records = (
                    record
                    for page in batch[chunk].to_pylist()
                    for record in _build_page_records(page, date, layout)
                )
                yield pa.record_batch(
                    {"value": pa.array(map(_strip_trailing_zero, records), pa.binary())}
                )

    records = _with_revisit_originals(
        with_small_arrow_batches(pages), layout.revisit_bytes
    ).mapInArrow(serialise, "value binary")
    writer = records.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for path in HadoopPath(pages.sparkSession, f"{output_dir}/part-*.txt").matches():
        HadoopPath(pages.sparkSession, path).change_suffix(".txt", ".warc.gz")


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the zero byte that ends any gzip member under 16 MiB. The text writer's line separator restores it."""
    if member[-1]:
        raise ValueError("a segment and its headers must stay under 16 MiB")
    return member[:-1]


def _batch_records(records: Iterable[tuple[dict, bytes | None]]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for headers, block in records:
        batch.append((headers, block))
        batch_bytes += len(block or b"") + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_physical_records(files: DataFrame, segmented: bool) -> DataFrame:
    """Parse the files and return only segment records if ``segmented``, otherwise only unsegmented records."""
    columns = _HEADERS | _SEGMENT_HEADERS

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (
            record
            for batch in batches
            for file in batch["content"]
            for record in parse_records(file.as_py())
        )
        for records in _batch_records(
            record
            for record in parsed
            if (columns["segment"] in record[0]) == segmented
        ):
            header_arrays = [
                pa.array((headers.get(name) for headers, _ in records), pa.string())
                for name in columns.values()
            ]
            blocks = pa.array((block for _, block in records), pa.binary())
            yield pa.record_batch([*header_arrays, blocks], [*columns, "block"])

    return files.mapInArrow(
        parse, "".join(f"{column} string, " for column in columns) + "block binary"
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, flagging missing segments and total length mismatches."""
    segment_number = col("segment").try_cast("int")
    # collect_set deduplicates repeated segments. Casting to string preserves the raw bytes.
    parts = collect_set(
        struct(
            segment_number.alias("number"), col("block").cast("string").alias("bytes")
        )
    )
    records = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.max(when(segment_number == 1, struct(*list(_HEADERS)[1:]))).alias("headers"),
        greatest(count_if(segment_number == 1), lit(1)).alias("copies"),
        sort_array(parts).alias("parts"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
    )
    is_complete = col("parts.number").eqNullSafe(sequence(lit(1), size("parts")))
    problem = when(~is_complete | col("total_length").isNull(), "missing_segment")
    return (
        records.withColumn("block", concat_ws("", "parts.bytes").cast("binary"))
        .withColumn(
            "problem",
            problem.when(length("block") != col("total_length"), "wrong_length"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("record_id", "headers.*", "block", "problem")
    )


def _extract_payload(record: dict) -> dict:
    if record["problem"] or record["record_type"] == "revisit":
        return {"problem": record["problem"]}
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    payload = parse_http_payload(record["block"]) if is_http else record["block"]
    if payload is None:
        return {"problem": "bad_framing"}
    digest = payload_digest(payload)
    expected_digest = (record["stated_digest"] or "").upper()
    if (
        expected_digest.startswith("SHA1:")
        and len(expected_digest) == len(f"SHA1:{digest}")
        and not expected_digest.endswith(digest)
    ):
        return {"problem": "wrong_digest"}
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _with_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    schema = pa.schema(
        {
            "payload": pa.binary(),
            "payload_bytes": pa.int64(),
            "payload_digest": string_type,
            "problem": string_type,
        }
    )
    for batch in batches:
        inputs = batch.select(
            ["record_type", "content_type", "stated_digest", "block", "problem"]
        )
        for chunk in text_chunks(batch["block"]):
            payloads = pa.RecordBatch.from_pylist(
                list(map(_extract_payload, inputs[chunk].to_pylist())), schema
            )
            headers = batch[chunk].select(list(_HEADERS))
            yield pa.record_batch(
                headers.columns + payloads.columns, [*_HEADERS, *schema.names]
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at ``path`` into one row per logical record, with headers, ``payload``, size and digest.

    No records are dropped. A corrupt record has a null payload and a ``problem``: ``missing_segment``,
    ``wrong_length``, ``bad_framing``, ``wrong_digest``, or ``unreadable`` for the corrupt remainder of a file. Revisits
    also have a null payload. Each task holds one compressed file at a time, and only segments are shuffled.
    """
    files = with_small_arrow_batches(
        spark.read.format("binaryFile").load(path).select("content")
    )
    unsegmented = _read_physical_records(files, segmented=False).select(
        *_HEADERS,
        coalesce("block", lit(b"")).alias("block"),
        when(col("block").isNull(), "unreadable").alias("problem"),
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_read_physical_records(files, segmented=True))
    )
    header_ddl = "".join(f"{column} string, " for column in _HEADERS)
    schema = f"{header_ddl}payload binary, payload_bytes long, payload_digest string, problem string"
    return records.mapInArrow(_with_payloads, schema).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original record, and add the original's page id as ``refers_to``.

    A revisit whose original is missing or unreadable is flagged with the problem ``missing_original``.
    """
    payload_columns = [
        name
        for name in records.columns
        if name in ("payload", "payload_bytes", "payload_digest")
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit & col("problem").isNull()).select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = records.filter(is_revisit).drop(*payload_columns)
    resolved = skew_safe_join(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"], "left"
    )
    problem = coalesce(
        "problem", when(col("payload_digest").isNull(), "missing_original")
    )
    return records.filter(~is_revisit).unionByName(
        resolved.withColumn("problem", problem), allowMissingColumns=True
    )
