"""Write pages to WARC (web archive) files and read them back as complete records.

A large record is stored as a first segment plus continuation records, which may be in other files.
The reader groups segments by origin id, sorts them by segment number, validates the total length
and then decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import join_skewed
from shelfwise.llm.warc_format import (
    CorruptRecordError,
    Fields,
    encode_chunked,
    format_record,
    format_http_header,
    http_payload,
    join_segments,
    parse_records,
    parse_int64,
)
from shelfwise.llm.workers import map_to_rows, iter_rows, to_utf8_bytes
from shelfwise.sources.files import FileSystem
from shelfwise.sources.scratch import store

SEGMENT_BYTES = 16 << 10
FILE_BYTES = 64 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEAD = format_http_header("text/html; charset=utf-8")
_ESCAPED_IN_URLS = {
    codepoint: f"%{codepoint:02X}" for codepoint in [*range(0x21), 0x7F]
}
# The base-32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "declared_digest string, payload binary, problem string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, number long, total_length long, block binary, "
    "fields array<struct<name: string, value: string>>"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to a new .warc.gz directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is written as
    a response and the rest as revisit records. Blocks larger than ``segment_bytes`` are segmented,
    which keeps each file's total block size within ``file_bytes``. Null html becomes an empty
    payload, the header for a null id or URL is omitted, and whitespace in URLs is percent-encoded.
    Duplicate rows get the same record id. Other columns are ignored.
    """
    records = (
        pages.select(
            F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
        )
        .withColumns({"url": F.make_valid_utf8("url"), "digest": F.sha1("payload")})
        .withColumn(
            "record_id",
            _name_based_uuid(F.to_json(F.struct("page_id", "url", "digest"))),
        )
    )
    original_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    duplicate_digests = store(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.col("original") != F.col("record_id")
    output_records = records.join(duplicate_digests, "digest", "left").select(
        "record_id",
        "page_id",
        "url",
        _hex_to_base32(F.col("digest")),
        F.when(is_revisit, F.col("original")),
        F.when(is_revisit, None).otherwise(F.col("payload")),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_to_rows(
        output_records, partial(_gzip_members, date, segment_bytes), "member binary"
    )
    # Spark's text writer preserves raw bytes, supports any file system and commits each task once.
    writer = members.select(F.col("member").cast("string")).write.option(
        "lineSep", "\0"
    )
    writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
        output_dir
    )
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names(output_dir):
        fs.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files into one row per reassembled record.

    The columns are record_id, record_type, page_id, url, refers_to_record, payload, payload_bytes,
    payload_digest (base32 SHA-1) and problem. Revisit records have no payload. Corrupt data never
    fails the job: the record gets an error code in ``problem``, and a file that cannot be fully
    read adds one row with only that column set. Segments are deduplicated. Each task holds one
    entire file in memory at a time.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("content")
    segments = F.sort_array(
        F.collect_list(F.struct("number", "total_length", "block", "fields"))
    )
    grouped_segments = (
        map_to_rows(files, _parse_segments, _SEGMENT_SCHEMA)
        .distinct()
        .groupBy("origin_id")
        .agg(segments.alias("segments"))
    )
    records = map_to_rows(files, _parse_unsegmented_records, _RECORD_SCHEMA).union(
        map_to_rows(grouped_segments, _reassemble_records, _RECORD_SCHEMA)
    )
    declared_digest = F.upper(
        F.regexp_extract("declared_digest", r"(?i)^sha1:([a-z2-7]{32})$", 1)
    )
    digest_mismatch = (declared_digest != "") & (
        declared_digest != F.col("payload_digest")
    )
    return (
        records.withColumns({"payload_bytes": F.length("payload").cast("long")})
        .withColumn("payload_digest", F.sha1("payload"))
        .withColumn("payload_digest", _hex_to_base32(F.col("payload_digest")))
        .withColumn(
            "problem", F.coalesce("problem", F.when(digest_mismatch, "wrong_digest"))
        )
        .drop("declared_digest")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, whose page id becomes ``refers_to``.

    Drop ``payload`` first if only its size and digest are needed. Records are deduplicated, and a
    revisit without a valid response has ``problem`` set to ``missing_original``.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    records = store(records.distinct())
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.filter(~is_revisit & F.col("problem").isNull())
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", *payload_columns)).alias("original"))
    )
    original = F.col("original")
    joined_df = join_skewed(
        records.filter(is_revisit), responses, "refers_to_record", "left"
    )
    revisits = joined_df.withColumns(
        {
            **{name: original[name] for name in payload_columns},
            "refers_to": original["page_id"],
            "problem": F.coalesce(
                "problem", F.when(original.isNull(), "missing_original")
            ),
        }
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits.drop("original"))


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _name_based_uuid(name: Column) -> Column:
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_members(
    date: str, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes]]:
    for record_id, page_id, url, digest, original_id, payload in iter_rows(batches):
        fields = {
            "WARC-Type": "revisit" if original_id else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url and url.translate(_ESCAPED_IN_URLS),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": original_id,
            "WARC-Profile": original_id and _REVISIT_PROFILE,
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTML_HEAD if original_id else _HTML_HEAD + encode_chunked(payload)
        for record in _split_into_segments(fields, block, segment_bytes):
            yield (_gzip_without_final_zero(record),)


def _split_into_segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def _gzip_without_final_zero(record: bytes) -> bytes:
    """Return a gzip member without its trailing zero byte, which the writer adds as ``lineSep``.

    That byte is the most significant byte of the uncompressed size. It is non-zero for records of
    16 MB or more, so an empty member is appended to provide the trailing zero.
    """
    member = zlib.compress(record, level=1, wbits=31)
    if member[-1]:
        member += zlib.compress(b"", wbits=31)
    return member[:-1]


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the origin id used to group segments, or None if the record is not a segment."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id", fields.get("warc-record-id"))


def _parse_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (archive,) in iter_rows(batches):
        try:
            for fields, block in parse_records(archive):
                if _get_segment_origin_id(fields) is None:
                    yield _decode_record(fields, block)
        except CorruptRecordError as error:
            yield _build_record_row({}, None, str(error))


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (archive,) in iter_rows(batches):
        try:
            for fields, block in parse_records(archive):
                if (origin_id := _get_segment_origin_id(fields)) is not None:
                    number = parse_int64(fields["warc-segment-number"])
                    total_length = parse_int64(fields.get("warc-segment-total-length"))
                    yield origin_id, number, total_length, block, (
                        list(fields.items()) if number == 1 else []
                    )
        except CorruptRecordError:
            # Corrupt files are reported by _parse_unsegmented_records.
            continue


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for origin_id, segments in iter_rows(batches):
        fields = {field["name"]: field["value"] for field in segments[0]["fields"]}
        try:
            block = join_segments(
                [(s["number"], s["total_length"], s["block"]) for s in segments]
            )
        except CorruptRecordError as error:
            yield _build_record_row(
                {**fields, "warc-record-id": origin_id}, None, str(error)
            )
        else:
            yield _decode_record(fields, block)


def _decode_record(fields: dict[str, str], block: bytes) -> tuple:
    if fields.get("warc-type") == "revisit":
        return _build_record_row(fields, None, None)
    if not fields.get("content-type", "").startswith("application/http"):
        return _build_record_row(fields, block, None)
    try:
        return _build_record_row(fields, http_payload(block), None)
    except CorruptRecordError as error:
        return _build_record_row(fields, None, str(error))


def _build_record_row(
    fields: dict[str, str], payload: bytes | None, error_code: str | None
) -> tuple:
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        parse_int64(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        fields.get("warc-payload-digest"),
        payload,
        error_code,
    )
