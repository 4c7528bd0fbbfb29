import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.warc import read_archives, resolve_revisits, write_archives
from shelfwise.llm.warc_format import (
    CorruptRecordError,
    decode_chunked,
    encode_chunked,
    format_record,
    format_http_header,
    parse_records,
)
from tests.llm.corpus import collect_by_id, prose, add_dummy_columns

CAPTURED_AT = datetime(2026, 1, 2, tzinfo=UTC)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, output_dir, rows, **options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(
        add_dummy_columns(pages_df, ["digest", "payload"]),
        str(output_dir),
        CAPTURED_AT,
        **options,
    )
    return resolve_revisits(read_archives(spark, str(output_dir)))


def make_segment_record(origin_id, segment_number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


def test_decode_chunked_ignores_extensions_and_trailers_and_rejects_corrupt_input():
    assert (
        decode_chunked(b"A;x=1\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n")
        == b"0123456789"
    )
    for corrupt_body in (
        b"5\r\nabc\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"zz\r\n",
        b"-4\r\n\r\n",
        b"",
    ):
        with pytest.raises(CorruptRecordError):
            decode_chunked(corrupt_body)


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    long_html = prose(8000, 1) + "é"
    html_with_delimiters = "a\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0"
    rows = [
        (9, "u9", long_html),
        (2, "u2", long_html),
        (3, None, None),
        (4, "a b\r\nX: y", ""),
        (5, "u", html_with_delimiters),
    ]
    rows += [
        (None, "u0", long_html),
        (5, "u", html_with_delimiters),
        (2, "u2", long_html),
    ]
    result_df = round_trip(
        spark, tmp_path / "out", rows, segment_bytes=999, file_bytes=7000
    )
    pages_by_id = collect_by_id(result_df, "page_id")
    assert result_df.count() == 6
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = pages_by_id[page_id]
        assert (row.payload, row.payload_bytes, row.problem) == (
            payload,
            len(payload),
            None,
        )
        assert row.payload_digest == digest(payload)
        assert row.refers_to == {9: 2, None: 2, 4: 3}.get(page_id)
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert (pages_by_id[3].url, pages_by_id[4].url) == (None, "a%20b%0D%0AX:%20y")

    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    records_per_archive = [list(parse_records(content)) for content in archives]
    assert sum(b"WARC-Type: continuation" in content for content in archives) > 5
    assert (
        max(sum(len(block) for _, block in records) for records in records_per_archive)
        <= 7000
    )


def test_small_payloads_are_not_deduplicated_and_empty_input_yields_no_records(
    spark, tmp_path
):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    pages_by_id = collect_by_id(
        round_trip(spark, tmp_path / "some", rows, min_revisit_bytes=5), "page_id"
    )
    assert [pages_by_id[page_id].refers_to for page_id in (1, 2, 3, 4)] == [
        None,
        None,
        None,
        3,
    ]
    assert round_trip(spark, tmp_path / "none", []).count() == 0


def test_corruption_is_reported_per_record(spark, tmp_path):
    # These archives are synthetic and intentionally corrupt.
    block = format_http_header("text/plain") + encode_chunked(b"x" * 50, 7)
    parts = [block[start : start + 12] for start in range(0, len(block), 12)]
    valid_segments = [
        make_segment_record("whole", n, part, len(block) if n == len(parts) else None)
        for n, part in enumerate(parts, start=1)
    ]
    bad_digest_headers = {
        "WARC-Record-ID": "altered",
        "WARC-Payload-Digest": f"sha1:{digest(b'a')}",
    }
    orphan_headers = {
        "WARC-Record-ID": "orphan",
        "WARC-Type": "revisit",
        "WARC-Refers-To": "gap",
    }
    corrupt_records = [
        *(make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 2)),
        *(
            make_segment_record("endless", 1, b"a"),
            make_segment_record("headless", 2, b"b", 1),
        ),
        *(
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 5),
        ),
        *(
            make_segment_record("twice", 1, b"a"),
            make_segment_record("twice", 2, b"b", 2),
            make_segment_record("twice", 2, b"c", 2),
        ),
        *(format_record(bad_digest_headers, b"b"), format_record(orphan_headers, b"")),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(valid_segments[::-2] + corrupt_records) + valid_segments[0][:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(valid_segments[-2::-2] + valid_segments[:3]))
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(valid_segments[0])[:20])
    rows = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert {(row.record_id, row.problem) for row in rows} == {
        ("whole", None),
        ("gap", "missing_segment"),
        ("endless", "missing_segment"),
        ("headless", "missing_segment"),
        ("short", "wrong_total_length"),
        ("twice", "conflicting_segments"),
        ("altered", "wrong_digest"),
        ("orphan", "missing_original"),
        (None, "cut_off"),
        (None, "bad_compression"),
    }
    assert [row.payload for row in rows if row.record_id == "whole"] == [b"x" * 50]


def test_sample_pages_round_trip(spark, corpus_dir, sample_table):
    pages_by_id = collect_by_id(queries.archived_pages(spark, corpus_dir), "page_id")
    payloads = {
        page["page_id"]: page["html"].encode() for page in sample_table("pages")
    }
    assert {page_id: row[1:3] for page_id, row in pages_by_id.items()} == {
        page_id: (len(payload), digest(payload))
        for page_id, payload in payloads.items()
    }
