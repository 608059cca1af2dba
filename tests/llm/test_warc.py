"""Test WARC round trips and reads of deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from race_lake.llm.warc import read_archives, write_archives
from race_lake.llm.warc_records import compress_record, read_records
from tests.llm.corpus import PAGES_SCHEMA, row_counts, frame, prose

ROWS = [
    (7, "https://a.example/7", "<p>same</p>"),
    (3, "https://a.example/3", "<p>same</p>"),
    (9, "https://a.example/9", "<p>same</p>"),
    (9, "https://a.example/9", "<p>same</p>"),
    (None, "https://a.example/none", "<p>same</p>"),
    (1, None, None),
    (2, "https://a.example/a b\r\nWARC-Type: warcinfo", ""),
    (-4, "https://ü.example/", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "https://a.example/long", prose(5, 500_000)),
    (6, "https://a.example/6", "twice"),
    (6, "https://a.example/6", "twice"),
]


def make_warc_record(block, **headers):
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return gzip.compress(
        f"WARC/1.0\r\nWARC-Type: resource\r\n{header_lines}\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    write_archives(frame(spark, PAGES_SCHEMA, ROWS), output_dir, max_file_bytes=600)
    records = read_archives(spark, output_dir).collect()

    def get_expected_metadata(page_id, html):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    assert Counter(
        (row.page_id, row.payload_bytes, row.payload_digest) for row in records
    ) == Counter(get_expected_metadata(page_id, html) for page_id, _, html in ROWS)
    revisits = [row for row in records if row.record_type == "revisit"]
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert Counter((row.page_id, row.refers_to_page) for row in revisits) == Counter(
        [(7, 3), (9, 3), (9, 3), (None, 3), (2, 1)]
    )
    assert all(row.payload is None for row in revisits)
    assert all(
        responses[row.refers_to_record].page_id == row.refers_to_page
        for row in revisits
    )
    assert {
        (row.page_id, row.url, row.payload.decode()) for row in responses.values()
    } == {
        (page_id, url, html or "")
        for page_id, url, html in ROWS
        if page_id in (3, 1, -4, 5, 6)
    }
    assert [row.url for row in revisits if row.page_id == 2] == [
        "https://a.example/a%20b%0D%0AWARC-Type:%20warcinfo"
    ]
    for archive in tmp_path.glob("archives/*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_skips_revisit_records_for_small_payloads(spark, tmp_path):
    write_archives(
        frame(spark, PAGES_SCHEMA, ROWS),
        str(tmp_path / "archives"),
        min_revisit_bytes=len("<p>same</p>"),
    )
    revisits_df = read_archives(spark, str(tmp_path / "archives")).filter(
        "record_type = 'revisit'"
    )
    assert row_counts(revisits_df, "refers_to_page") == Counter({(3,): 4})


def test_empty_table_writes_no_records(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).isEmpty()


def test_reads_gzip_members_of_any_size_with_correct_offsets():
    blocks = [
        random.Random(size).randbytes(size) for size in (0, 1, 16_300, 16_384, 100_000)
    ] + [bytes(5_000_000), b""]
    members = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:i])) for i in range(len(members))
    ]


# These records are deliberately corrupted.
@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (
            make_warc_record(
                b"abc",
                content_length=3,
                WARC_Block_Digest=f"sha256:{hashlib.sha256(b'abc').hexdigest()}",
            ),
            None,
        ),
        (make_warc_record(b"abc", Content_Length=2), "bad_length"),
        (make_warc_record(b"abc", Content_Length=10**15), "bad_length"),
        (make_warc_record(b"abc"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (
            make_warc_record(b"abc", Content_Length=3, WARC_Block_Digest="sha1:AAAA"),
            "bad_block_digest",
        ),
        (
            make_warc_record(b"abc", Content_Length=3, WARC_Payload_Digest="sha1:AAAA"),
            "bad_payload_digest",
        ),
        (make_warc_record(b"abc", Content_Length=3)[:-8] + bytes(8), "bad_gzip"),
        (b"stray \x1f\x8b\x08\xff bytes", "bad_gzip"),
    ],
    ids=range(9),
)
def test_reports_corruption_without_affecting_adjacent_records(member, problem):
    valid_member = make_warc_record(b"sound", Content_Length=5)
    records = list(
        read_records(
            io.BytesIO(valid_member + member + valid_member + valid_member[:-9])
        )
    )
    assert [record.problem for record in records] == [None, problem, None, "truncated"]


def test_external_archives_need_no_manifest_and_strict_read_fails_on_corruption(
    spark, tmp_path
):
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(
        make_warc_record(b"abc", Content_Length=3) + make_warc_record(b"cut off")[:20]
    )
    (tmp_path / "notes.txt").write_text("no archive")
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    assert row_counts(lenient_df, "payload_bytes", "problem") == Counter(
        [(3, None), (None, "truncated")]
    )
    with pytest.raises(PythonException, match="truncated at byte"):
        read_archives(spark, str(tmp_path)).collect()
