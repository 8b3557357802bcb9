"""WARC read and write tests. All pages are synthetic; some archives are deliberately corrupt."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest

from starmart.llm.warc.archives import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starmart.llm.warc.records import read_records, encode_record
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound", 6)


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def read_statuses(archive):
    return [record.status for record in read_records(io.BytesIO(archive))]


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (mutate_record(b"sound", b"bound"), "bad_block_digest"),
        (mutate_record(b"sha1:", b"crc9:"), "unknown_digest"),
        (mutate_record(b"Length: 5", b"Length: 4"), "bad_framing"),
        (mutate_record(b"Length: 5", b"Length: 6"), "bad_framing"),
        (mutate_record(b"WARC/1.1", b"junk"), "bad_framing"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x", 6),
            "bad_payload_digest",
        ),
        (b"no gzip at all", "bad_gzip"),
        (VALID_RECORD[:-6] + b"\0" * 6, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(member, status):
    assert read_statuses(VALID_RECORD + member + VALID_RECORD) == ["ok", status, "ok"]


def test_reads_truncated_files_and_multi_record_gzip_members():
    assert read_statuses(VALID_RECORD + VALID_RECORD[:30]) == ["ok", "truncated"]
    assert read_statuses(gzip.compress(gzip.decompress(VALID_RECORD) * 3)) == ["ok"] * 3
    assert read_statuses(b"") == []


def test_reads_large_records_with_hex_digests_at_correct_offsets():
    blocks = [random.Random(0).randbytes(200_000), b"\0" * 5_000_000, b"", b"last"]
    members = [
        encode_record(
            {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(b).hexdigest()}"}, b, 1
        )
        for b in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", b) for b in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER]
    rows = [
        (page_id, f"http://a.example/{page_id}\r\nPage-ID: 99", html)
        for page_id, html in enumerate(texts)
    ]
    archive_dir = str(tmp_path / "an archive")
    pages_df = make_pages_df(spark, [*rows, (None, None, "nameless")])
    files = write_archives(
        pages_df, archive_dir, min_revisit_bytes=1, file_bytes=400
    ).collect()

    assert sum(row.records for row in files) == len(rows) + 1 and len(files) > 3
    assert all(
        gzip.decompress(Path(row.path).read_bytes())[:8] == b"WARC/1.1" for row in files
    )
    records_df = read_archives(list_archives(spark, archive_dir))
    assert collect_sorted(records_df, "page_id", "url", "payload", "status") == [
        (None, None, b"nameless", "ok"),
        *[
            (page_id, url.replace("\r\n", "%0D%0A"), (html or "").encode(), "ok")
            for page_id, url, html in rows
        ],
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_duplicate_payloads_become_revisits_of_max_page_id(unbroadcast, tmp_path):
    rows = [(page_id, "u", "same") for page_id in [None, *range(300), 299]]
    rows += [(400, "", None), (401, "", "")]
    files_df = write_archives(make_pages_df(unbroadcast, rows), str(tmp_path))
    index_df = resolve_revisits(read_archives(files_df))
    assert collect_sorted(
        index_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        *[(page_id, "revisit", 299, 4) for page_id in [None, *range(299)]],
        *[(299, "response", None, 4)] * 2,
        *[(400, "revisit", 401, 0), (401, "response", None, 0)],
    ]


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    files_df = write_archives(make_pages_df(spark, []), str(tmp_path))
    assert files_df.count() == resolve_revisits(read_archives(files_df)).count() == 0
