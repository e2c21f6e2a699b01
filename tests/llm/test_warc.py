"""WARC read and write tests. All pages and URLs are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tillroll.llm.storage import coalesce_ranges
from tillroll.llm.warc import read_warc, write_warc
from tillroll.llm.warc_records import parse_record


def test_index_points_to_spec_compliant_warc_records(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(7, "http://a.example/é\r\nX: y", "é"), (8, None, "é")]
    )
    index_df = write_warc(
        pages_df, str(tmp_path), captured_at=datetime(2024, 4, 1, tzinfo=UTC)
    )
    members = [
        (tmp_path / row.file).read_bytes()[row.offset : row.offset + row.length]
        for row in index_df.orderBy("page_id").collect()
    ]
    response, revisit = (
        gzip.decompress(member).split(b"\r\n\r\n", 1) for member in members
    )
    response_headers, revisit_headers = (
        dict(line.partition(": ")[::2] for line in header_block.decode().split("\r\n"))
        for header_block, _ in (response, revisit)
    )
    assert response[0].startswith(b"WARC/1.1\r\n") and response[1].endswith(
        "é\r\n\r\n".encode()
    )
    assert int(response_headers["Content-Length"]) == len(response[1]) - 4
    assert response_headers["WARC-Target-URI"] == "http://a.example/%C3%A9%0D%0AX:%20y"
    assert response_headers["WARC-Date"] == "2024-04-01T00:00:00Z"
    assert (
        revisit_headers["WARC-Refers-To"]
        == response_headers["WARC-Record-ID"]
        != revisit_headers["WARC-Record-ID"]
    )
    assert (
        revisit_headers["WARC-Payload-Digest"]
        == response_headers["WARC-Payload-Digest"]
    )
    # Corrupt the payload to check that parsing rejects it.
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            gzip.compress(gzip.decompress(members[0]).replace("é".encode(), b"ee"))
        )


def test_payloads_round_trip_with_full_or_filtered_index(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS[1:],
        "WARC/1.1\r\n\r\n",
        *(generate_text(n, 30 * n + 1) for n in range(50)),
    ]
    pages_df = table(
        spark,
        "pages",
        [(n, f"http://a.example/{n}", p) for n, p in enumerate(payloads)],
    )
    archive_dir = str(tmp_path / "an archive é")
    index_df = write_warc(pages_df, archive_dir, file_bytes=8000)
    assert index_df.select("file").distinct().count() > 8
    for step in (1, 7):
        records_df = read_warc(
            index_df.filter(index_df.page_id % step == 0), archive_dir, 600, 3000
        )
        actual = records_df.select(
            "page_id", records_df.payload.cast("string")
        ).collect()
        assert_same_rows(actual, list(enumerate(payloads))[::step])


def test_deduplicates_payloads_of_at_least_min_revisit_bytes(spark, tmp_path):
    rows = [
        (5, "long"),
        (3, "long"),
        (3, "long"),
        (None, "long"),
        (1, "abc"),
        (2, "abc"),
    ]
    pages_df = table(spark, "pages", [(page_id, None, html) for page_id, html in rows])
    index_df = write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert index_df.select("record_id").distinct().count() == len(rows)
    assert_same_rows(
        read_warc(index_df, str(tmp_path))
        .select("page_id", "record_type", "refers_to")
        .collect(),
        [(page_id, "response", None) for page_id in (1, 2, 3)]
        + [(page_id, "revisit", 3) for page_id in (3, 5, None)],
    )


def test_write_raises_on_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_warc(table(spark, "pages", []), str(tmp_path))


def test_coalesces_nearby_ranges_up_to_max_read_size():
    byte_ranges = [(0, 10), (0, 10), (15, 5), (26, 4), (30, 26), (56, 99), (155, 1)]
    entries = [{"offset": offset, "length": length} for offset, length in byte_ranges]
    reads = [
        (a, b, len(group))
        for a, b, group in coalesce_ranges(entries, max_gap=5, max_read=30)
    ]
    assert reads == [(0, 20, 3), (26, 56, 2), (56, 155, 1), (155, 156, 1)]
