"""Test WARC round trips and check the capture index against a Python sort. Pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from chartlake.llm import queries, warc
from chartlake.llm.capture_index import loser_tree_merge, merge_runs
from chartlake.llm.tables import PAGES_SCHEMA
from chartlake.llm.warc_records import format_record, parse_records, target_uri, url_key
from chartlake.schemas import TIMESTAMP, record
from tests.llm.corpora import (
    sort_rows,
    add_conflicting_columns,
    read_input_columns,
    generate_text,
    table,
)
from tests.rows import at


def build_expected_records(pages: list[tuple]) -> list[tuple]:
    expected, response_digests = [], set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        duplicate_ids = [
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        ]
        response_page_id = max(
            duplicate_ids, key=lambda other_id: (other_id is not None, other_id)
        )
        type_and_ref = ("revisit", response_page_id)
        if page_id == response_page_id and digest not in response_digests:
            type_and_ref = ("response", None)
            response_digests.add(digest)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    return expected


@settings(max_examples=300, deadline=None, database=None)
@for_all(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=11))
def test_loser_tree_merge_is_stable(runs):
    # Alternate int and float runs so that the order of equal values can be checked.
    runs = [sorted(map([int, float][i % 2], run)) for i, run in enumerate(runs)]
    expected = sorted(item for run in runs for item in run)
    assert list(map(repr, loser_tree_merge(runs))) == list(map(repr, expected))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://me@blog.example.org.:8080", "org,example,blog:8080)/"),
        ("http://a.test/é x\r\nWARC-Type: x", "test,a)/%c3%a9%20x%0d%0awarc-type:%20x"),
        (None, "about:blank"),
    ],
)
def test_url_key_uses_surt_format(url, key):
    assert url_key(target_uri(url)) == key


def test_rejects_malformed_records():
    valid_record = format_record({"WARC-Type": "resource"}, b"block")
    assert [
        record.payload for record in parse_records(io.BytesIO(valid_record * 2))
    ] == [b"block"] * 2
    for malformed in (valid_record[:-6], valid_record[:30], valid_record + b"junk"):
        with pytest.raises(ValueError, match="cut off|cannot start"):
            list(parse_records(io.BytesIO(malformed)))


def test_merges_runs_from_multiple_crawls_into_sorted_capture_index(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "web archive"
    sites = ["hot"] * 6 + list("abcdefghijkl")
    pages = [
        (i, f"http://{rng.choice(sites)}.test/", generate_text(i % 70), at(i % 7))
        for i in range(240)
    ]
    schema = record(PAGES_SCHEMA, captured_at=TIMESTAMP)
    first_df, second_df = (
        warc.write_archives(
            table(spark, schema, crawl), str(archive_dir), file_bytes=8000
        )
        for crawl in (pages[:140], pages[140:])
    )
    index_df = merge_runs(first_df.union(second_df), range_captures=20)
    entries = index_df.orderBy("sequence").collect()
    capture_counts = Counter()
    expected = []
    for page_id, url, _, captured_at in sorted(
        pages, key=lambda page: (page[1], page[3], page[0])
    ):
        capture_counts[url] += 1
        expected.append(
            (len(expected) + 1, page_id, capture_counts[url], captured_at.timestamp())
        )
    actual = [
        (e.sequence, e.page_id, e.capture_no, e.captured_at.timestamp())
        for e in entries
    ]
    assert actual == expected

    files = {file.name: file.read_bytes() for file in archive_dir.iterdir()}
    assert len(files) == len({entry.file for entry in entries}) > 10
    for entry in entries:
        gzip_member = files[entry.file.rpartition("/")[2]][entry.offset :][
            : entry.length
        ]
        header = f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\nWARC-Record-ID: {entry.record_id}"
        assert gzip.decompress(gzip_member).startswith(header.encode())
    responses_df = index_df.filter(
        "url_key = 'test,hot)/' AND record_type = 'response'"
    )
    fetched = sort_rows(
        warc.fetch_captures(responses_df).selectExpr("page_id", "string(payload)")
    )
    assert fetched == sort_rows(
        (key, pages[key][2]) for (key,) in responses_df.select("page_id").collect()
    )


def test_duplicate_rows_get_unique_records_within_file_record_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_FILE_RECORDS", 40)
    pages_df = table(
        spark, PAGES_SCHEMA, [(1, "http://a.test/", "same")] * 1000
    ).coalesce(2)
    entries = warc.write_archives(pages_df, str(tmp_path)).collect()
    assert max(Counter(entry.file for entry in entries).values()) == 40
    (response_id,) = [
        entry.record_id for entry in entries if entry.record_type == "response"
    ]
    refers_to_by_id = dict(
        warc.read_archives(spark, str(tmp_path))
        .select("record_id", "refers_to")
        .collect()
    )
    assert Counter(refers_to_by_id.values()) == {None: 1, response_id: 999}
    assert set(refers_to_by_id) == {entry.record_id for entry in entries}


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\nhello"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    )
    request = format_record({"WARC-Type": "request"}, b"GET /")
    (tmp_path / "old.warc").write_bytes(
        request + header + b"Content-Length: 24\r\n\r\n" + block
    )
    assert sort_rows(warc.read_archives(spark, str(tmp_path)).select("payload")) == [
        (b"hello",)
    ]


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, folders, tmp_path):
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (-1, None, None),
        (-2, "", ""),
        (-3, "http://a.test/\r\nPage-ID: 7", fake_warc_header),
    ]
    pages += [(-4, "no scheme", "é😀" * 400_000), (None, "http://a.test/", "hot")]
    pages += [(-100 - i, "http://a.test/", "hot") for i in range(30)]
    pages += pages[:7] + read_input_columns(
        folders["sf0.01"], "pages", *PAGES_SCHEMA.names
    )
    add_conflicting_columns(table(spark, PAGES_SCHEMA, pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        build_expected_records(pages)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert sort_rows(queries.archived_pages(spark, str(tmp_path))) == []
