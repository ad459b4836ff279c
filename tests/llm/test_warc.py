import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from metamart.llm import queries
from metamart.llm.capture_index import capture_histories, index_archives
from metamart.llm.loser_tree import merge_sorted
from metamart.llm.query_sql import ARCHIVED_RECORDS
from metamart.llm.warc import (
    archive_records,
    read_archives,
    read_manifest,
    write_archives,
)
from metamart.llm.warc_records import pack_record, unpack_records, url_key
from tests.llm.samples import (
    create_dataframe,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages():
    """Return synthetic pages: a third share a URL, a third share a payload, and some contain WARC record syntax."""
    rng = random.Random(0)
    shared_html = random_text(rng, 40)
    urls = [
        f"http://site{n % 7}.example/{n}" if n % 3 else "https://www.hot.example"
        for n in range(300)
    ]
    rows = [
        (n, url, shared_html if n % 3 == 1 else random_text(rng, n))
        for n, url in enumerate(urls)
    ]
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀" * 9
    rows += [
        (300, None, None),
        (301, "", ""),
        (302, "http://a.example/x y\r\nWARC-Type: revisit", warc_like_html),
    ]
    rows += [
        (303, "no url", warc_like_html),
        (303, "no url", warc_like_html),
        (None, "http://a.example/é", shared_html),
    ]
    rows += [
        (304 + n, "http://a.example/edge", "é" * 49 + "x" * (1 + n // 2))
        for n in range(4)
    ]
    return [*rows, (310, "http://a.example/long", random_text(rng, 400_000))]


@pytest.fixture(scope="module")
def manifest(spark, pages, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = with_conflicting_columns(
        create_dataframe(spark, pages, PAGES_SCHEMA)
    ).repartition(2)
    capture_time = timestamp_seconds(1_700_000_000 - col("page_id") % 50)
    write_archives(pages_df, str(output_dir), capture_time, max_archive_bytes=60_000)
    # Simulate the partial file that a task attempt leaves behind when its executor is lost.
    (output_dir / "archives" / "half-written.warc.gz").write_bytes(b"\x1f\x8b")
    return read_manifest(spark, str(output_dir))


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_stable_sort(runs):
    mixed_type_runs = [
        [float(item) if run_index % 2 else item for item in run]
        for run_index, run in enumerate(runs)
    ]
    assert repr(list(merge_sorted(mixed_type_runs))) == repr(
        sorted(item for run in mixed_type_runs for item in run)
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_write_read_round_trip_preserves_pages(manifest, pages):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        refers_to = (
            first_id
            if len(payload) >= 100 and page_id not in (first_id, None)
            else None
        )
        record_fields = (
            ("response", None, payload)
            if refers_to is None
            else ("revisit", refers_to, None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    actual = read_archives(manifest).select(columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in pages
    )


def test_index_is_globally_sorted_with_valid_record_offsets(manifest, pages):
    assert manifest.count() > 2
    index_df = index_archives(manifest, run_captures=25, range_captures=30)
    rows = index_df.collect()
    assert rows == sorted(rows, key=lambda row: (row.key_range, row.position))
    keys = [(row.url_key, row.timestamp) for row in rows]
    assert len(rows) == len(pages) and keys == sorted(keys)
    assert max(Counter(row.key_range for row in rows).values()) <= 60
    for row in rows[::20]:
        gzip_member = Path(unquote(urlparse(row.archive).path)).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert (
            f"WARC-Payload-Digest: sha256:{row.payload_digest}\r\n".encode()
            in gzip.decompress(gzip_member)
        )
    history = capture_histories(index_df).filter("url_key = 'example,hot)/'").first()
    assert (history.n_captures, history.first_capture, history.last_capture) == (
        100,
        "20231114221231",
        "20231114221320",
    )


def test_rejects_corrupt_archives(tmp_path):
    # The corruption is synthetic.
    record = pack_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha256:00"},
        b"HTTP/1.1 200 OK\r\n\r\nbody",
    )
    for corrupt_bytes in (record[:-5], record + b"junk"):
        with pytest.raises(ValueError, match="at byte"):
            list(unpack_records(io.BytesIO(corrupt_bytes)))
    (tmp_path / "a.warc.gz").write_bytes(record)
    with pytest.raises(ValueError, match="a.warc.gz.*digest"):
        list(archive_records((tmp_path / "a.warc.gz").as_uri()))


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    manifest_df = write_archives(
        create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl")
    )
    assert (
        manifest_df.collect()
        == read_archives(manifest_df).collect()
        == index_archives(manifest_df).collect()
        == []
    )


def test_archived_pages_matches_reference_sql(spark, sample_tables):
    actual = queries.archived_pages(spark, sample_tables).collect()
    assert sorted(row[:5] for row in actual) == run_reference_sql(
        ARCHIVED_RECORDS, sample_tables, "pages"
    )
