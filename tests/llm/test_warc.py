"""Tests for writing, normalising and reading WARC archives. All pages and records are synthetic test data."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import PythonException

from payrisk.llm import joins, warc
from payrisk.llm.warc_records import format_record

PAGES = "page_id long, url string, html string"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: folded\r\n  line\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    format_record(
        {"WARC-Type": "resource"},
        b"\r\n\r\nWARC/1.1\r\n\x1f\x8b" + bytes(range(256)) * 9000,
    ),
    format_record(
        {"WARC-Type": "response", "Content-Type": "application/http"},
        b"HTTP/1.1 200 OK\r\n\r\na\r\n\r\nb",
    ),
]


def members(content):
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def make_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def round_trip_pages(pages_df, output_dir, **options):
    archives_df = warc.write_archives(pages_df, output_dir / "whole", **options)
    return warc.read_records(
        warc.normalise_archives(archives_df, output_dir / "normal")
    ).collect()


def test_each_record_is_written_unchanged_as_its_own_gzip_member(spark, tmp_path):
    source = tmp_path / "crawl 1+1.warc.gz"
    source.write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    index_df = warc.normalise_archives(
        make_paths_df(spark, source, source, None), tmp_path / "out"
    )

    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    content = archive.read_bytes()
    assert list(members(content)) == EXTERNAL_RECORDS
    entries = map(
        json.loads,
        archive.with_name(archive.name + warc.INDEX_SUFFIX).read_text().splitlines(),
    )
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == EXTERNAL_RECORDS

    info, response = warc.read_records(
        index_df.filter("record_type != 'resource'")
    ).collect()
    assert (info.fields["x-note"], response.payload) == ("folded line", b"a\r\n\r\nb")


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(EXTERNAL_RECORDS[1])[:-20],
        gzip.compress(EXTERNAL_RECORDS[1][:-20]),
        gzip.compress(b"<html>"),
    ],
    ids=["stream cut short", "record cut short", "no archive"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "broken.gz").write_bytes(content)
    with pytest.raises(PythonException, match="broken.gz is not a whole"):
        warc.normalise_archives(
            make_paths_df(spark, tmp_path / "broken.gz"), tmp_path / "out"
        )
    assert not list((tmp_path / "out").glob("broken*"))


@pytest.mark.parametrize("hot_rows", [2, joins.HOT_ROWS])
def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    large_html = "é\r\n\r\n" * 300_000
    rows = [
        (1, "http://a/ é\r\nX: y", large_html),
        (5, None, large_html),
        (None, "", large_html),
        (2, "b", None),
        (3, "c", ""),
    ]
    rows += [(4, "d", "twice")] * 2
    pages_df = spark.createDataFrame(rows, PAGES).selectExpr(
        "*", "1 AS digest", "2 AS original"
    )
    records = round_trip_pages(pages_df, tmp_path)

    def summarise_record(record):
        fields = record.fields
        return (
            fields.get("x-page-id", ""),
            fields["warc-type"],
            fields.get("x-refers-to-page-id"),
            record.payload,
        )

    assert sorted(map(summarise_record, records)) == [
        ("", "revisit", "5", b""),
        ("1", "revisit", "5", b""),
        ("2", "revisit", "3", b""),
        ("3", "response", None, b""),
        *[("4", "response", None, b"twice")] * 2,
        ("5", "response", None, large_html.encode()),
    ]
    fields_by_page = {
        record.fields.get("x-page-id"): record.fields for record in records
    }
    assert (
        fields_by_page["1"]["warc-refers-to"] == fields_by_page["5"]["warc-record-id"]
    )
    assert fields_by_page["1"]["warc-target-uri"] == "http://a/%20%C3%A9%0D%0AX:%20y"
    digest = base64.b32encode(hashlib.sha1(large_html.encode()).digest()).decode()
    assert fields_by_page["1"]["warc-payload-digest"] == f"sha1:{digest}"
    assert all(
        len(list(members(file.read_bytes()))) == 1
        for file in (tmp_path / "whole").iterdir()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "é"), (2, "b", "é"), (3, "c", "e"), (4, "d", "e")], PAGES
    )
    records = round_trip_pages(pages_df, tmp_path, min_revisit_bytes=2)
    assert [
        record.fields["x-page-id"]
        for record in records
        if record.fields["warc-type"] == "revisit"
    ] == ["1"]
