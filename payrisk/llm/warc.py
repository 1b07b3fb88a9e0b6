"""WARC archive I/O: write pages, normalise whole-file gzip streams, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
Normalisation pays that cost once: it recompresses each record as a separate gzip member and writes a
sidecar index, giving any task random access to any record.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    sanitise_utf8,
)
from payrisk.llm.joins import split_by_bloom_filter, salted_left_join
from payrisk.llm.storage import (
    create_file,
    require_empty_folder,
    open_file,
    get_task_file_name,
)
from payrisk.llm.warc_records import (
    format_record,
    parse_fields,
    parse_record,
    read_header,
    iter_record_body,
)
from payrisk.sources.scratch import materialize_as_parquet

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx.jsonl"
# Custom header fields, which the WARC format allows alongside the standard ones.
PAGE_ID = "X-Page-Id"
PAYLOAD_LENGTH = "X-Payload-Length"
REFERS_TO_PAGE = "X-Refers-To-Page-Id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps the index columns that follow offset and length to their source header fields.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, following the WARC convention."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Every 10 hex digits encode to 8 base32 digits.
        parts = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return F.translate(
            F.concat(*parts),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder and return each archive's ``path``.

    Each archive is a single gzip stream. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id becomes a response record and the rest become revisit records that refer to it.
    Rows tied for the largest id are all responses, and null ids sort lowest. Null html becomes an empty payload
    and a null URL becomes ``about:blank``. Payloads are never truncated, other columns are ignored, and empty
    input produces no archives.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long"), sanitise_utf8("url"), payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", payload_digest(F.col("payload")))
    duplicates = materialize_as_parquet(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    candidates, unique = split_by_bloom_filter(payloads, duplicates, "digest")
    records = (
        salted_left_join(candidates, duplicates, "digest")
        .unionByName(unique, allowMissingColumns=True)
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return materialize_as_parquet(
        map_batches(records, partial(_write_archive, folder, date), "path string")
    )


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Recompress the archive at each ``path`` into a new folder, one gzip member per record, and return the index.

    Each archive is decompressed in one streaming pass, so memory use stays low regardless of record size.
    Headers and blocks are preserved byte for byte. Null and duplicate paths are ignored. A truncated or
    malformed archive raises an error that includes its path, and leaves no partial output file.
    """
    folder = require_empty_folder(archives.sparkSession, folder)
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    manifest = map_batches(
        partitioned_paths,
        partial(_normalise_batches, folder, level),
        "source string, file string, n_records long",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_index(archives.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each member's ``path``, ``offset``, ``length`` and key fields."""
    schema = ", ".join(
        [
            "offset long",
            "length long",
            *(f"{column} string" for column in _INDEXED_FIELDS),
        ]
    )
    sidecars = spark.read.schema(schema).json(
        str(folder), mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive_name = F.replace(F.url_decode("_metadata.file_name"), F.lit(INDEX_SUFFIX))
    return sidecars.select(
        F.concat(F.lit(f"{folder}/"), archive_name).alias("path"), "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each index row, returning its ``fields`` (keyed by lower-case name) and ``payload``."""
    members = index.select("path", "offset", "length")
    return map_batches(
        members, _read_members, "fields map<string, string>, payload binary"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_archive(folder: str, date: str, batches: Batches) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/{get_task_file_name(ARCHIVE_SUFFIX)}"
    with create_file(path) as file:
        _write_member(
            file,
            (
                _format_page_record(date, **page)
                for page in _rows(chain([first_batch], batches))
            ),
            level=1,
        )
    yield {"path": [path]}


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{digest}/{target_page_id}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original in (None, page_id):
        return format_record(fields, http_header.encode() + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Truncated": "length",
        REFERS_TO_PAGE: original,
        PAYLOAD_LENGTH: len(payload),
    }
    return format_record(fields, http_header.encode())


def _normalise_batches(folder: str, level: int, batches: Batches) -> Iterator[Columns]:
    for source_path in (row["path"] for row in _rows(batches)):
        # Hash the full path, since archives in different folders may share a file name.
        stem = quote(posixpath.basename(source_path).partition(".")[0]).lstrip("_")
        file_name = (
            f"{stem}-{xxhash.xxh3_64_hexdigest(source_path.encode())}{ARCHIVE_SUFFIX}"
        )
        try:
            n_records = _recompress_archive(source_path, f"{folder}/{file_name}", level)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{source_path} is not a whole gzip WARC archive: {error}"
            ) from error
        yield {"source": [source_path], "file": [file_name], "n_records": [n_records]}


def _recompress_archive(source_path: str, target_path: str, level: int) -> int:
    n_records = 0
    # Open the sidecar first so it is committed last, once the archive is in place.
    with (
        create_file(target_path + INDEX_SUFFIX) as sidecar,
        create_file(target_path) as archive,
        open_file(source_path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        while header := read_header(stream):
            fields, offset = parse_fields(header), archive.tell()
            _write_member(
                archive, chain([header], iter_record_body(stream, fields)), level
            )
            entry = {"offset": offset, "length": archive.tell() - offset}
            entry |= {
                column: fields.get(field) for column, field in _INDEXED_FIELDS.items()
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
    return n_records


def _write_member(file: pa.NativeFile, chunks: Iterator[bytes], level: int) -> None:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    for chunk in chunks:
        file.write(compressor.compress(chunk))
    file.write(compressor.flush())


def _read_members(batches: Batches) -> Iterator[Columns]:
    fields, payloads, buffered_bytes = [], [], 0
    for path, members in groupby(_rows(batches), lambda member: member["path"]):
        with open_file(path) as file:
            for member in members:
                record = gzip.decompress(
                    file.read_at(member["length"], member["offset"])
                )
                header, payload = parse_record(record)
                fields.append(header)
                payloads.append(payload)
                if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
                    yield {"fields": fields, "payload": payloads}
                    fields, payloads, buffered_bytes = [], [], 0
    if fields:
        yield {"fields": fields, "payload": payloads}
