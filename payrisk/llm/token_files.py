"""Entropy-coded token id files, written in document order and read back in parallel.

An output folder contains ``part-*.rans`` files, whose names sort in document order, and a Parquet table ``index``
with one row per frame. Each frame holds whole documents and can be decoded independently. Layout (little-endian):

- A 16-byte preamble: ``RANS``, then the version, header length and header CRC-32 as 32-bit integers.
- A header of zlib-compressed ``.npy`` arrays: document ids, null flags and lengths, then the frequency
  table, block checksums and checkpoints of ``rans.EncodedSequence``.
- The encoded words of all blocks.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm import rans
from payrisk.llm.arrays import lengths_to_bounds
from payrisk.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    sanitise_utf8,
)
from payrisk.llm.storage import (
    create_file,
    require_empty_folder,
    open_file,
    get_task_file_name,
)
from payrisk.llm.tokens import DocumentEncoder, build_ids_array
from payrisk.operators.ordering import exclusive_prefix_sum
from payrisk.sources.scratch import materialize_as_parquet

_MAGIC, _VERSION = b"RANS", 1
_PREAMBLE = struct.Struct("<4sIII")
_ENCODED_ARRAY_FIELDS = ("symbols", "frequencies", "checksums", "states", "offsets")
_FRAMES_PER_TASK = 4
_FRAME_INDEX_SCHEMA = "file string, offset long, length long, n_docs long, n_tokens long, first_doc_id long"


class _Frame(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = BATCH_BYTES,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    Each frame covers about ``frame_bytes`` of text, which limits task memory. A null or empty text is encoded as
    just ``end_id``. Null document ids sort first, ties are broken by text hash, and duplicate rows are kept.
    Other columns are ignored, and empty input produces an empty index. The index is written last, so its
    presence marks the output as complete.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    # The source partition id lets the range partitioner split even duplicates of a single row.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed = docs.select(F.col("doc_id").cast("long"), sanitise_utf8()).withColumns(
        tiebreakers
    )
    ordered = (
        keyed.repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    write_partition = partial(
        _write_file, folder, DocumentEncoder(spark, tokenizer_path, end_id), frame_bytes
    )
    frames = materialize_as_parquet(
        map_batches(ordered, write_partition, _FRAME_INDEX_SCHEMA)
    )

    # Aggregate first so the single-partition window only processes one row per file.
    totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_starts = totals.select(
        "file",
        exclusive_prefix_sum(F.col("n_tokens"), Window.orderBy("file")).alias("start"),
    )
    local_start = exclusive_prefix_sum(
        F.col("n_tokens"), Window.partitionBy("file").orderBy("offset")
    )
    frames.join(file_starts, "file").withColumn(
        "start", F.col("start") + local_start
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt file raises an error.
    """
    index = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", "length", "start"
    )
    repartitioned = index.repartition(index.count() // _FRAMES_PER_TASK + 1)
    return map_batches(
        repartitioned,
        partial(_read_frames, str(folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_file(
    folder: str, encoder: DocumentEncoder, frame_bytes: int, batches: Batches
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = get_task_file_name(".rans")
    entries = []
    with create_file(f"{folder}/{file_name}") as file:
        for chunk in iter_chunks(chain([first_batch], batches), frame_bytes):
            (ids, bounds), offset = encoder(chunk["text"]), file.tell()
            length = file.write(
                _serialise_frame(_Frame(chunk["doc_id"], np.diff(bounds), ids))
            )
            entries.append(
                (
                    file_name,
                    offset,
                    length,
                    chunk.num_rows,
                    len(ids),
                    chunk["doc_id"][0].as_py(),
                )
            )
    yield dict(
        zip(
            ("file", "offset", "length", "n_docs", "n_tokens", "first_doc_id"),
            zip(*entries),
        )
    )


def _read_frames(folder: str, batches: Batches) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            content = file.read_at(entry["length"], entry["offset"])
        try:
            frame = _deserialise_frame(content)
        except (ValueError, struct.error) as error:
            raise ValueError(
                f"{folder}/{entry['file']} is damaged after byte {entry['offset']}: {error}"
            ) from error
        bounds = lengths_to_bounds(frame.lengths)
        yield {
            "doc_id": frame.doc_ids,
            "start": entry["start"] + bounds[:-1],
            "n_tokens": frame.lengths,
            "ids": build_ids_array(frame.ids, bounds),
        }


def _serialise_frame(frame: _Frame) -> bytes:
    encoded = rans.encode(frame.ids)
    buffer = io.BytesIO()
    doc_metadata = (frame.doc_ids.fill_null(0), frame.doc_ids.is_null(), frame.lengths)
    for values in (
        *doc_metadata,
        *(getattr(encoded, name) for name in _ENCODED_ARRAY_FIELDS),
    ):
        np.save(buffer, values)
    header = zlib.compress(buffer.getvalue(), 1)
    return (
        _PREAMBLE.pack(_MAGIC, _VERSION, len(header), zlib.crc32(header))
        + header
        + encoded.words.tobytes()
    )


def _deserialise_frame(content: bytes) -> _Frame:
    magic, version, header_length, checksum = _PREAMBLE.unpack_from(content)
    header = content[_PREAMBLE.size : _PREAMBLE.size + header_length]
    if (magic, version, checksum) != (_MAGIC, _VERSION, zlib.crc32(header)):
        raise ValueError("the frame's header fails its checksum")
    buffer = io.BytesIO(zlib.decompress(header))
    doc_ids, is_null, lengths = (np.load(buffer) for _ in range(3))
    words = np.frombuffer(content[_PREAMBLE.size + header_length :], "<u4")
    encoded = rans.EncodedSequence(
        int(lengths.sum()),
        words=words,
        **{name: np.load(buffer) for name in _ENCODED_ARRAY_FIELDS},
    )
    return _Frame(pa.array(doc_ids, mask=is_null), lengths, rans.decode(encoded))
