"""Apply vectorised functions to a DataFrame's text in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.llm.arrays import lengths_to_bounds, run_start_mask
from payrisk.sources.files import Folder
from payrisk.sources.scratch import new_scratch_path

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured, and ship this library to the executors.

    The default 64 MB batch is held as several copies outside the executor heap. Shipping is skipped if
    the library was itself submitted as an archive.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _prepared_contexts.add(spark.sparkContext)


def sanitise_utf8(column: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of at most ``chunk_bytes`` of ``text``, not counting each chunk's last row."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = np.flatnonzero(
            run_start_mask(byte_offsets // chunk_bytes)
        ).tolist()
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column mappings it yields to ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must bound the size of every group."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(
            _to_arrow_arrays(func(group), arrow_schema), schema=arrow_schema
        ),
        schema,
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups, as in ``map_groups``."""
    prepare_session(left_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cogroups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogroups.applyInArrow(
        lambda left, right: pa.table(
            _to_arrow_arrays(func(left, right), arrow_schema), schema=arrow_schema
        ),
        schema,
    )


def annotate(
    docs_df: DataFrame,
    annotator: Callable[[pa.Array], Columns],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus the columns that ``annotator`` computes from the text.

    This does not shuffle: every row stays in its partition.
    """
    prepare_session(docs_df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    input_df = (
        docs_df if keep is None else docs_df.select(*dict.fromkeys([*keep, "text"]))
    )
    input_df = input_df.drop(*added_schema.names).withColumn("text", sanitise_utf8())
    passthrough_schema = StructType(
        [field for field in input_df.schema if keep is None or field.name in keep]
    )
    # Python workers cannot receive columns with names such as "a.b", so rename all but the text to their index.
    renamed_df = input_df.toDF(
        *(name if name == "text" else str(i) for i, name in enumerate(input_df.columns))
    )
    passthrough_indices = [
        i for i, name in enumerate(input_df.columns) if name in passthrough_schema.names
    ]

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, chunk_bytes):
            columns = chunk.select(passthrough_indices).columns + _to_arrow_arrays(
                annotator(chunk["text"]), arrow_schema
            )
            yield pa.record_batch(
                columns, names=passthrough_schema.names + added_schema.names
            )

    return renamed_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def _to_arrow_arrays(columns: Columns, arrow_schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(columns[field.name], field.type) for field in arrow_schema]
