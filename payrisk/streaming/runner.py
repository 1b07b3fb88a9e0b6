"""Streaming file sources and a runner that merges each micro-batch into a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payrisk.operators.joins import union_by_name
from payrisk.settings import SourceNames
from payrisk.sources import sheets
from payrisk.sources.files import Folder
from payrisk.sources.schemas import SCHEMAS
from payrisk.sources.scratch import resolve_output_dir
from payrisk.sources.store import Draft, TableStore, Version
from payrisk.sources.tables import Tables, is_csv_only_sheet, table_path

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
_PROGRESS = "_progress"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    Without ``interval``, the query stops after processing the available files. With an interval such as
    ``"1 minute"``, it keeps polling for new files.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and the transform applied to each micro-batch before it is merged."""

    stream: DataFrame
    rows: Callable[[DataFrame], DataFrame] = _identity


@dataclass(frozen=True)
class ExportFolder:
    """A landing directory that receives new export files over time."""

    spark: SparkSession
    data_dir: str
    names: SourceNames
    pace: TriggerConfig

    def of(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamSource:
        """Return a streaming source for ``table`` with a row-wise ``transform`` applied.

        Reads the same input as a batch job, which must exist and match its schema. Parquet is streamed
        with the declared schema. For CSV only the file paths are streamed, as each file has its own header.
        """
        if isinstance(self.data_dir, Tables):
            raise TypeError("only a folder of exports can be streamed")
        try:
            Tables.of(self.spark, self.data_dir, self.names).open(table)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # Use a glob pattern so the path can be either a single file or a directory.
        table_glob = f"{{{self.names.table(table)}}}"
        if is_csv_only_sheet(self.spark, self.data_dir, table, self.names):
            paths_df = stream_file_paths(
                self.spark, table_path(self.data_dir, table_glob, "csv"), self.pace
            )
            return StreamSource(
                paths_df, lambda batch: transform(self._sheet_rows(batch, table))
            )
        fields = [
            StructField(self.names.column(table, field.name), field.dataType)
            for field in SCHEMAS[table]
        ]
        reader = self.spark.readStream.schema(StructType(fields))
        stream_df = reader.option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        ).parquet(table_path(self.data_dir, table_glob))
        return StreamSource(transform(stream_df.toDF(*SCHEMAS[table].names)))

    def _sheet_rows(self, paths_df: DataFrame, sheet: str) -> DataFrame:
        raw_df = sheets.read_cells(
            paths_df.sparkSession,
            read_csv_headers(paths_df),
            sheet,
            self.names.columns.get(sheet, {}),
        )
        return sheets.cast_cells(raw_df, sheet)


def stream_file_paths(spark: SparkSession, path: str, pace: TriggerConfig) -> DataFrame:
    """Stream the ``path`` of each new file without opening it."""
    return spark.readStream.load(
        path, "binaryFile", _FILE_COLUMNS, maxFilesPerTrigger=pace.files_per_batch
    )[["path"]]


def read_csv_headers(paths_df: DataFrame) -> dict[str, sheets.CsvHeader]:
    """Read the CSV headers for a micro-batch of file paths. Collects at most ``files_per_batch`` paths."""
    return sheets.read_headers(
        paths_df.sparkSession, (path for (path,) in paths_df.collect())
    )


def union_sources(*sources: StreamSource) -> StreamSource:
    """Union streaming sources by column name, filling missing columns with null."""

    def transform_batch(batch: DataFrame) -> DataFrame:
        source_dfs = (
            batch.filter(F.col("_feed") == index) for index in range(len(sources))
        )
        return union_by_name(
            source.rows(df.select(*source.stream.columns))
            for source, df in zip(sources, source_dfs)
        )

    return StreamSource(
        union_by_name(
            source.stream.withColumn("_feed", F.lit(index))
            for index, source in enumerate(sources)
        ),
        transform_batch,
    )


def stream_store(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> TableStore:
    """Return the table store for a streaming job."""
    return TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/{job_name}")


def run_stream(
    store: TableStore,
    source: StreamSource,
    merge_batch: Callable[[Draft, DataFrame], object],
    pace: TriggerConfig,
) -> Version:
    """Run the stream, applying ``merge_batch`` to each micro-batch in a single store transaction.

    The batch ID is committed with the writes, so a batch that Spark replays after a restart is skipped.
    The checkpoint is kept inside the store because neither is valid without the other.
    """
    if store.current().position is not None and not Folder(
        store.spark, store.path
    ).holds(_PROGRESS):
        raise RuntimeError(
            f"{store.path} has lost its {_PROGRESS} folder; start again in a new output folder"
        )

    def merge_once(batch: DataFrame, batch_id: int) -> None:
        if not store.current().has_reached(batch_id):
            with store.change(position=batch_id) as draft:
                merge_batch(draft, source.rows(batch))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = source.stream.writeStream.foreachBatch(merge_once).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{store.path}/{_PROGRESS}")
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not store.current().tables:
        with store.change() as draft:
            merge_batch(
                draft,
                source.rows(store.spark.createDataFrame([], source.stream.schema)),
            )
    return store.current()
