"""Estimate task counts from input file sizes."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from payrisk.sources.files import get_total_file_bytes

# Narrow rows expand to roughly 30x their on-disk size during sorting and aggregation.
BYTES_PER_TASK = 8 << 20

_BUCKET_FILE_PATTERN = re.compile(r"_\d{5}\.c\d{3}[^/]*$")


def estimate_num_tasks(*tables: DataFrame) -> int | None:
    """Estimate the task count needed to bound the input size per task, without reading any rows.

    Return None to let Spark decide when the tables are small, not file-based or already bucketed.
    """
    spark = tables[0].sparkSession
    files = [uri for table in tables for uri in table.inputFiles()]
    if all(map(_BUCKET_FILE_PATTERN.search, files)):
        return None
    num_tasks = math.ceil(get_total_file_bytes(spark, files) / BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    # Avoid the default count: Spark skips a shuffle that matches the existing partitioning and may then coalesce it.
    return num_tasks + 1 if num_tasks == shuffle_partitions else num_tasks
