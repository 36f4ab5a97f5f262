"""Spark session setup and execution helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    name: str = "shelfcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session; master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    config = DEFAULT_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_tasks(
    spark: SparkSession, rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return the task count for ``rows`` rows: one per core, subject to per-task row limits."""
    preferred_tasks = min(rows // min_task_rows, spark.sparkContext.defaultParallelism)
    return max(preferred_tasks, math.ceil(rows / max_task_rows), 1)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
