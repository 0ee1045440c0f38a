"""Shared scratch storage and helpers for running Spark jobs."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.filesystem import TemporaryFolder

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session uses its temporary folder. A cluster has to name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are kept until the application exits."""
    shared_dir = get_shared_dir(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            root = f"{shared_dir}/holdfast-{uuid.uuid4().hex}"
            TemporaryFolder(spark, root)
            _scratch_roots[shared_dir] = root
    return f"{_scratch_roots[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    The result survives executor loss, supports column pruning, and gives Spark accurate
    size statistics for choosing broadcast joins.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for intermediate tables that are deleted when the context exits.

    Materialized steps are never recomputed, so eager shuffle file cleanup is enabled within the context.
    Peak shuffle disk usage is then that of the largest step rather than the sum of all steps.
    """
    path = new_scratch_path(spark, "steps")
    temp_dir = TemporaryFolder(spark, path)
    previous_cleanup_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield lambda rows: write_parquet(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_conf)
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether the DataFrame has at most ``limit`` rows, stopping the scan as early as possible."""
    return rows.offset(limit).isEmpty()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local DataFrame via Arrow, so that reading it requires no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and read it back. Data from ``create_local_df`` is written as one file."""
    (rows.coalesce(1) if rows.isLocal() else rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )
