"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.filesystem import HadoopPath
from holdfast.llm.arrays import lengths_to_offsets, find_runs
from holdfast.runtime import new_scratch_path

BATCH_BYTES = 2**18
BATCH_ROWS = 4096

Columns = Sequence[pa.Array | np.ndarray | list]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    limit: int,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_rows`` and ``limit`` bytes in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + limit, "right") - 1 - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``target_rows`` without splitting any group."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts, _ = find_runs(batch[key].to_numpy())
        split_points = group_starts[find_runs(group_starts // target_rows)[0]]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(split_points)
        )
        pending = [batch.slice(split_points[-1])]
    yield from pending


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields columns matching ``schema``."""
    _ship_package(df.sparkSession)
    arrow_schema = _to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``func``, which returns columns matching ``schema``, to each batch from ``split_batches``.

    Task memory therefore depends on ``limit`` and the largest row, not on the partition size.
    """
    return map_partitions(
        df,
        lambda batches: map(func, split_batches(batches, column, limit, max_rows)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession)
    arrow_schema = _to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(group.combine_chunks().to_batches()[0])), schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_arrow_udf(spark: SparkSession, return_type: str) -> Callable:
    """Return a decorator that turns a function over Arrow arrays into a Spark UDF."""
    _ship_package(spark)
    return F.arrow_udf(return_type)


def _to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache
def _ship_package(spark: SparkSession) -> None:
    """Ship Holdfast to executors so they needn't install it. Skipped if loaded from an archive (already shipped)."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = HadoopPath(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
