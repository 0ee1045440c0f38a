"""Test helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy
import pyarrow
import pyarrow.parquet
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.runtime import create_local_df
from holdfast.schemas import INPUT_TABLE_SCHEMAS, schema


def table(spark, name, records):
    """Create a DataFrame from dicts using the named input table's schema. Missing columns are null."""
    table_schema = INPUT_TABLE_SCHEMAS[name]
    return create_local_df(
        spark,
        [[record.get(column) for column in table_schema.names] for record in records],
        table_schema,
    )


def create_df(spark, rows, **column_types):
    """Create a DataFrame from tuples with the given column types."""
    return create_local_df(spark, rows, schema(**column_types))


def write_parquet_file(path, name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(
            list(records), to_arrow_schema(INPUT_TABLE_SCHEMAS[name])
        ),
        path,
    )


def write_tables(data_dir, **records_by_table):
    """Write every input table to a directory as Parquet. Tables without records are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        write_parquet_file(
            f"{data_dir}/{name}.parquet", name, records_by_table.get(name, [])
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_records(rows):
    return rows.toArrow().to_pylist()


def index_by(key_column, rows):
    """Collect rows as dicts indexed by `key_column`, whose values must be unique."""
    records = collect_records(rows)
    records_by_key = {record[key_column]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def values(rows, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in rows.select(*columns or rows.columns).collect()),
        key=_sort_key,
    )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(rows):
    sizes = [
        size
        for _, size in rows.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def pairwise_auc(probabilities, labels):
    """Compute ROC AUC by brute force over all (churner, non-churner) pairs."""
    probabilities = numpy.asarray(probabilities)
    labels = numpy.asarray(labels)
    score_diffs = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (numpy.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None


def assert_matches_sql(rows, sql, data_dir):
    assert_same_table(rows.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(data_type):
    return (
        f"list of {data_type.value_type}"
        if pyarrow.types.is_list(data_type)
        else str(data_type)
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row):
    exact_keys = [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [
        (False, 0) if isinstance(value, float) else (is_null, value)
        for is_null, value in exact_keys
    ], float_keys


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when the executors holding them are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
