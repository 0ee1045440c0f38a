"""Split large multiline CSV files into chunks at record boundaries.

Spark reads a multiline CSV file in a single task, because an input split may start inside a quoted field. This module
reads the splits as text in parallel and propagates only a summary of the quote state from each split to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.filesystem import HadoopPath
from holdfast.functions.csv_fields import has_unclosed_quote
from holdfast.runtime import create_local_df, materialize, new_scratch_path
from holdfast.schemas import STRING, schema

# Spark's default split size. Files up to this size do not benefit from splitting.
MAX_UNSPLIT_BYTES = 128 * 2**20

_SPLIT_KEYS = ["_file", "_split"]


def read_large_file_headers(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> dict[str, str]:
    """Return the header line of each file large enough to split, keyed by file path.

    The header must match ``column_names``, which excludes compressed files and files without line feeds.
    """
    large_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > MAX_UNSPLIT_BYTES)
    )
    expected_header = ",".join(column_names)
    headers = {}
    for hadoop_path, file_path in large_files_df.select(
        "path", "_metadata.file_path"
    ).collect():
        header = (
            HadoopPath(spark, hadoop_path)
            .head(2**16)
            .decode("utf-8-sig", "replace")
            .partition("\n")[0]
        )
        if header.removesuffix("\r").replace('"', "") == expected_header:
            headers[file_path] = header
    return headers


def with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes when starting outside them (``opens``) or inside them (``stays``)."""
    line = F.col("value")
    stays_quoted = ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
    return lines_df.withColumns(
        {"opens": has_unclosed_quote(line), "stays": stays_quoted}
    )


def find_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the ``_serial`` at which each split's first record starts (``cut``) and its chunk ID (``_piece``).

    Both are null if one record spans the entire split. Lines before the boundary belong to ``earlier_piece``.
    Files that end inside quotes are excluded, because rewriting them could append a line break to the last value.
    """
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_KEYS, "_written").agg(
            F.expr("min(_serial) as first"),
            F.expr("min(_serial) filter (where not stays) as closing"),
            F.expr("max(_serial) filter (where opens = stays) as settling"),
        )
    )
    # The quote state after the `settling` line is independent of earlier lines. Each later `opens` line toggles it.
    toggle_counts_df = (
        lines_df.filter("opens")
        .join(splits_df, _SPLIT_KEYS)
        .filter("_serial >= nvl(settling, first)")
        .groupBy(*_SPLIT_KEYS)
        .count()
    )
    file_window = Window.partitionBy("_file").orderBy("_split")
    run_window = Window.partitionBy("_file", "run").orderBy("_split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return materialize(
        splits_df.join(toggle_counts_df, _SPLIT_KEYS, "left")
        .withColumn("run", F.count("settling").over(file_window))
        .withColumn(
            "ends_open", F.sum(F.coalesce("count", F.lit(0))).over(run_window) % 2 == 1
        )
        .withColumn("begins_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn("cut", F.expr("if(begins_open, closing + 1, first)"))
        .withColumn("_piece", F.expr("if(cut is null, null, first)"))
        .withColumn(
            "earlier_piece", F.last("_piece", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "is_unclosed",
            F.max_by("ends_open", "_split").over(Window.partitionBy("_file")),
        )
        .filter("not is_unclosed")
        .select(*_SPLIT_KEYS, "_written", "cut", "_piece", "earlier_piece")
    )


def write_chunks(
    lines_df: DataFrame, boundaries_df: DataFrame, headers: Mapping[str, str]
) -> str:
    """Write each chunk as a file with a header and return the output directory, partitioned by ``_piece``."""
    spark = lines_df.sparkSession
    chunk_lines_df = lines_df.join(boundaries_df, _SPLIT_KEYS).selectExpr(
        "if(_serial >= cut, _piece, earlier_piece) as _piece",
        "_split",
        "_serial",
        "value",
    )
    file_headers_df = create_local_df(
        spark, headers.items(), schema(_file=STRING, value=STRING)
    )
    chunk_headers_df = boundaries_df.filter("_split > 0 and cut is not null").join(
        file_headers_df, "_file"
    )
    chunks_df = chunk_lines_df.unionByName(
        chunk_headers_df.selectExpr("_piece", "_split", "-1L as _serial", "value")
    )
    sorted_df = chunks_df.repartitionByRange(
        boundaries_df.count(), "_piece"
    ).sortWithinPartitions("_piece", "_split", "_serial")
    output_dir = new_scratch_path(spark, "pieces")
    sorted_df.select("_piece", "value").write.partitionBy("_piece").text(output_dir)
    return output_dir
