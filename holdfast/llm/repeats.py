"""Exact substring deduplication: remove every substring of a given byte length that occurs more than once in a corpus.

The suffix array is sparse and partitioned. It includes only suffixes that start at an anchor (see ``anchors``) and
whose prefix occurs more than once, grouped by the hash of that prefix, so only candidate repeats are ever sorted.
A skewed group that is too large for one task, such as a passage found in a third of all documents, is split by
deduplicating its segments and re-anchoring them with a wider key. This repeats until the key covers a whole window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.anchors import Stretches, extract_segments, collapse_periodic_segments
from holdfast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_binary,
    to_list_array,
)
from holdfast.llm.batches import (
    Columns,
    make_arrow_udf,
    map_batches,
    map_partitions,
    rebatch_by_key,
)
from holdfast.llm.corpus import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    select_texts_with_digest,
    deduplicate_by_digest,
    lookup_document_values,
    join_results_by_digest,
)
from holdfast.llm.suffix_sort import find_repeat_extents
from holdfast.runtime import Materializer, materialize, union_all, working_tables

MIN_REPEAT_BYTES = 400
MAX_GROUP_SIZE = 8192

_SORT_BATCH_ROWS = 2048
_SPAN_SCHEMA = "node bigint, start int, stop int"
_SEGMENT_SCHEMA = "node bigint, start int, anchor int, key bigint, bytes binary"


def extract_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start``, ``stop``) and ``kept`` bytes.

    A byte of UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts at another position,
    in the same text or a different one. All occurrences are removed, so no tie-breaking is needed, and matches never
    cross document boundaries. Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged.
    Every row counts as an occurrence regardless of its id, so duplicate rows match each other. Other columns are
    ignored, and empty input produces empty output.
    ``max_group_size`` limits the number of suffixes sorted together and does not affect the result.
    """
    text_bytes = F.expr(f"cast({TEXT_EXPR} as binary) as body")
    with_spans = join_results_by_digest(
        docs,
        _find_spans_by_digest(docs, min_bytes, max_group_size),
        F.expr(DOC_ID_EXPR),
        text_bytes,
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(with_spans, F.col("body"), whole_characters=False).alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove the spans found by ``extract_repeated_spans`` from ``text``, preserving all columns.

    Partially removed characters are dropped entirely, so the text remains valid UTF-8. Rows whose text is completely
    removed are dropped, and ``n_chars``, if present, is recomputed for modified rows. All other rows are unchanged.
    """
    with_spans = join_results_by_digest(
        docs,
        _find_spans_by_digest(docs, min_bytes, max_group_size),
        F.struct("*").alias("row"),
    )
    has_spans = F.col("spans").isNotNull()
    remaining_bytes = _remove_spans(
        with_spans,
        F.when(has_spans, F.col("row.text").cast("binary")),
        whole_characters=True,
    )
    with_spans = with_spans.withColumn("rest", remaining_bytes.cast("string")).filter(
        ~has_spans | (F.col("rest") != "")
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    return with_spans.select(
        F.when(has_spans, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _find_spans_by_digest(
    docs: DataFrame, min_bytes: int, max_group_size: int
) -> DataFrame:
    """Return the repeated ``spans`` for each ``digest`` that has at least one."""
    initial_width, *retry_widths = (
        min_bytes - min_bytes * reduction // 40 for reduction in (30, 6, 1, 0, 0)
    )
    with working_tables(docs.sparkSession) as store:
        unique_texts = store(
            deduplicate_by_digest(
                _extract_anchored_segments(docs, min_bytes, initial_width)
            )
        )
        span_dfs = [
            unique_texts.filter("copies > 1").selectExpr(
                "node", "0 as start", "n_bytes as stop"
            ),
            unique_texts.selectExpr("node", "inline(periodic)"),
        ]
        segments = store(_find_shared_segments(docs, unique_texts, store))
        for anchor_width in retry_widths:
            oversized = segments.filter(f"size > {max_group_size}")
            if oversized.isEmpty():
                break
            span_dfs.append(
                store(
                    _find_spans_in_groups(
                        segments.filter(f"size <= {max_group_size}"), min_bytes
                    )
                )
            )
            duplicate_spans, segments = _split_oversized_groups(
                oversized, min_bytes, anchor_width, store
            )
            span_dfs.append(duplicate_spans)
        span_dfs.append(store(_find_spans_in_groups(segments, min_bytes)))
        return materialize(
            _merge_spans(union_all(span_dfs))
            .join(unique_texts, "node")
            .select("digest", "spans")
        )


def _extract_anchored_segments(
    docs: DataFrame, min_bytes: int, anchor_width: int
) -> DataFrame:
    """Return each text's segment positions (``stretches``), without their bytes, and its ``periodic`` spans."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = from_binary(batch["text"])

        def group_by_text(ranges: Stretches, **extra_fields: np.ndarray) -> pa.Array:
            fields = {
                "start": ranges.start - offsets[ranges.text],
                "stop": ranges.stop - offsets[ranges.text],
                **extra_fields,
            }
            return to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(ranges.text, minlength=len(batch)),
            )

        segments, periodic = collapse_periodic_segments(
            data, extract_segments(data, offsets, min_bytes, anchor_width)
        )
        segments_by_text = group_by_text(
            segments, anchor=segments.anchor, key=segments.key
        )
        return (
            batch["doc_id"],
            batch["digest"],
            np.diff(offsets),
            segments_by_text,
            group_by_text(periodic),
        )

    schema = """doc_id bigint, digest binary, n_bytes int,
        stretches array<struct<start int, stop int, anchor int, key bigint>>,
        periodic array<struct<start int, stop int>>"""
    return map_batches(
        select_texts_with_digest(docs).filter(f"octet_length(text) >= {min_bytes}"),
        segment_batch,
        schema,
    )


def _find_shared_segments(
    docs: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return the segments whose key occurs more than once, with their bytes and their group ``size``."""

    def slice_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = from_binary(batch["text"])
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        start, stop, anchor, key, size = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        return (
            batch["node"].take(row_indices),
            start,
            anchor,
            key,
            _extract_substrings(data, offsets[row_indices] + start, stop - start),
            size,
        )

    shared_segments = _drop_singleton_groups(
        texts.selectExpr("node", "inline(stretches)"), store
    )
    segments_by_node = shared_segments.groupBy("node").agg(
        F.expr("collect_list(struct(start, stop, anchor, key, size)) as wanted")
    )
    with_text = lookup_document_values(
        docs,
        store(segments_by_node.join(texts.select("node", "row_key"), "node")),
        F.expr(TEXT_EXPR).alias("text"),
    )
    return map_batches(with_text, slice_segments, f"{_SEGMENT_SCHEMA}, size bigint")


def _drop_singleton_groups(segments: DataFrame, store: Materializer) -> DataFrame:
    """Drop segments whose key is unique, and add the group ``size`` to the rest."""
    group_sizes = (
        segments.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return segments.join(store(group_sizes).hint("shuffle_hash"), "key")


def _split_oversized_groups(
    oversized: DataFrame, min_bytes: int, anchor_width: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of segments that have exact duplicates, and the distinct segments re-split with wider anchors."""

    def resegment_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = from_binary(batch["bytes"])
        segments = extract_segments(data, offsets, min_bytes, anchor_width)
        start = (
            batch["start"].to_numpy()[segments.text]
            + segments.start
            - offsets[segments.text]
        )
        segment_bytes = _extract_substrings(
            data, segments.start, segments.stop - segments.start
        )
        return (
            batch["node"].take(segments.text),
            start,
            segments.anchor,
            segments.key,
            segment_bytes,
        )

    distinct_segments = store(
        oversized.groupBy("bytes").agg(
            F.expr("count(*) as copies"), F.expr("min(struct(node, start)) as one")
        )
    )
    duplicates = oversized.join(distinct_segments.filter("copies > 1"), "bytes", "semi")
    resegmented = store(
        map_batches(
            distinct_segments.select("one.*", "bytes"),
            resegment_batch,
            _SEGMENT_SCHEMA,
            "bytes",
        )
    )
    return duplicates.selectExpr(
        "node", "start", "start + octet_length(bytes) as stop"
    ), store(_drop_singleton_groups(resegmented, store))


def _find_spans_in_groups(segments: DataFrame, min_bytes: int) -> DataFrame:
    def find_partition_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "key", _SORT_BATCH_ROWS):
            anchors = batch["anchor"].to_numpy()
            groups = find_runs(batch["key"].to_numpy())[1]
            row_indices, span_starts, span_stops = find_repeat_extents(
                *from_binary(batch["bytes"]), anchors, groups, min_bytes
            )
            segment_starts = batch["start"].to_numpy()[row_indices]
            yield batch["node"].take(
                row_indices
            ), segment_starts + span_starts, segment_starts + span_stops

    return map_partitions(
        segments.drop("size").repartition("key").sortWithinPartitions("key"),
        find_partition_spans,
        _SPAN_SCHEMA,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, and collect them into a sorted array per node."""
    window = Window.partitionBy("node").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn(
        "after_gap", F.col("start") > prev_max_stop
    ).withColumn(
        "run",
        F.count_if("after_gap").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = with_run_ids.groupBy("node", "run").agg(
        F.expr("struct(min(start) as start, max(stop) as stop) as span")
    )
    return merged.groupBy("node").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def _remove_spans(df: DataFrame, text_bytes: Column, whole_characters: bool) -> Column:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in spans for boundary in (span["start"], span["stop"])),
            len(text),
        ]
        parts = (
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @make_arrow_udf(df.sparkSession, "binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                remove_from_text(text, text_spans) if text_spans else text
                for text, text_spans in rows
            ],
            pa.binary(),
        )

    return remove_spans_udf(text_bytes, df["spans"])
