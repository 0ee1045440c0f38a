"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ``doc_id``.

A directory holds the files and a Parquet ``manifest`` table with each one's ``file`` name, ``start`` (its token offset
in the corpus), ``n_docs`` and ``n_tokens``. Each file is a sequence of little-endian 64-bit integers:

    data: the packed words of all blocks
    block index: the word offset of each block, followed by the end offset
    document index: each document's id, null flag (1 if the id is null) and token count
    footer: the word, block and document counts, and MAGIC
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.filesystem import HadoopPath
from holdfast.llm import simple8b
from holdfast.llm.arrays import lengths_to_offsets, find_runs, to_binary
from holdfast.llm.batches import Columns, map_partitions, split_batches
from holdfast.llm.corpus import select_texts
from holdfast.llm.simple8b import IDS_PER_BLOCK, WORD_DTYPE
from holdfast.llm.tokenizing import TEXT_BATCH_BYTES, TOKEN_DTYPE, Tokenizer
from holdfast.operators.ordering import with_running_sums
from holdfast.runtime import materialize, write_parquet

MAGIC = int.from_bytes(b"S8BTOK01", "little")
TOKENS_PER_FILE = 2**26

_INT64_DTYPE = np.dtype("<i8")
_IDS_PER_CHUNK = 1024 * IDS_PER_BLOCK
_FILE_SCHEMA = "task int, number int, file string, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize the documents, write them to a new directory accessible to executors, and return the manifest.

    Each task streams a ``doc_id`` range into files of about ``file_tokens`` tokens; a document is never split. Every
    task attempt uses unique file names, and the manifest, written last, lists only files from successful attempts.

    Null or empty text is encoded as just the end token. Null ids sort first, duplicate ids are ordered by text hash,
    and rows are not deduplicated. Other columns are ignored; empty input produces no token files.
    """
    output_path = HadoopPath(docs.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    output_path.make_folder()
    uri = output_path.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        batches = split_batches(batches, "text", min(TEXT_BATCH_BYTES, file_tokens))
        for file_index, first_batch in enumerate(batches):
            file_name = (
                f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.s8b"
            )
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                n_docs, n_tokens = _write_file(
                    sink, chain([first_batch], batches), tokenizer, file_tokens
                )
            yield [partition_id], [file_index], [file_name], [n_docs], [n_tokens]

    sort_keys = "doc_id", "tie"
    texts = select_texts(docs).withColumn("tie", F.xxhash64("text"))
    files = materialize(
        map_partitions(
            texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            write_partition,
            _FILE_SCHEMA,
        )
    )
    running_totals = with_running_sums(
        files.withColumn("corpus", F.lit(0)), ["corpus"], ["task", "number"], "n_tokens"
    )
    manifest = running_totals.selectExpr(
        "file", "running_n_tokens - n_tokens as start", "n_docs", "n_tokens"
    )
    return write_parquet(manifest, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start`` (token offset in the corpus) and ``ids``."""
    uri = HadoopPath(spark, input_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                for doc_ids, starts, ids in TokenFile(source).documents():
                    yield doc_ids, entry["start"] + starts, ids

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    return map_partitions(
        manifest.repartitionByRange(max(manifest.count(), 1), "start"),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


class TokenFile:
    """Random-access reader for an open token file that decodes only the blocks it needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        n_values = source.size() // _INT64_DTYPE.itemsize
        n_words, n_blocks, n_docs, magic = (
            self._numbers(n_values - 4, 4) if n_values >= 4 else (0, 0, 0, 0)
        )
        if magic != MAGIC or n_words + n_blocks + 1 + 3 * n_docs + 4 != n_values:
            raise ValueError("This is not a whole token file.")
        self._blocks = self._numbers(n_words, n_blocks + 1)
        doc_ids, is_null, lengths = (
            self._numbers(n_words + n_blocks + 1, 3 * n_docs).reshape(-1, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null == 1)
        self.offsets = lengths_to_offsets(lengths)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` within this file."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        block_offsets = self._blocks[start_block : end_block + 1]
        base_offset = start_block * IDS_PER_BLOCK
        words = self._numbers(
            block_offsets[0], block_offsets[-1] - block_offsets[0]
        ).view(WORD_DTYPE)
        count = min(end_block * IDS_PER_BLOCK, self.offsets[-1]) - base_offset
        return simple8b.decode(words, block_offsets - block_offsets[0], count)[
            start - base_offset : end - base_offset
        ]

    def documents(self) -> Iterator[Columns]:
        """Yield batches of document ids, their token offsets within this file, and their token ids."""
        for first_doc, n_docs in zip(*find_runs(self.offsets[:-1] // _IDS_PER_CHUNK)):
            offsets = self.offsets[first_doc : first_doc + n_docs + 1]
            ids = to_binary(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])
            yield self.doc_ids.slice(first_doc, n_docs), offsets[:-1], ids

    def _numbers(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(
                count * _INT64_DTYPE.itemsize, start * _INT64_DTYPE.itemsize
            ),
            _INT64_DTYPE,
        )


def _write_file(
    sink: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    file_tokens: int,
) -> tuple[int, int]:
    """Write batches until the file reaches ``file_tokens`` tokens, and return its document and token counts."""
    block_word_counts = []
    doc_entries = []
    pending_ids = np.empty(0, TOKEN_DTYPE)
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_CHUNK):
            words, block_offsets = simple8b.encode(ids[start : start + _IDS_PER_CHUNK])
            sink.write(words.tobytes())
            block_word_counts.append(np.diff(block_offsets))

    for batch in batches:
        ids, offsets = tokenizer.encode(batch["text"])
        doc_entries.append(
            np.column_stack(
                [
                    batch["doc_id"].fill_null(0),
                    batch["doc_id"].is_null(),
                    np.diff(offsets),
                ]
            )
        )
        n_tokens += len(ids)
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending_ids)
    block_offsets = lengths_to_offsets(np.concatenate(block_word_counts))
    doc_index = np.concatenate(doc_entries)
    footer = [block_offsets[-1], len(block_offsets) - 1, len(doc_index), MAGIC]
    sink.write(
        np.concatenate([block_offsets, doc_index.ravel(), footer])
        .astype(_INT64_DTYPE)
        .tobytes()
    )
    return len(doc_index), n_tokens
