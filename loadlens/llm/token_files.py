"""Read and write a corpus as binary files of token ids, sorted by ``doc_id``.

    <folder>/shards/*.bin   Token ids, in the format described in ``planes``
    <folder>/index/         Parquet, one row per shard: layout, chunk index, and document ids and lengths
    <folder>/manifest/      Parquet, one row per shard: global token offsets. Written last.

Each task attempt writes uniquely named files, and only files listed in the index are read, so failed or retried
tasks can't corrupt the output. The folder may be on any file system accessible to both Hadoop and PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.errors import MissingInputError
from loadlens.llm.arrays import (
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    slice_batches_by_bytes,
)
from loadlens.llm.corpus import prepare_texts
from loadlens.llm.planes import ShardLayout, PlaneKind, ShardWriter, read_blocks
from loadlens.llm.tokenizing import Encoder, encoder_for
from loadlens.llm.workers import Batches, map_batches
from loadlens.operators.groups import join_summary
from loadlens.storage import files

_INDEX_SCHEMA = """
    file string, task int, serial int, n_ids long, id_bytes int, planes string, block_ids int,
    chunks array<struct<offset: long, n_ids: int, plane_sizes: array<int>, crc32: long>>,
    doc_ids array<long>, doc_lengths array<long>
"""
_MANIFEST_SCHEMA = "file string, start long, stop long"
_SLICE_BYTES = 4 * 2**20
# Each document counts as at least this many tokens when sizing shards, which bounds index rows even for empty texts.
_MIN_DOCUMENT_IDS = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    planes: PlaneKind = "byte",
    block_ids: int = 2**16,
    shard_ids: int = 2**26,
    compression_level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to ``folder``, which must not exist.

    Null texts are treated as empty and produce only the end id. Rows with duplicate ids are all written, sorted by
    text, and null ids sort first. Shards roll over at a document boundary soon after reaching ``shard_ids`` tokens.
    """
    spark = docs.sparkSession
    if (
        planes not in ("byte", "bit")
        or min(block_ids, shard_ids) < 1
        or not 0 <= end_id < 2**31
    ):
        raise ValueError(
            "planes must be 'byte' or 'bit', the sizes positive, and end_id a non-negative int"
        )
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.qualify_path(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_shards(batches: Batches) -> Batches:
        encoder = encoder_for(definition.value)
        partition_id = TaskContext.get().partitionId()
        layout = ShardLayout(
            2 if max(encoder.largest_id, end_id) < 2**16 else 4, planes, block_ids
        )
        for shard_number, slices in groupby(
            _encode_batches(batches, encoder, end_id, shard_ids), itemgetter(0)
        ):
            shard_path = (
                f"shards/{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex}.bin"
            )
            writer = ShardWriter(
                files.join(folder, shard_path), layout, compression_level
            )
            doc_ids = []
            lengths = []
            for _, slice_doc_ids, slice_lengths, ids in slices:
                writer.write(ids)
                doc_ids += slice_doc_ids
                lengths += slice_lengths
            file_metadata = dict(
                file=shard_path,
                task=partition_id,
                serial=shard_number,
                n_ids=sum(lengths),
            )
            content_metadata = dict(
                chunks=writer.close(), doc_ids=doc_ids, doc_lengths=lengths
            )
            yield pa.RecordBatch.from_pylist(
                [file_metadata | asdict(layout) | content_metadata], schema
            )

    sorted_docs = (
        prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, write_shards, _INDEX_SCHEMA).write.parquet(
        files.join(folder, "index")
    )
    # An unpartitioned window is safe here: its input is one narrow row per file.
    stop = F.sum("n_ids").over(Window.orderBy("task", "serial"))
    manifest = _read_index(spark, folder).select(
        "file", (stop - col("n_ids")).alias("start"), stop.alias("stop")
    )
    manifest.write.parquet(files.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, including the end id.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for shard in _rows(batches):
            doc_offsets = counts_to_offsets(np.array(shard["doc_lengths"]))
            for first, stop, ids in _reassemble_documents(
                _read_shard_blocks(folder, shard, shard["chunks"]), doc_offsets
            ):
                offsets = doc_offsets[first : stop + 1] - doc_offsets[first]
                columns = {
                    "doc_id": pa.array(shard["doc_ids"][first:stop], pa.int64()),
                    "start": shard["start"] + doc_offsets[first:stop],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        _to_binary_array(offsets, ids)
                        if packed
                        else to_list_array(offsets, ids.astype(np.int32))
                    ),
                }
                yield pa.record_batch(columns)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        _read_shard_metadata(spark, folder, _read_manifest(spark, folder)),
        read_shards,
        schema,
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as ``start`` and ``ids`` per block, reading only overlapping blocks."""
    folder = files.qualify_path(spark, folder)

    def read_chunks(batches: Batches) -> Batches:
        for shard in _rows(batches):
            block_size = shard["block_ids"]
            first = max(start - shard["start"], 0) // block_size
            last = (stop - 1 - shard["start"]) // block_size
            for block_index, block in enumerate(
                _read_shard_blocks(folder, shard, shard["chunks"][first : last + 1]),
                first,
            ):
                offset = shard["start"] + block_index * block_size
                ids = block[max(start - offset, 0) : stop - offset].astype(np.int32)
                yield pa.record_batch(
                    {
                        "start": [max(start, offset)],
                        "ids": to_list_array(np.array([0, len(ids)]), ids),
                    }
                )

    shards_in_range = _read_manifest(spark, folder).where(
        greatest("start", lit(start)) < least("stop", lit(stop))
    )
    return map_batches(
        _read_shard_metadata(spark, folder, shards_in_range),
        read_chunks,
        "start long, ids array<int>",
    )


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int, shard_ids: int
) -> Iterator[tuple[int, list[int | None], list[int], np.ndarray]]:
    """Yield the task-local shard number, document ids, document lengths and token ids for each batch slice."""
    cumulative_size = 0
    for batch in slice_batches_by_bytes(batches, min(_SLICE_BYTES, shard_ids)):
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        yield cumulative_size // shard_ids, batch[
            "doc_id"
        ].to_pylist(), lengths.tolist(), np.insert(ids, offsets[1:], end_id)
        cumulative_size += int(np.maximum(lengths, _MIN_DOCUMENT_IDS).sum())


def _reassemble_documents(
    blocks: Iterator[np.ndarray], doc_offsets: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Buffer blocks and yield ``(first, stop, ids)`` as soon as the documents in ``[first, stop)`` are complete."""
    buffer, first, tokens_read = [], 0, 0
    for block in blocks:
        buffer.append(block)
        tokens_read += len(block)
        stop = int(np.searchsorted(doc_offsets, tokens_read, "right")) - 1
        if stop > first:
            complete, remainder = np.split(
                np.concatenate(buffer), [doc_offsets[stop] - doc_offsets[first]]
            )
            yield first, stop, complete
            buffer, first = [remainder], stop


def _to_binary_array(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    return (
        TextBuffer(ids.astype("<u4").view(np.uint8), 4 * offsets)
        .pieces(4 * offsets)
        .cast(pa.binary())
    )


def _read_shard_blocks(folder: str, shard: dict, chunks: list) -> Iterator[np.ndarray]:
    layout = ShardLayout(shard["id_bytes"], shard["planes"], shard["block_ids"])
    return read_blocks(files.join(folder, shard["file"]), layout, chunks)


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _read_shard_metadata(
    spark: SparkSession, folder: str, manifest: DataFrame
) -> DataFrame:
    """Read the index rows for the manifest's shards, with one task per row since each represents a whole file."""
    return join_summary(
        _read_index(spark, folder), manifest, ["file"], "inner"
    ).repartition(max(manifest.count(), 1))


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(folder, "index"))


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, files.join(folder, "manifest", "_SUCCESS")):
        raise MissingInputError(f"No finished token files at {folder}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(files.join(folder, "manifest"))
