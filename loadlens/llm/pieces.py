"""SentencePiece encoding with reproducible subword sampling, and lossless decoding.

The library's sampler uses one random generator per thread, so a retried task would produce different ids. Here each
row is seeded from its key alone. Text is not normalised, and out-of-vocabulary characters use byte fallback.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from loadlens.llm.arrays import to_list_array, counts_to_offsets, slice_batches_by_bytes
from loadlens.llm.corpus import prepare_texts
from loadlens.llm.piece_lattice import vocabulary_for
from loadlens.llm.workers import Batches, map_batches

_DECODE_BATCH_SIZE = 256


def encode_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` (whether it round-trips).

    An ``alpha`` of 0 samples segmentations uniformly, and a large value selects only the most likely one. Change
    ``seed`` to resample, for example per epoch. Null text is treated as empty and has no pieces. Rows are never
    truncated; rows with the same ``doc_id`` (including null) and text get the same ids.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches: Batches) -> Batches:
        vocabulary = vocabulary_for(model.value)
        for batch in slice_batches_by_bytes(batches):
            ids, offsets = vocabulary.sample(
                batch["text"], batch["seed"].to_numpy().view(np.uint64), alpha
            )
            decoded = pa.array(vocabulary.decode(ids, offsets), batch["text"].type)
            columns = {
                "piece_ids": to_list_array(offsets, ids),
                "n_pieces": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "lossless": pc.equal(decoded, batch["text"]),
                }
            )

    seeded = prepare_texts(docs).withColumn("seed", xxhash64(lit(seed), "doc_id"))
    return map_batches(
        seeded,
        encode,
        "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids``, returning ``doc_id`` and ``text`` for every row.

    Null lists, null ids and control ids decode to an empty string. An id outside the vocabulary raises an error.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode(batches: Batches) -> Batches:
        vocabulary = vocabulary_for(model.value)
        for input_batch in batches:
            for start in range(0, len(input_batch), _DECODE_BATCH_SIZE):
                batch = input_batch.slice(start, _DECODE_BATCH_SIZE)
                offsets = counts_to_offsets(
                    batch["piece_ids"].value_lengths().fill_null(0).to_numpy()
                )
                decoded = vocabulary.decode(batch["piece_ids"].flatten(), offsets)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "text": pa.array(decoded, pa.string())}
                )

    typed_df = encoded.selectExpr(
        "bigint(doc_id) as doc_id", "cast(piece_ids as array<int>) as piece_ids"
    )
    return map_batches(typed_df, decode, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast[bytes]:
    return spark.sparkContext.broadcast(Path(model_path).read_bytes())
