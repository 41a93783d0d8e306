"""Group large numbers of small records by key without creating a Spark row for each.

Keys are hashed into buckets (the ``lot`` column), whose count scales with the input size. Each task packs its records
into one binary row per bucket, and Spark groups those rows by bucket. A bucket must fit in memory, so callers
pre-aggregate records that share a key before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadlens.execution import known_input_bytes
from loadlens.llm.arrays import change_mask

PACKED_SCHEMA = "lot int, records binary"

_TEXT_BYTES_PER_BUCKET = 2**20
# Enough buckets to distribute small inputs evenly, and to keep buckets small when the input size is unknown.
_MIN_BUCKETS = 256
_FALLBACK_BUCKETS = 4096


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the number of buckets needed for the records derived from ``texts``."""
    input_bytes = known_input_bytes(texts)
    return (
        _FALLBACK_BUCKETS
        if input_bytes is None
        else max(input_bytes // _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS)
    )


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack ``records`` into one binary row per distinct bucket id."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = bucket_ids.argsort(kind="stable")
    bucket_starts = np.flatnonzero(change_mask(bucket_ids[order]))
    byte_offsets = pa.array(
        np.append(bucket_starts, len(bucket_ids)) * records.itemsize, pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch(
        {
            "lot": pa.array(bucket_ids[order[bucket_starts]], pa.int32()),
            "records": payloads,
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed["records"].to_pylist()), dtype)
