"""ZIP extraction on the executors. Spark has no ZIP codec, so this is the forecasting jobs' only Python UDF."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Decompressed text is much larger than its archive, so input batches are split into smaller output batches.
_CHARACTERS_PER_BATCH = 8 * 2**20


def with_first_csv(archives_df: DataFrame) -> DataFrame:
    """Extract the first ``*.csv`` member of the ZIP in ``body`` as ``csv_text`` and add an ``is_readable`` flag.

    Invalid UTF-8 bytes are replaced with U+FFFD, so they only affect the field that contains them.
    """

    # Nested functions are pickled by value, so the executors don't need this package installed.
    def extract_first_csv(body: bytes | None) -> tuple[bool, str | None]:
        try:
            with zipfile.ZipFile(io.BytesIO(body or b"")) as archive:
                member = next(
                    (
                        item
                        for item in archive.infolist()
                        if item.filename.lower().endswith(".csv")
                    ),
                    None,
                )
                return True, (
                    None
                    if member is None
                    else archive.read(member).decode("utf-8", errors="replace")
                )
        except MemoryError:
            raise
        except Exception:
            # Catch broadly: each decompressor raises its own exception type for a corrupt archive.
            return False, None

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, results, n_chars = 0, [], 0
            for stop, body in enumerate(batch.column("body"), 1):
                results.append(extract_first_csv(body.as_py()))
                n_chars += len(results[-1][1] or "")
                if n_chars >= _CHARACTERS_PER_BATCH or stop == batch.num_rows:
                    readable_flags, csv_texts = zip(*results)
                    output_batch = batch[start:stop].append_column(
                        "is_readable", pa.array(readable_flags, pa.bool_())
                    )
                    yield output_batch.append_column(
                        "csv_text", pa.array(csv_texts, pa.string())
                    )
                    start, results, n_chars = stop, [], 0

    added_fields = [
        StructField("is_readable", BooleanType()),
        StructField("csv_text", StringType()),
    ]
    return archives_df.mapInArrow(
        unzip_batches, StructType([*archives_df.schema, *added_fields])
    )
