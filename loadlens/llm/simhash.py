"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints within a small Hamming distance.

Fingerprints are deduplicated before the search, so exact copies of a text add no search cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, to_json
from xxhash import xxh64_intdigest

from loadlens.execution import checkpoint
from loadlens.llm.components import connected_components
from loadlens.llm.corpus import prepare_texts, wrap_rows_in_struct
from loadlens.llm.pigeonhole import hamming_links
from loadlens.llm.workers import Batches, map_batches
from loadlens.operators.groups import join_summary

_SEED = 42
_SHINGLES_PER_STEP = 2**15


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace, lowercased (A to Z only) and joined by a single space. A text with fewer
    than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    words = content.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. Null and empty texts are linked like any other. Rows with null ids are linked too, and
    a component containing only such rows has a null id.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs a word")

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            codes = [
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "code": np.array(codes, np.uint64).view(np.int64),
                }
            )

    fingerprints = checkpoint(
        map_batches(prepare_texts(docs), compute_fingerprints, "doc_id long, code long")
    )
    codes = checkpoint(
        fingerprints.groupBy("code").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        hamming_links(codes.select("code"), max_distance)
    ).withColumnRenamed("node", "code")
    members = join_summary(codes, roots, ["code"]).withColumn(
        "root", coalesce("root", "code")
    )
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    duplicate_codes = join_summary(
        members, components.filter("size > 1").drop("size"), ["root"], "inner"
    )
    return join_summary(
        fingerprints, duplicate_codes.select("code", "component_id"), ["code"]
    ).selectExpr(
        "doc_id",
        "code as fingerprint",
        "coalesce(component_id, doc_id) as component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each of the ``near_duplicate_groups``.

    An id that is the smallest in any group is kept, with one row per distinct text. All rows with null ids are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id is not null"
    )
    keep_flags = groups.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) as stays"), count("*").alias("rows")
    )
    duplicate_ids = checkpoint(keep_flags.filter("not stays or rows > 1").drop("rows"))
    flagged_docs = join_summary(
        wrap_rows_in_struct(docs).withColumn("doc_id", col("row.doc_id").cast("long")),
        duplicate_ids,
        ["doc_id"],
    )
    deduplicated = flagged_docs.filter("stays is null").select("row")
    if not duplicate_ids.filter("stays").isEmpty():
        by_id_and_text = flagged_docs.filter("stays").groupBy("doc_id", "row.text")
        deduplicated = deduplicated.union(
            by_id_and_text.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")
