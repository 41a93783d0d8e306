"""An inverted index from trigrams to documents, and Boolean queries on its postings.

The index is split into segments of a few megabytes of text, each with its own postings. This bounds posting list size
regardless of corpus size or trigram frequency. Segments are queried independently.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    struct,
)

from loadlens.llm.arrays import (
    TextBuffer,
    change_mask,
    to_list_array,
    slice_batches_by_bytes,
)
from loadlens.llm.corpus import prepare_texts
from loadlens.llm.trigram_query import AllOf, Query, trigrams_in
from loadlens.llm.workers import Batches, map_batches

_SEGMENT_BYTES = 2 * 2**20
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int32)


def posting_key(doc_id: Column) -> Column:
    """Return a row's key in the posting lists. Rows with null ids share one key, as do rows with the same id."""
    return coalesce(doc_id.cast("long"), lit(-(2**63)))


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build an index of ``segment``, ``trigram`` and ``postings`` (the segment's documents containing the trigram).

    Store the full index for repeated searches. For a one-off search, pass the query's trigrams as ``trigram_filter``.
    """

    def build_postings(batches: Batches) -> Batches:
        is_indexed = np.full(2**24, trigram_filter is None)
        is_indexed[list(trigram_filter or ())] = True
        for batch in slice_batches_by_bytes(batches, _SEGMENT_BYTES):
            text = TextBuffer.of(batch["text"])
            keys = batch["key"].to_numpy()
            lowercased = _LOWER_CASE[text.data]
            trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
            starts = np.flatnonzero(is_indexed[trigrams])
            rows = text.rows_at(starts)
            pairs = np.sort(
                (trigrams[starts].astype(np.int64) << 32 | rows)[
                    starts + 3 <= text.offsets[rows + 1]
                ]
            )
            trigrams, rows = np.divmod(pairs[change_mask(pairs)], 2**32)
            posting_starts = np.flatnonzero(change_mask(trigrams))
            columns = {
                "segment": np.full(len(posting_starts), keys.min()),
                "trigram": trigrams[posting_starts].astype(np.int32),
                "postings": to_list_array(
                    np.append(posting_starts, len(rows)), keys[rows]
                ),
            }
            yield pa.record_batch(columns)

    keyed_docs = prepare_texts(docs).select(
        posting_key(col("doc_id")).alias("key"), "text"
    )
    return map_batches(
        keyed_docs, build_postings, "segment long, trigram int, postings array<long>"
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``key`` and the ``names`` of the queries it satisfies. No query may be ``MATCH_ALL``."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    if not query_trigrams:
        return index.limit(0).selectExpr("segment as key", "array('') as names")

    def evaluate(query: Query) -> Column:
        if isinstance(query, int):
            return flatten(
                F.filter("lists", lambda entry: entry["trigram"] == query)["postings"]
            )
        return reduce(
            array_intersect if isinstance(query, AllOf) else array_union,
            map(evaluate, query.terms),
        )

    segments = index.filter(col("trigram").isin(query_trigrams)).groupBy("segment")
    matches = [
        struct(lit(name).alias("name"), evaluate(query).alias("keys"))
        for name, query in queries.items()
    ]
    return (
        segments.agg(
            collect_set(
                struct("trigram", array_distinct("postings").alias("postings"))
            ).alias("lists")
        )
        .select(inline(array(*matches)))
        .select("name", explode("keys").alias("key"))
        .groupBy("key")
        .agg(collect_set("name").alias("names"))
    )
