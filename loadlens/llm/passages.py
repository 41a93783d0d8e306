"""Substring deduplication: find passages that are exact or near duplicates of one in a document with a smaller id.

1. Interval-join each text's compact windows across the hashes of a band to get windows that share enough min-hashes.
   Joining before the shuffle avoids matching texts that only share a common phrase.
2. Link every window to the earliest one with the same signature, so n copies produce n - 1 links instead of all pairs.
3. Merge links between two documents into one candidate when they overlap in both documents.
4. Join only the candidate text, plus one window length of context on each side. Aligned passages are verified in
   full, regardless of length.
5. The earliest occurrence of a signature may be a false positive. Passages not verified as exact copies are therefore
   regrouped by all of their words, which guarantees that no exact duplicate is missed.
6. If a candidate is not fully verified, mark its source windows as ``contested``. All documents containing them are
   then compared with each other, so that a false positive cannot hide a near duplicate either.

Rows with a null id are ignored. Rows with the same id count as one document, and repeats within a document are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lag,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadlens.execution import checkpoint, freeing_shuffles, staged
from loadlens.llm.alignment import find_similar_passages
from loadlens.llm.arrays import ASCII_SPACE, slice_batches_by_bytes
from loadlens.llm.compact_windows import PassageRule, WordBatch
from loadlens.llm.corpus import prepare_texts
from loadlens.llm.earliest import (
    OCCURRENCE_SCHEMA,
    LeaderCache,
    link_packed_to_earliest,
    link_to_earliest,
    pack_occurrences,
)
from loadlens.llm.holders import EXCERPT_SCHEMA, repeats_among
from loadlens.llm.parcels import PACKED_SCHEMA, estimate_bucket_count
from loadlens.llm.workers import Batches, map_batches

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "source_ids": pa.list_(pa.int64()),
    }
)


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the possibly overlapping ``repeats`` for each document that has any.

    Each repeat is ``(start, end, source_id)``: a UTF-8 byte range and an earlier document containing the passage.
    """
    docs_with_id = prepare_texts(docs).where("doc_id is not null")
    with freeing_shuffles(docs.sparkSession), ExitStack() as stack:
        with (
            staged(
                _build_candidates(
                    link_packed_to_earliest(_build_packed_windows(docs_with_id, rule))
                )
            ) as candidates,
            staged(_verify_candidates(candidates, docs_with_id, rule)) as results,
        ):
            columns = [
                "doc_id",
                "text_hash",
                "start",
                "start + size as end",
                "source_id",
            ]
            verified = results.where(
                "source_id is not null and not contested"
            ).selectExpr(*columns)
            regrouped = link_to_earliest(results.where("source_id is null")).where(
                "source_id != doc_id"
            )
            matches = stack.enter_context(
                staged(verified.union(regrouped.selectExpr(*columns)))
            )
            excerpts = stack.enter_context(
                staged(
                    _unresolved_excerpts(
                        results.where("contested"), candidates, docs_with_id
                    )
                )
            )
        matches = stack.enter_context(repeats_among(excerpts, matches, rule))
        repeats = sort_array(collect_set(struct("start", "end", "source_id"))).alias(
            "repeats"
        )
        return checkpoint(matches.groupBy("doc_id", "text_hash").agg(repeats))


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_words``, ``spans`` and ``source_ids`` for every row.

    A passage is kept in the earliest document that contains it. ``spans`` are the removed ranges, in code points of
    the original text, and ``source_ids`` are the earliest documents they matched. Null text is treated as empty, and
    text shorter than the minimum passage length is unchanged.
    """

    def deduplicate(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            repeats = zip(
                *(
                    column.to_numpy().tolist()
                    for column in batch["repeats"].flatten().flatten()
                )
            )
            counts = batch["repeats"].value_lengths().fill_null(0).to_numpy()
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), counts)
            deduplicated = [
                _remove_repeats(doc_id, text, list(islice(repeats, count)))
                for doc_id, text, count in rows
            ]
            yield pa.RecordBatch.from_pylist(deduplicated, _RESULT_SCHEMA)

    hashed = prepare_texts(docs).withColumn("text_hash", xxhash64("text"))
    with_repeats = hashed.join(
        find_repeated_passages(docs, rule), ["doc_id", "text_hash"], "left"
    ).drop("text_hash")
    return map_batches(
        with_repeats, deduplicate, from_arrow_schema(_RESULT_SCHEMA).toDDL()
    )


def _build_packed_windows(docs: DataFrame, rule: PassageRule) -> DataFrame:
    def iter_occurrences(batches: Batches) -> Iterator[dict]:
        leader_cache = LeaderCache()
        for batch in slice_batches_by_bytes(batches):
            words = WordBatch.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            spans = words.spans
            for band in rule.band_windows(words):
                starts = spans.starts[band.firsts]
                ends = spans.ends[band.lasts + rule.min_words - 1]
                rows = spans.rows[band.firsts]
                doc_offsets = starts - words.offsets[rows]
                yield leader_cache.places(
                    band.signatures, doc_ids[rows], doc_offsets, ends - starts
                )

    n_buckets = estimate_bucket_count(docs)
    return map_batches(
        docs,
        lambda batches: pack_occurrences(iter_occurrences(batches), n_buckets),
        PACKED_SCHEMA,
    )


def _build_candidates(links: DataFrame) -> DataFrame:
    """Merge each run of links that overlap in both documents. ``margin`` is the size of the run's shortest window."""
    links = links.withColumns(
        {"end": expr("start + size"), "source_end": expr("source_start + source_size")}
    )
    bound_aggs = {
        "start": F.min,
        "end": F.max,
        "source_start": F.min,
        "source_end": F.max,
    }
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy(
        "start", "end", "source_start", "source_end"
    )
    overlaps_previous = (
        (col("start") < lag("end").over(window_spec))
        & (col("source_start") < lag("source_end").over(window_spec))
        & (col("source_end") > lag("source_start").over(window_spec))
    )
    return (
        links.withColumn("opens", when(overlaps_previous, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy("doc_id", "source_id", "run")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in bound_aggs.items()),
            F.min("size").alias("margin"),
        )
        .drop("run")
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return verified ranges with their ``source_id``, and passages that are not exact copies with a null one.

    A ``contested`` row represents a candidate that was not fully verified and holds its range in the source document.
    """

    def verify(batches: Batches) -> Batches:
        leader_cache = LeaderCache()
        for batch in slice_batches_by_bytes(batches):
            words = WordBatch.of(batch["text"]).whole(
                batch["cut_before"], batch["cut_after"]
            )
            sources = WordBatch.of(batch["source_text"]).whole(
                batch["source_cut_before"], batch["source_cut_after"]
            )
            repeats = find_similar_passages(words, sources, rule)
            verified = _verification_rows(
                batch, words, words.hashes[repeats[0]], *repeats
            )
            yield verified
            yield _unresolved_rows(batch, verified, words.spans.rows[repeats[0]])
            first_words, keys = words.grams(rule.min_words)
            last_words = first_words + rule.min_words - 1
            rows = words.spans.rows[first_words]
            shifts = (batch["offset"].to_numpy() - words.offsets[:-1])[rows]
            unmatched = words.find_in(sources, rule.min_words)[first_words] < 0
            unmatched &= (
                words.spans.starts[first_words] + shifts
                >= batch["start"].to_numpy()[rows]
            )
            unmatched &= (
                words.spans.ends[last_words] + shifts <= batch["end"].to_numpy()[rows]
            )
            yield _verification_rows(
                batch,
                words,
                keys[unmatched],
                first_words[unmatched],
                last_words[unmatched],
                regroup_by=leader_cache,
            )

    # Both joins reuse one shuffle of the texts, provided both rename the id. Spark splits the skewed partition of a
    # heavily duplicated source.
    content = docs.selectExpr("doc_id as holder_id", "binary(text) as content")
    with_source = (
        candidates.join(
            content.withColumnRenamed("holder_id", "source_id"), "source_id"
        )
        .selectExpr("* except (content)", *_excerpt_exprs("source_"))
        .withColumn("source_text", expr("if(source_id = doc_id, null, source_text)"))
    )
    excerpt_pairs = with_source.join(content, expr("doc_id = holder_id")).selectExpr(
        "* except (holder_id, content)",
        "xxhash64(content) as text_hash",
        *_excerpt_exprs(),
    )
    return map_batches(
        excerpt_pairs,
        verify,
        f"{OCCURRENCE_SCHEMA}, text_hash long, source_id long, contested boolean",
    )


def _excerpt_exprs(prefix: str = "") -> list[str]:
    """Build SQL expressions for one side of a candidate: its text with margins, byte offset and truncation flags."""
    start = f"greatest({prefix}start - margin, 0)"
    end = f"{prefix}end + margin"
    return [
        f"substr(content, {start} + 1, {end} - {start}) as {prefix}text",
        f"{start} as {prefix}offset",
        f"{start} > 0 as {prefix}cut_before",
        f"{end} < length(content) as {prefix}cut_after",
    ]


def _verification_rows(
    candidates: pa.RecordBatch,
    words: WordBatch,
    keys: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
    regroup_by: LeaderCache | None = None,
) -> pa.RecordBatch:
    """Build result rows. Verified ranges keep ``source_id``; those to regroup get null and use the task's leader cache."""
    rows = words.spans.rows[first_words]
    starts = words.spans.starts[first_words]
    doc_offsets = starts - words.offsets[rows] + candidates["offset"].to_numpy()[rows]
    doc_ids = candidates["doc_id"].to_numpy()[rows]
    sizes = words.spans.ends[last_words] - starts
    occurrences = (regroup_by or LeaderCache()).places(
        keys, doc_ids, doc_offsets, sizes
    )
    source_ids = (
        pa.nulls(len(rows), pa.int64())
        if regroup_by
        else candidates["source_id"].take(rows)
    )
    result_columns = {"source_id": source_ids, "contested": np.zeros(len(rows), bool)}
    return pa.record_batch(
        {
            **occurrences,
            "text_hash": candidates["text_hash"].take(rows),
            **result_columns,
        }
    )


def _unresolved_rows(
    candidates: pa.RecordBatch, verified: pa.RecordBatch, rows: np.ndarray
) -> pa.RecordBatch:
    """Return the candidates that no verified range fully covers. ``rows`` maps each range to its candidate."""
    starts = verified["start"].to_numpy()
    ends = np.add(verified["start"], verified["size"])
    covers = (starts <= candidates["start"].to_numpy()[rows]) & (
        ends >= candidates["end"].to_numpy()[rows]
    )
    failed = candidates.take(np.setdiff1d(np.arange(len(candidates)), rows[covers]))
    columns = {
        field.name: pa.nulls(len(failed), field.type) for field in verified.schema
    }
    columns |= {
        "start": failed["source_start"],
        "size": np.subtract(failed["source_end"], failed["source_start"]),
    }
    return pa.record_batch(
        columns
        | {"source_id": failed["source_id"], "contested": np.ones(len(failed), bool)}
    )


def _unresolved_excerpts(
    unresolved: DataFrame, candidates: DataFrame, docs: DataFrame
) -> DataFrame:
    """Extract word-aligned excerpts around the unresolved ranges and every candidate linked to one."""

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            excerpts = [
                dict(row, offset=start, text=row["text"][start:end])
                for row in batch.to_pylist()
                for start, end in _merge_ranges(
                    _expand_to_word_boundaries(row["text"], **extent)
                    for extent in row["extents"]
                )
            ]
            yield pa.RecordBatch.from_pylist(excerpts, EXCERPT_SCHEMA)

    ranges = unresolved.selectExpr(
        "source_id as holder_id", "start as low", "start + size as high"
    ).distinct()
    overlaps = expr(
        "source_id = holder_id and source_start < high and source_end > low"
    )
    candidate_ranges = candidates.join(ranges, overlaps, "semi").selectExpr(
        "stack(2, doc_id, start, end, source_id, source_start, source_end) as (doc_id, start, end)",
        "margin",
    )
    extent = expr("struct(start - margin as start, end + margin as end)")
    extents = candidate_ranges.groupBy("doc_id").agg(
        collect_set(extent).alias("extents")
    )
    content = docs.selectExpr(
        "doc_id", "xxhash64(text) as text_hash", "binary(text) as text"
    )
    return map_batches(
        content.join(extents, "doc_id"),
        extract_excerpts,
        from_arrow_schema(EXCERPT_SCHEMA).toDDL(),
    )


def _expand_to_word_boundaries(content: bytes, start: int, end: int) -> tuple[int, int]:
    """Clamp the range to the text and expand it to word boundaries."""
    start = min(max(start, 0), len(content))
    end = min(end, len(content))
    while start and content[start - 1] not in ASCII_SPACE:
        start -= 1
    while end < len(content) and content[end] not in ASCII_SPACE:
        end += 1
    return start, end


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if not merged or start > merged[-1][1]:
            merged.append([start, end])
        merged[-1][1] = max(merged[-1][1], end)
    return merged


def _remove_repeats(
    doc_id: int | None, text: str, repeats: list[tuple[int, int, int]]
) -> dict:
    if not repeats:
        return dict(doc_id=doc_id, text=text, removed_words=0, spans=[], source_ids=[])
    byte_offsets = [
        offset
        for span in _merge_ranges((start, end) for start, end, _ in repeats)
        for offset in span
    ]
    content = text.encode()
    parts = [
        content[start:end]
        for start, end in zip([0, *byte_offsets], [*byte_offsets, len(content)])
    ]
    decoded = [part.decode(errors="replace") for part in parts]
    char_offsets = np.cumsum([len(part) for part in decoded]).tolist()
    return dict(
        doc_id=doc_id,
        text="".join(decoded[::2]),
        removed_words=sum(len(part.split()) for part in parts[1::2]),
        spans=list(zip(char_offsets[::2], char_offsets[1::2])),
        source_ids=_earliest_sources(repeats, len(content)),
    )


def _earliest_sources(repeats: list[tuple[int, int, int]], n_bytes: int) -> list[int]:
    """Return the ids of sources that cover at least one byte not covered by an earlier source."""
    uncovered = bytearray(b"\1") * n_bytes
    sources = set()
    for start, end, source_id in sorted(repeats, key=lambda repeat: repeat[2]):
        if uncovered.find(1, start, end) >= 0:
            uncovered[start:end] = bytes(end - start)
            sources.add(source_id)
    return sorted(sources)
