"""Compare passages with all earlier documents that share their signature, when the earliest one did not match.

A self-join on signature would be quadratic in the number of documents that share a boilerplate line. Their excerpts
are indexed by shingle instead, which prunes only pairs that cannot be similar:

1. A duplicate passage must lie in a segment where most shingles also occur in an earlier document.
2. Each segment gets probes: shingles, as rare as possible, such that every possible source contains at least one.
3. Similar excerpts are grouped into salted blocks, and a segment is scored against a whole block at once.
4. Each pass compares a segment with more of the blocks that contain its probes, until its shared shingles are all
   marked for removal or no blocks remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from loadlens.execution import staged
from loadlens.llm.alignment import (
    TextPair,
    HashedText,
    find_dense_segments,
    has_enough_distinct_shingles,
)
from loadlens.llm.arrays import (
    change_mask,
    first_indices,
    ngram_hashes,
    to_list_array,
    counts_to_offsets,
    counts_to_run_ids,
    slice_batches_by_bytes,
)
from loadlens.llm.compact_windows import PassageRule, WordBatch
from loadlens.llm.parcels import (
    PACKED_SCHEMA,
    estimate_bucket_count,
    pack_records,
    unpack_records,
)
from loadlens.llm.workers import Batches, map_batches, distribute_library

EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "offset": pa.int32(),
        "text": pa.binary(),
    }
)

_CUTS = pa.list_(pa.list_(pa.int32()))
_KEYS = pa.list_(pa.int64())
# ``seen`` holds the document frequency of the shingle starting at each word, or 0 if no earlier document contains it.
_SEGMENT_SCHEMA = pa.schema(
    [*EXCERPT_SCHEMA, ("cuts", _CUTS), ("seen", pa.binary()), ("probes", _KEYS)]
)
_INDEXED_EXCERPT_SCHEMA = pa.schema(
    [
        *EXCERPT_SCHEMA,
        *{"key": pa.int64(), "holders": pa.int64(), "shared": _KEYS}.items(),
        ("stretches", pa.list_(pa.struct(_SEGMENT_SCHEMA))),
    ]
)
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("key", "u8"), ("first_id", "i8"), ("holders", "i8"), ("home", "i4")]
)
_RANGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
    }
)
# Similar excerpts get one salt per _BLOCK_SIZE rows. Each pass widens the salt range by a factor of _SALT_GROWTH.
_BLOCK_SIZE = 256
_SALT_GROWTH = 32
# Up to this document frequency, comparing with every candidate is cheaper than searching for rarer probes.
_LOW_DOC_FREQUENCY = 4


@contextmanager
def repeats_among(
    excerpts: DataFrame, found: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Yield the ranges in ``found`` plus any further ranges duplicated from earlier excerpts, in the same schema."""
    with ExitStack() as stack:
        indexed = stack.enter_context(
            staged(
                _index_excerpts(_with_removed_ranges(excerpts, found), excerpts, rule)
            )
        )
        segments, new_ranges, salt_start, salt_stop = (
            indexed.select(inline("stretches")),
            found.limit(0),
            0,
            1,
        )
        while not segments.isEmpty():
            sources = indexed.where(f"salt >= {salt_start}")
            candidates = stack.enter_context(
                staged(_with_candidate_blocks(segments, sources, salt_stop))
            )
            verified = _verify_segments(
                candidates, sources.where(f"salt < {salt_stop}"), rule
            )
            new_ranges = new_ranges.union(stack.enter_context(staged(verified)))
            if (pending := candidates.where("has_more")).isEmpty():
                break
            pending = _with_removed_ranges(
                pending.select(*EXCERPT_SCHEMA.names, "seen"), found.union(new_ranges)
            )
            segments, salt_start, salt_stop = (
                stack.enter_context(staged(_narrow_segments(pending, rule))),
                salt_stop,
                salt_stop * _SALT_GROWTH,
            )
        yield found.union(
            new_ranges.groupBy("doc_id", "text_hash", "start", "end").agg(
                F.min("source_id")
            )
        )


def _with_removed_ranges(excerpts: DataFrame, found: DataFrame) -> DataFrame:
    removed_ranges = found.groupBy("doc_id", "text_hash").agg(
        collect_set(array("start", "end")).alias("cuts")
    )
    overlapping = expr(
        "filter(cuts, cut -> cut[1] > offset and cut[0] < offset + length(text))"
    )
    return excerpts.join(removed_ranges, ["doc_id", "text_hash"], "left").withColumn(
        "cuts", overlapping
    )


def _index_excerpts(
    excerpts_with_ranges: DataFrame, excerpts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return excerpts that have ``shared`` shingles, with their segments (``stretches``), ``block`` and ``salt``.

    Each bucket of excerpts emits one partial count per shingle for global aggregation, and receives the totals for
    its shared shingles. The blocking key is a MinHash weighted towards common shingles.
    """
    num_buckets = estimate_bucket_count(excerpts)
    block_size = _BLOCK_SIZE

    def count_shingles(bucket: pa.Table) -> pa.Table:
        words = WordBatch.of(bucket["text"].combine_chunks())
        starts, keys = words.grams(rule.shingle_words)
        rows = words.spans.rows[starts]
        order = (row_keys := keys + rows.view(np.uint64)).argsort()
        distinct = order[change_mask(row_keys[order])]
        counts = np.empty(len(distinct), _SHINGLE_COUNT_DTYPE)
        counts["key"], counts["first_id"] = (
            keys[distinct],
            bucket["doc_id"].to_numpy()[rows[distinct]],
        )
        counts["holders"], counts["home"] = 1, bucket["lot"][0].as_py()
        counts = _aggregate_shingle_counts(counts)
        counts = counts.compress(change_mask(counts["key"]))
        return pa.table(pack_records(counts, counts["key"] % np.uint64(num_buckets)))

    def merge_counts(packed: pa.Table) -> pa.Table:
        totals = _aggregate_shingle_counts(unpack_records(packed, _SHINGLE_COUNT_DTYPE))
        totals = totals.compress(totals["holders"] > 1)
        return pa.table(pack_records(totals, totals["home"]))

    def index_bucket(bucket: pa.Table, packed: pa.Table) -> pa.Table:
        totals = unpack_records(packed, _SHINGLE_COUNT_DTYPE)
        indexed_batches = []
        for batch in slice_batches_by_bytes(bucket.combine_chunks().to_batches()):
            words = WordBatch.of(batch["text"])
            starts, keys = words.grams(rule.shingle_words)
            key_indices = first_indices(keys, totals["key"].copy())
            shared = totals.take(key_indices[key_indices >= 0])
            starts = starts[key_indices >= 0]
            keys = shared["key"].view(np.int64)
            doc_freqs = shared["holders"]
            rows = words.spans.rows[starts]
            seen_freqs = np.zeros(len(words.hashes), np.int64)
            seen_freqs[starts] = doc_freqs * (
                shared["first_id"] < batch["doc_id"].to_numpy()[rows]
            )
            segment_rows, segments = _remaining_segments(batch, words, seen_freqs, rule)
            bounds = np.append(np.flatnonzero(change_mask(rows)), len(rows))
            weighted_hashes, shared_rows = (keys % 2**32 + 1) / np.minimum(
                doc_freqs, block_size
            ), rows[bounds[:-1]]
            min_indices = [
                first + weighted_hashes[first:stop].argmin()
                for first, stop in pairwise(bounds)
            ]
            segments_by_row = to_list_array(
                segment_rows.searchsorted([*shared_rows, len(batch)]),
                segments.to_struct_array(),
            )
            columns = [
                keys[min_indices],
                doc_freqs[min_indices],
                to_list_array(bounds, keys),
                segments_by_row,
            ]
            indexed_batches.append(
                pa.record_batch(
                    batch.select(EXCERPT_SCHEMA.names).take(shared_rows).columns
                    + columns,
                    _INDEXED_EXCERPT_SCHEMA,
                )
            )
        return pa.Table.from_batches(indexed_batches, _INDEXED_EXCERPT_SCHEMA)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.withColumn(
            "lot", expr(f"int(pmod(xxhash64(offset, doc_id), {num_buckets}))")
        ).groupBy("lot")

    distribute_library(excerpts.sparkSession)
    partial_counts = group_by_bucket(excerpts.toDF(*excerpts.columns)).applyInArrow(
        count_shingles, PACKED_SCHEMA
    )
    totals = partial_counts.groupBy("lot").applyInArrow(merge_counts, PACKED_SCHEMA)
    indexed = (
        group_by_bucket(excerpts_with_ranges)
        .cogroup(totals.groupBy("lot"))
        .applyInArrow(index_bucket, from_arrow_schema(_INDEXED_EXCERPT_SCHEMA))
    )
    salted = indexed.withColumn(
        "salt", expr(f"pmod(xxhash64(doc_id, offset), ceil(holders / {block_size}))")
    )
    return salted.selectExpr("* except (key, holders)", "xxhash64(key, salt) as block")


def _aggregate_shingle_counts(counts: np.ndarray) -> np.ndarray:
    """Sort the records by key and set each one's document frequency and earliest id to the aggregate for its key."""
    counts = counts.take(counts["key"].copy().argsort())
    is_group_start = change_mask(counts["key"])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1
    counts["holders"] = np.add.reduceat(counts["holders"], group_starts)[group_ids]
    counts["first_id"] = np.minimum.reduceat(counts["first_id"], group_starts)[
        group_ids
    ]
    return counts


def _narrow_segments(segments: DataFrame, rule: PassageRule) -> DataFrame:
    def narrow_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            seen_freqs = np.frombuffer(b"".join(batch["seen"].to_pylist()), np.int64)
            yield _remaining_segments(
                batch, WordBatch.of(batch["text"]), seen_freqs, rule
            )[1]

    return map_batches(
        segments, narrow_batches, from_arrow_schema(_SEGMENT_SCHEMA).toDDL()
    )


def _remaining_segments(
    excerpts: pa.RecordBatch,
    words: WordBatch,
    seen_freqs: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return ``(row indices, segments)`` for the parts of excerpts that may contain an undetected duplicate."""
    tail = rule.shingle_words - 1
    edit_margin = math.ceil(rule.tokens * (1 / rule.similarity - 1))
    spans = words.spans
    shared = np.flatnonzero(seen_freqs)
    shingles = ngram_hashes(words.hashes, rule.shingle_words)
    remaining = _remaining_shingle_mask(_removed_word_mask(excerpts, words), rule) & (
        seen_freqs[: len(shingles)] > 0
    )
    bounds = spans.rows.searchsorted(np.arange(len(excerpts) + 1))
    rows = []
    segments = []
    for first, last in zip(*find_dense_segments(shared, spans.rows[shared], rule)):
        if not remaining[first : last + 1].any():
            continue
        row = spans.rows[first]
        low = max(first - edit_margin, bounds[row])
        high = min(last + 1 + edit_margin, bounds[row + 1] - tail)
        target_mask = np.zeros(high - low, bool)
        target_mask[first - low : last + 1 - low] = remaining[first : last + 1]
        if len(
            probes := _select_probes(
                shingles[low:high], seen_freqs[low:high], target_mask, rule
            )
        ):
            start = spans.starts[low] - words.offsets[row]
            end = spans.ends[high + tail - 1] - words.offsets[row]
            segment_freqs = np.zeros(high + tail - low, np.int64)
            segment_freqs[: high - low] = seen_freqs[low:high]
            segment = {
                name: excerpts[name][row].as_py()
                for name in (*EXCERPT_SCHEMA.names, "cuts")
            }
            segment.update(
                offset=segment["offset"] + start, text=segment["text"][start:end]
            )
            segments.append(
                dict(
                    segment, seen=segment_freqs.tobytes(), probes=probes.view(np.int64)
                )
            )
            rows.append(row)
    return np.array(rows, np.int64), pa.RecordBatch.from_pylist(
        segments, _SEGMENT_SCHEMA
    )


def _removed_word_mask(excerpts: pa.RecordBatch, words: WordBatch) -> np.ndarray:
    rows = counts_to_run_ids(excerpts["cuts"].value_lengths().fill_null(0).to_numpy())
    ranges = (
        excerpts["cuts"].flatten().flatten().to_numpy().reshape(-1, 2).T
        - excerpts["offset"].to_numpy()[rows]
    )
    bounds = words.spans.starts.searchsorted(
        ranges.clip(0, np.diff(words.offsets)[rows]) + words.offsets[rows]
    )
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(words.hashes) + 1) for indices in bounds
    )
    return (start_counts - end_counts)[:-1].cumsum() > 0


def _remaining_shingle_mask(removed_words: np.ndarray, rule: PassageRule) -> np.ndarray:
    remaining_before = counts_to_offsets(~removed_words)
    return (
        remaining_before[rule.shingle_words :] > remaining_before[: -rule.shingle_words]
    )


def _select_probes(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    remaining: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Select a segment's shingles to look up, so that any duplicate covering a remaining shingle contains one of them.

    A valid set is any number of the rarest shingles, plus the remaining shingles that could be part of a duplicate
    without those. Of the sets tried, the one with the lowest total document frequency is returned.
    """
    remaining = remaining & has_enough_distinct_shingles(doc_freqs > 0, shingles, rule)
    if doc_freqs[remaining].max(initial=0) <= _LOW_DOC_FREQUENCY:
        return np.unique(shingles[remaining])
    keys, first_positions, key_indices = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    costs = doc_freqs[first_positions]
    best = np.bincount(key_indices, remaining) > 0
    num_rarest = 1
    by_rarity = np.lexsort((first_positions, costs))[np.count_nonzero(costs == 0) :]
    while costs[by_rarity[:num_rarest]].sum() < costs[best].sum():
        probes = np.zeros(len(keys), bool)
        probes[by_rarity[:num_rarest]] = True
        is_unprobed = (doc_freqs > 0) & ~probes[key_indices]
        unprobed = np.flatnonzero(is_unprobed)
        needs_probe = remaining & has_enough_distinct_shingles(
            is_unprobed, shingles, rule
        )
        for first, last in zip(
            *find_dense_segments(unprobed, np.zeros_like(unprobed), rule)
        ):
            probes[key_indices[first : last + 1][needs_probe[first : last + 1]]] = True
        best = min(best, probes, key=lambda mask: costs[mask].sum())
        num_rarest += 1 + num_rarest // 4
    return keys[best]


def _with_candidate_blocks(
    segments: DataFrame, sources: DataFrame, salt_stop: int
) -> DataFrame:
    """Add the ``blocks`` with a salt below ``salt_stop`` in which an earlier document contains a segment's probe.

    ``has_more`` is true if there are also matching blocks with higher salts. Segments with no match are dropped.
    """
    probes = segments.selectExpr("doc_id", "offset", "explode(probes) as key")
    postings = (
        sources.selectExpr("doc_id", "block", "salt", "explode(shared) as key")
        .join(probes.select("key").distinct().hint("shuffle_hash"), "key")
        .groupBy("key", expr(f"if(salt < {salt_stop}, block, null) as block"))
        .agg(F.min("doc_id").alias("first_id"))
    )
    hits_by_segment = (
        probes.join(postings, "key")
        .where("first_id < doc_id")
        .groupBy("doc_id", "offset")
    )
    blocks = hits_by_segment.agg(
        expr("collect_set(block) as blocks"), expr("any(block is null) as has_more")
    )
    return segments.join(blocks, ["doc_id", "offset"])


def _verify_segments(
    candidates: DataFrame, sources: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the duplicate ranges found by comparing candidate segments with the sources in their blocks.

    Each task holds one block's sources in memory at a time and streams that block's candidates against them.
    """

    def find_ranges(
        segments: pa.RecordBatch, source_indexes: list[_SourceIndex]
    ) -> Iterator[dict]:
        words = WordBatch.of(segments["text"])
        removed = _removed_word_mask(segments, words)
        rows = segments.select(["doc_id", "text_hash", "offset"]).to_pylist()
        texts = HashedText.each(words, np.arange(len(rows)), rule)
        for row, text, batch_offset, probes in zip(
            rows, texts, words.offsets, segments["probes"]
        ):
            word_slice = slice(text.offset, text.offset + len(text.words))
            shift = row["offset"] - batch_offset
            keys = probes.values.to_numpy().view(np.uint64)
            for source_index in source_indexes:
                for first, last, source_id in source_index.cut_from(
                    text, row["doc_id"], keys, removed[word_slice]
                ):
                    start = words.spans.starts[word_slice][first] + shift
                    end = words.spans.ends[word_slice][last] + shift
                    yield dict(row, start=start, end=end, source_id=source_id)

    def verify_batches(batches: Batches) -> Batches:
        current_block, unindexed, source_indexes = None, [], []
        for batch in slice_batches_by_bytes(batches):
            block_ids = batch["block"].to_numpy()
            is_candidate = np.asarray(batch["visiting"])
            group_starts = np.flatnonzero(
                change_mask(block_ids) | change_mask(is_candidate)
            )
            ranges = []
            for first, stop in zip(group_starts, [*group_starts[1:], len(batch)]):
                if block_ids[first] != current_block:
                    current_block, unindexed, source_indexes = block_ids[first], [], []
                if is_candidate[first]:
                    source_indexes, unindexed = (
                        source_indexes
                        + [_SourceIndex(chunk, rule) for chunk in unindexed],
                        [],
                    )
                    ranges += find_ranges(
                        batch.slice(first, stop - first), source_indexes
                    )
                else:
                    unindexed.append(batch.slice(first, stop - first))
            yield pa.RecordBatch.from_pylist(ranges, _RANGE_SCHEMA)

    combined = candidates.selectExpr(
        "explode(blocks) as block",
        *EXCERPT_SCHEMA.names,
        "cuts",
        "probes",
        "true as visiting",
    ).union(
        sources.selectExpr(
            "block",
            *EXCERPT_SCHEMA.names,
            "null as cuts",
            "null as probes",
            "false as visiting",
        )
    )
    sorted_rows = combined.repartition("block").sortWithinPartitions(
        "block", "visiting", "doc_id", "offset"
    )
    return map_batches(
        sorted_rows, verify_batches, from_arrow_schema(_RANGE_SCHEMA).toDDL()
    )


class _SourceIndex:
    """Inverted index from each shingle to its first and last position in every excerpt that contains it."""

    def __init__(self, excerpts: pa.RecordBatch, rule: PassageRule) -> None:
        words = WordBatch.of(excerpts["text"])
        self._rule = rule
        self._doc_ids = excerpts["doc_id"].to_numpy()
        self._texts = list(HashedText.each(words, np.arange(len(excerpts)), rule))
        starts, keys = words.grams(rule.shingle_words)
        order = np.argsort(keys, kind="stable")
        starts, keys, rows = starts[order], keys[order], words.spans.rows[starts[order]]
        is_first = change_mask(keys) | change_mask(rows)
        positions = starts - np.array([text.offset for text in self._texts])[rows]
        self._rows, key_starts = rows[is_first], np.flatnonzero(
            change_mask(keys := keys[is_first])
        )
        self._keys = keys[key_starts]
        self._bounds = np.append(key_starts, len(keys))
        self._places = np.stack([positions[is_first], positions[np.roll(is_first, -1)]])

    def cut_from(
        self, text: HashedText, doc_id: int, probes: np.ndarray, removed: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(first word, last word, source id)`` for each duplicate that covers words not yet removed.

        Updates the ``removed`` mask in place.
        """
        rule = self._rule
        remaining = _remaining_shingle_mask(removed, self._rule)
        rows, positions = self._holding(text, doc_id, probes, remaining)
        if not len(rows):
            return
        scores = _boundary_scores(positions, rule)
        candidates = np.flatnonzero(_may_remove_more(scores, remaining, rule))
        while len(candidates):
            row = rows[candidates[0]]
            source_positions = positions[0, candidates[0]]
            candidates = candidates[1:]
            pair = TextPair(text, self._texts[row], rule)
            shared = np.flatnonzero(source_positions >= 0)
            for first, last in zip(
                *find_dense_segments(shared, np.zeros_like(shared), rule)
            ):
                if not (remaining & (source_positions >= 0))[first : last + 1].any():
                    continue
                for start, stop in pair.repeats(
                    (first, last + 1),
                    (source_positions[first], source_positions[last] + 1),
                    removed,
                ):
                    if not (
                        passage := removed[start : stop + rule.shingle_words - 1]
                    ).all():
                        passage[:] = True
                        remaining = _remaining_shingle_mask(removed, rule)
                        candidates = candidates[
                            _may_remove_more(scores[:, candidates], remaining, rule)
                        ]
                        yield start, start + len(passage) - 1, self._doc_ids[row]

    def _holding(
        self, text: HashedText, doc_id: int, probes: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find earlier sources that contain a probe and share enough shingles with ``text``.

        Returns their row indices, and each shingle's first and last position in each source (-1 if absent).
        """
        (shingle_indices, postings), num_sources = self._entries(text.shingles), len(
            self._texts
        )
        source_rows = self._rows[postings]
        probed_rows = self._rows[self._entries(probes)[1]]
        has_min_overlap = np.bincount(source_rows, minlength=num_sources) >= int(
            self._rule.similarity * self._rule.core_tokens
        )
        is_candidate = (
            has_min_overlap
            & (self._doc_ids < doc_id)
            & (np.bincount(probed_rows, minlength=num_sources) > 0)
        )
        rows = np.flatnonzero(is_candidate)
        positions = np.full((2, len(rows), len(remaining)), -1, np.int32)
        if not len(rows):
            return rows, positions
        selected = np.flatnonzero(is_candidate[source_rows])
        positions[
            :,
            (is_candidate.cumsum() - 1)[source_rows[selected]],
            shingle_indices[selected],
        ] = self._places.take(postings[selected], axis=1)
        covers_remaining = (
            has_enough_distinct_shingles(positions[0] >= 0, text.shingles, self._rule)
            & remaining
        ).any(axis=1)
        return rows[covers_remaining], positions[:, covers_remaining]

    def _entries(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``shingles`` and the posting index for every matching (shingle, source) pair."""
        key_indices = np.minimum(self._keys.searchsorted(shingles), len(self._keys) - 1)
        matched = np.flatnonzero(self._keys[key_indices] == shingles)
        starts = self._bounds[key_indices[matched]]
        stops = self._bounds[key_indices[matched] + 1]
        offsets = counts_to_offsets(counts := stops - starts)
        return matched.repeat(counts), np.arange(offsets[-1]) + (
            starts - offsets[:-1]
        ).repeat(counts)


def _boundary_scores(positions: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Return the scores for ending and starting a passage at each shingle, per source. Unshared shingles are NaN.

    A duplicate's end score cannot be lower than its start score. For a recurring shingle, the position that gives the
    shortest source span is used.
    """
    is_shared = positions[0] >= 0
    counts = is_shared.cumsum(axis=1, dtype=np.int32)
    text_scores = np.where(
        is_shared,
        counts - rule.similarity * (np.arange(is_shared.shape[1]) - counts),
        np.nan,
    )
    return text_scores - rule.similarity * positions


def _may_remove_more(
    scores: np.ndarray, remaining: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return whether each source's score does not drop across some passage that shares a remaining shingle.

    A passage below the minimum length must also gain enough to offset the edited ends needed to reach that length.
    """
    (end_scores, start_scores), min_gain = scores, rule.similarity - 1.001
    positions = np.arange(len(remaining), dtype=np.int32)
    last_remaining = np.maximum.accumulate(
        np.where(remaining & ~np.isnan(end_scores), positions, -1), axis=1
    )
    latest_start = np.minimum(last_remaining, positions - rule.tokens + 1)
    min_start_scores = np.take_along_axis(
        np.fmin.accumulate(start_scores, axis=1), np.maximum(latest_start, 0), axis=1
    )
    may_match = (latest_start >= 0) & (end_scores - min_start_scores >= min_gain)
    for size in range(max(rule.core_tokens, 1), min(rule.tokens, len(remaining) + 1)):
        first = slice(len(remaining) - size + 1)
        last = slice(size - 1, None)
        meets_threshold = end_scores[:, last] - start_scores[
            :, first
        ] >= min_gain + rule.similarity * (rule.tokens - size)
        may_match[:, last] |= meets_threshold & (
            last_remaining[:, last] >= positions[first]
        )
    return may_match.any(axis=1)
