import random

import pyarrow as pa

from loadlens.llm.alignment import find_similar_passages
from loadlens.llm.compact_windows import PassageRule, WordBatch
from loadlens.llm.holders import EXCERPT_SCHEMA, repeats_among


def test_blocking_and_probing_cover_all_shared_words_found_by_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("loadlens.llm.holders._BLOCK_SIZE", 8)
    rng, rule = random.Random(0), PassageRule()
    texts = [
        " ".join(f"w{pos}" if rng.random() > 0.04 else f"x{pos}" for pos in range(120))
        for _ in range(80)
    ]
    rows = [
        dict(doc_id=doc_id, text_hash=0, offset=0, text=text)
        for doc_id, text in enumerate(texts)
    ]
    empty_spans_df = spark.createDataFrame(
        [], "doc_id long, text_hash long, start int, end int, source_id long"
    )
    with repeats_among(
        spark.createDataFrame(pa.Table.from_pylist(rows, EXCERPT_SCHEMA)),
        empty_spans_df,
        rule,
    ) as repeats_df:
        removed = {
            (row.doc_id, pos)
            for row in repeats_df.collect()
            for pos in range(row.start, row.end)
        }
    pairs = [
        (doc_id, source_id)
        for doc_id in range(len(texts))
        for source_id in range(doc_id)
    ]
    words, sources = (
        WordBatch.of(pa.array(texts[doc_id] for doc_id in side)) for side in zip(*pairs)
    )
    spans = words.spans
    source_positions = words.find_in(sources, rule.shingle_words)
    shared = set()
    similar = set()
    for first, last in zip(*find_similar_passages(words, sources, rule)):
        doc_id, offset = pairs[spans.rows[first]][0], words.offsets[spans.rows[first]]
        similar |= {
            (doc_id, pos - offset)
            for pos in range(spans.starts[first], spans.ends[last])
        }
        shared |= {
            (doc_id, spans.starts[pos] - offset)
            for pos in range(first, last - 3)
            if source_positions[pos] >= 0
        }
    assert shared and shared <= removed <= similar


def test_earlier_removed_span_in_excerpt_does_not_mask_later_duplicate(spark):
    prefix, passage = (
        " ".join(f"{letter}{pos:03}" for pos in range(size))
        for letter, size in (("a", 80), ("p", 200))
    )
    texts = [passage, f"{prefix} {passage}"]
    start = len(prefix) + 1
    rows = [
        dict(doc_id=doc_id, text_hash=0, offset=0, text=text)
        for doc_id, text in enumerate(texts)
    ]
    known_spans = [(1, 0, 0, 299, -1), (1, 0, start + 500, len(texts[1]), -1)]
    known_spans_df = spark.createDataFrame(
        known_spans, "doc_id long, text_hash long, start int, end int, source_id long"
    )
    with repeats_among(
        spark.createDataFrame(pa.Table.from_pylist(rows, EXCERPT_SCHEMA)),
        known_spans_df,
        PassageRule(),
    ) as repeats_df:
        assert repeats_df.filter("source_id = 0").collect() == [
            (1, 0, start, len(texts[1]), 0)
        ]
