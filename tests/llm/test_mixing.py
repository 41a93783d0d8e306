from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from loadlens.llm import queries
from loadlens.llm.mixing import (
    cycling_weights,
    plan_mixes,
    allocate_budget,
    compute_corpus_stats,
)
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

ROWS = [
    (n, "w " * (1 + n % 17), None, ["hot", "hot", "hot", "b", None][n % 5])
    for n in range(12_000)
]


def test_allocate_budget_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 140, "c": 850, "d": 0, "e": 5}
    weights = {"a": 3, "b": 2, "c": 2, "d": 1}
    assert allocate_budget(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 420,
        "c": 550,
        "d": 0,
        "e": 0,
    }
    with pytest.raises(ValueError):
        allocate_budget(sizes, {"a": -1}, 1000, 3)


def test_thresholds_match_sort_based_reference_and_samples_nest_across_budgets(spark):
    stats = compute_corpus_stats(documents(spark, ROWS))
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    mixes = plan_mixes(stats, {"hot": 1, "b": 2, None: 4}, shares=[0.1, 0.5, 1.0])
    reports = [mix.report(stats).orderBy(sampling_hash).collect() for mix in mixes]
    for report in reports:
        for source in stats.source_sizes:
            source_rows = [row for row in report if row.source == source]
            cumulative_sizes = accumulate(
                [row.size for row in source_rows] * 3, initial=0
            )
            assert sum(row.taken for row in source_rows) == min(
                cumulative_sizes,
                key=lambda size: (abs(size - source_rows[0].target), -size),
            )
    assert all(
        small.copies <= medium.copies <= large.copies <= 3
        for small, medium, large in zip(*reports)
    )


def test_applying_mix_upsamples_and_downsamples_whole_rows(spark):
    rows = [
        *ROWS[:300],
        *((doc_id, text, None, "odd") for doc_id, text in make_edge_case_rows()),
        (5000, "", None, "void"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    stats = compute_corpus_stats(docs_df)
    assert list(stats.source_sizes) == ["b", "hot", "odd", "void", None]
    [mix] = plan_mixes(stats, cycling_weights(stats))
    mixed_df = mix.apply(docs_df.repartition(3))
    report = mix.report(stats).collect()
    assert mixed_df.columns == docs_df.columns and len(report) == len(rows)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in report for _ in range(r.copies)
    )
    assert [(row.size, row.taken) for row in report if row.doc_id in (1000, 5000)] == [
        (0, 0),
        (0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    stats = compute_corpus_stats(empty_df := documents(spark, []))
    [mix] = plan_mixes(stats, {})
    assert mix.apply(empty_df).collect() == mix.report(stats).collect() == []


def test_sample_source_sizes_are_within_half_a_document_of_targets(
    spark, corpus_dir, corpus
):
    report = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in report} == {
        doc_id: len(doc["text"].split()) for doc_id, doc in corpus.items()
    }
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in report))
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
