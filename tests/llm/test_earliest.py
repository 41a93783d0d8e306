import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm.earliest import (
    LeaderCache,
    link_packed_to_earliest,
    link_to_earliest,
    pack_occurrences,
)
from loadlens.llm.workers import distribute_library


def make_occurrence_table(keys, doc_ids, tasks, batches):
    record_batches = []
    for task_indices in np.array_split(np.arange(len(keys)), tasks):
        cache = LeaderCache()
        for idx in np.array_split(task_indices, batches):
            record_batches.append(
                pa.record_batch(
                    cache.places(keys[idx], doc_ids[idx], idx, np.ones_like(idx))
                )
            )
    return pa.Table.from_batches(record_batches)


@pytest.mark.parametrize("memory", [5, 10_000])
def test_occurrences_link_to_earliest_regardless_of_cache_size(
    spark, monkeypatch, memory
):
    monkeypatch.setattr("loadlens.llm.earliest._MAX_LEADERS", memory)
    rng = np.random.default_rng(0)
    keys = rng.zipf(1.4, 3000).astype(np.uint64)
    doc_ids = rng.integers(0, 500, 3000)
    earliest_by_key, expected = {}, []
    for doc_id, start, key in sorted(zip(doc_ids.tolist(), range(3000), keys.tolist())):
        if earliest_by_key.setdefault(key, (doc_id, start)) != (doc_id, start):
            expected.append((doc_id, start, *earliest_by_key[key]))
    links_df = link_to_earliest(
        spark.createDataFrame(make_occurrence_table(keys, doc_ids, tasks=3, batches=20))
    )
    assert (
        sorted(
            links_df.select("doc_id", "start", "source_id", "source_start").collect()
        )
        == expected
    )


def test_hot_key_has_few_leaders_per_task():
    doc_ids = np.random.default_rng(0).permutation(10_000)
    occurrences = make_occurrence_table(
        np.zeros(10_000, np.uint64), doc_ids, tasks=1, batches=500
    )
    assert occurrences["leader_id"].null_count < 15


def test_packing_emits_one_row_per_task_and_bucket_and_preserves_links(spark):
    rng, packed_batches = np.random.default_rng(0), []
    keys = rng.zipf(1.4, 3000).astype(np.uint64)
    doc_ids = rng.integers(-250, 250, 3000)
    for task_indices in np.array_split(np.arange(3000), 3):
        cache = LeaderCache()
        occurrences = [
            cache.places(keys[idx], doc_ids[idx], idx, np.ones_like(idx))
            for idx in np.array_split(task_indices, 20)
        ]
        packed_batches += pack_occurrences(occurrences, lots=7)
    assert sum(map(len, packed_batches)) == 3 * 7
    distribute_library(spark)
    actual_df = link_packed_to_earliest(
        spark.createDataFrame(pa.Table.from_batches(packed_batches))
    )
    expected_df = link_to_earliest(
        spark.createDataFrame(make_occurrence_table(keys, doc_ids, tasks=3, batches=20))
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
