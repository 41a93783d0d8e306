from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loadlens.llm import queries
from loadlens.llm.components import connected_components
from loadlens.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    correlated_partitions,
    hamming_links,
    partition_keys,
)
from loadlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def within_hamming_distance(codes, distance):
    return (
        np.bitwise_count(codes.view(np.uint64)[:, None] ^ codes.view(np.uint64))
        <= distance
    )


def test_fingerprint_matches_bitwise_majority_vote():
    for _, text in [
        *make_edge_case_rows(),
        (0, "A tie Between two shingles"),
        (0, "ÉÉ stays upper"),
    ]:
        assert fingerprint((text or "").encode(), 4) == brute_force_simhash(text)


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 6)).cumsum(axis=2)
    valid_choices = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for code, actual in enumerate(allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            valid_choices,
            key=lambda choice: costs[range(3), code, np.add(choice, 1)].sum(),
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((3000, 4)) < 0.5, 16) ^ (rng.random((3000, 64)) < 0.2)
    ).astype(float)
    actual = correlated_partitions(bits.T @ bits / 3000, 4)
    assert sorted(map(sorted, actual)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_search_plan_skips_partition_with_hot_keys(spark):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2**42, 60_000) << 22 | rng.integers(0, 2, 60_000) * (
        2**22 - 1
    )
    plan = SearchPlan.fit(spark.createDataFrame(pa.table({"code": codes})), distance=4)
    thresholds = allocate_thresholds(
        [
            plan.costs(*item)
            for item in enumerate(partition_keys(codes[:100], plan.partitions))
        ]
    )
    assert sorted(plan.partitions[0]) == list(range(22)) and (thresholds[0] == -1).all()


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (3, 2), (6, 5), (0, 3)]
)
def test_hamming_link_components_match_brute_force(spark, distance, partitions):
    rng = np.random.default_rng(distance)
    centres = np.repeat(rng.random((150, 64)) < 0.5, [500] + [4] * 149, axis=0)
    codes = np.unique(
        np.packbits(centres ^ (rng.random(centres.shape) < 0.05)).view(np.int64)
    )
    codes_df = spark.createDataFrame(pa.table({"code": codes}))
    edges = hamming_links(codes_df, distance, partitions, list_size=16).toArrow()
    adjacency = np.eye(len(codes), dtype=bool)
    adjacency[
        np.searchsorted(codes, edges["node"]), np.searchsorted(codes, edges["other"])
    ] = True
    assert np.array_equal(
        find_connected_components(adjacency | adjacency.T),
        find_connected_components(within_hamming_distance(codes, distance)),
    )


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 150)),
        (100, 200),
        (7, 7),
        (300, 300),
    ]
    actual = connected_components(spark.createDataFrame(edges, "node long, other long"))
    assert sorted(actual.collect()) == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 150), 200]),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("original", 3000)
    duplicates = [
        (3, text),
        (4, text.upper()),
        (5, f"{text} and more"),
        (5, f"{text} and more"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(2, text), *duplicates, *make_edge_case_rows()])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        (2, text),
        *(row for row in make_edge_case_rows() if row[0] not in (1001, 1002)),
    }
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_handles_empty_table_and_null_ids(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    actual = near_duplicate_groups(
        documents(spark, [(None, "alone"), (None, "a pair"), (8, "A  pair")])
    )
    assert sort_rows(actual.drop("fingerprint").collect()) == sort_rows(
        [(None, None), (None, 8), (8, 8)]
    )


def test_sample_components_match_brute_force(spark, corpus_dir, corpus):
    ids = sorted(corpus)
    codes = np.array(
        [brute_force_simhash(corpus[doc_id]["text"]) for doc_id in ids], np.uint64
    )
    expected = zip(
        ids,
        (f"{code:016x}" for code in codes),
        (
            ids[label]
            for label in find_connected_components(within_hamming_distance(codes, 4))
        ),
    )
    assert sorted(queries.simhash_components(spark, corpus_dir).collect()) == list(
        expected
    )
