import math
from dataclasses import replace
from itertools import zip_longest

import duckdb
import numpy as np
import pytest

from loadlens.llm import queries
from loadlens.llm.approximations import QuantizedVectors, refine_candidates
from loadlens.llm.queries_sql import BEST_INNER_PRODUCTS_SQL
from loadlens.llm.vector_search import (
    ApproximationFile,
    TwoPhaseSearch,
    build_approximation_file,
    find_nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
DISTANCES = {
    "inner_product": lambda a, b: -a * b,
    "euclidean": lambda a, b: (a - b) ** 2,
}


@pytest.mark.parametrize("metric", DISTANCES)
def test_distance_bounds_hold_and_prune_most_candidates(metric):
    vectors = np.random.default_rng(0).normal(size=(4000, 32))
    [(_, lower_bounds, upper_bounds)] = QuantizedVectors.of(
        np.arange(4000), vectors, bits=6
    ).scan(vectors[:10], metric)
    for query, lower, upper in zip(
        vectors[:10], lower_bounds, upper_bounds, strict=True
    ):
        exact = DISTANCES[metric](vectors, query).sum(axis=1)
        ids, _, read_count = refine_candidates(
            vectors, query, lower, math.inf, 10, metric
        )
        assert (lower <= exact).all() and (exact <= upper).all()
        assert ids.tolist() == np.argsort(exact)[:10].tolist() and read_count < 400


@pytest.mark.parametrize("metric", DISTANCES)
def test_block_search_matches_brute_force_with_ties_and_edge_cases(spark, metric):
    valid_vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (150, 5)).astype(float).tolist()
        )
    )
    valid_vectors |= dict.fromkeys(range(150, 230), valid_vectors[0]) | {
        230: [],
        231: [2.0],
        232: [1.0] * 9,
    }
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, valid_vectors[1]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_vectors.items(), (5, valid_vectors[5]), *invalid_rows],
            VECTOR_SCHEMA,
        )
    )
    actual = find_nearest_neighbours(
        build_approximation_file(vectors, bits=2, block_rows=50),
        vectors,
        7,
        metric,
        block_rows=100,
    )
    expected = []
    for query_id, query in valid_vectors.items():
        candidates = (
            (vec_id, zip_longest(query, vector, fillvalue=0))
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        )
        ranked = sorted(
            (sum(DISTANCES[metric](a, b) for a, b in pairs), vec_id)
            for vec_id, pairs in candidates
        )[:7]
        expected += [
            (query_id, rank, vec_id, dist if metric == "euclidean" else -dist)
            for rank, (dist, vec_id) in enumerate(ranked, 1)
        ]
    assert sorted(actual.collect()) == expected


def test_stored_index_prunes_most_blocks_using_only_quantized_vectors(spark, tmp_path):
    matrix = np.random.default_rng(2).integers(-50, 51, (6000, 8))
    vectors = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, embedding array<int>"
    )
    build_approximation_file(vectors, str(tmp_path / "file"), bits=5, block_rows=60)
    index = ApproximationFile.open(spark, str(tmp_path / "file"))
    query_vectors = vectors.filter("vec_id < 40")
    quantized_index = replace(index, blocks=index.blocks.drop("vectors"))
    candidate_blocks = TwoPhaseSearch(
        3, "inner_product", exclude_own=False, block_rows=16
    ).visits(quantized_index, query_vectors)
    assert index.n_blocks == 100 and candidate_blocks.count() < 40 * 10
    scores = matrix[:40] @ matrix.T
    top_ids = np.argsort(-scores, kind="stable")[:, :3]
    expected = [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_ids)
    ]
    assert (
        sorted(
            find_nearest_neighbours(
                index, query_vectors, 3, exclude_own=False, block_rows=2
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 2.0), (1, 1, 0, 2.0)])]
)
def test_handles_fewer_than_k_vectors(spark, count, expected):
    vectors = spark.createDataFrame(
        [(n, [n + 1.0]) for n in range(count)], VECTOR_SCHEMA
    )
    assert (
        sorted(
            find_nearest_neighbours(
                build_approximation_file(vectors), vectors, 20
            ).collect()
        )
        == expected
    )


def test_sample_matches_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(BEST_INNER_PRODUCTS_SQL).fetchall())
    assert (
        sorted(queries.best_inner_products(spark, corpus_dir).collect())
        == expected
        != []
    )
