"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

The index is a Parquet table of blocks, with the quantised cells in one column and the exact vectors in another.

1. Filter: batches of queries scan only the cells, which give a lower and an upper bound on every distance. The kth
   smallest upper bound across the index is a query's distance threshold.
2. Refine: a query reads only the blocks with a lower bound within its threshold, usually a small multiple of k
   regardless of index size. It evaluates their exact vectors in lower-bound order until its top k are final.

Each task holds a bounded number of queries and blocks at a time. Hot blocks are replicated across tasks, and a
block emits at most k rows per query even if it contains many identical vectors.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loadlens.execution import checkpoint, core_count, ensure_shared_dir, staged
from loadlens.llm.approximations import QuantizedVectors, Metric, refine_candidates
from loadlens.llm.arrays import to_list_array, counts_to_offsets
from loadlens.llm.workers import distribute_library
from loadlens.operators.groups import join_summary
from loadlens.storage import files

_BLOCK_SCHEMA = "block int, integral boolean, cells binary, vectors binary"
_BOUNDS_SCHEMA = (
    "vec_id long, uppers array<double>, blocks array<int>, lowers array<double>"
)
# Each row is megabytes in size, so Parquet must check the row group size after every row.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_MAX_BLOCKS_PER_GROUP = 64
_UNLIMITED = np.finfo(np.float64).max


@dataclass(frozen=True)
class ApproximationFile:
    """A vector index with ``cells`` and ``vectors`` for each ``block``. Integer vectors get exact integer scores."""

    blocks: DataFrame
    n_blocks: int
    integral: bool

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ApproximationFile:
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        return cls(
            blocks,
            *blocks.selectExpr("count(*)", "every(integral) is not false").first(),
        )


def build_approximation_file(
    vectors: DataFrame, path: str | None = None, bits: int = 6, block_rows: int = 8192
) -> ApproximationFile:
    """Build an index over ``vec_id`` and ``embedding``, quantised to ``bits`` per dimension.

    The index is written to ``path``, which must be on shared storage, or to a new directory by default.

    Null ids, null vectors and vectors with a null or non-finite component are dropped, both here and in queries.
    Duplicate ids keep their smallest vector, and shorter vectors are zero-padded. Other columns are ignored. Empty
    input produces an empty index.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    spark = vectors.sparkSession
    integral = _is_integral(vectors)

    def quantise_block(table: pa.Table) -> pa.Table:
        ids, matrix = _ids_and_matrix(table.sort_by("vec_id"))
        cell_bytes = _serialize_arrays(**vars(QuantizedVectors.of(ids, matrix, bits)))
        vector_bytes = _serialize_arrays(vectors=matrix)
        return pa.table(
            {
                "block": table["block"][:1],
                "integral": [integral],
                "cells": [cell_bytes],
                "vectors": [vector_bytes],
            }
        )

    distribute_library(spark)
    path = path or files.make_unique_path(ensure_shared_dir(spark), "approximations")
    bucketed = _filter_valid_vectors(vectors).withColumn(
        "block", _hash_bucket(lit(max(math.ceil(vectors.count() / block_rows), 1)))
    )
    bucketed.groupBy("block").applyInArrow(quantise_block, _BLOCK_SCHEMA).write.options(
        **_ROW_GROUP_OPTIONS
    ).parquet(path)
    return ApproximationFile.open(spark, path)


def find_nearest_neighbours(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_own: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product (descending) or the squared distance (ascending). Ties go to the smaller id.
    """
    search = TwoPhaseSearch(k, metric, exclude_own, block_rows)
    valid_queries = checkpoint(_filter_valid_vectors(queries))
    candidates = search.read(index, valid_queries, search.visits(index, valid_queries))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    score = -col("distance") if metric == "inner_product" else col("distance")
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).filter(col("rank") <= k)


@dataclass(frozen=True)
class TwoPhaseSearch:
    """Filter-and-refine search over batches of about ``block_rows`` queries. Query ids must be unique."""

    k: int
    metric: Metric
    exclude_own: bool
    block_rows: int

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in ("inner_product", "euclidean"):
            raise ValueError(
                "k must be positive, and the metric 'inner_product' or 'euclidean'"
            )

    def visits(self, index: ApproximationFile, queries: DataFrame) -> DataFrame:
        """Return one row per query (``vec_id``) and candidate ``block``, with the query's distance ``limit``."""
        with staged(self._bounds(index, queries)) as bounds:
            upper_bounds = bounds.select("vec_id", explode("uppers").alias("limit"))
            ranked = upper_bounds.withColumn(
                "rank", row_number().over(Window.partitionBy("vec_id").orderBy("limit"))
            )
            lower_bounds = bounds.selectExpr(
                "vec_id", "inline(arrays_zip(blocks, lowers)) as (block, lower)"
            )
            candidate_blocks = lower_bounds.join(
                ranked.filter(col("rank") == self.k), "vec_id"
            ).filter(col("lower") <= col("limit"))
            return checkpoint(candidate_blocks.select("vec_id", "limit", "block"))

    def read(
        self, index: ApproximationFile, queries: DataFrame, candidate_blocks: DataFrame
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and exact ``distance`` for up to k vectors per query and candidate block."""
        distribute_library(queries.sparkSession)
        salt_counts = candidate_blocks.groupBy("block").agg(
            expr(f"int(ceil(count(*) / {self.block_rows})) as parts")
        )
        block_queries = join_summary(candidate_blocks, salt_counts, ["block"]).join(
            queries, "vec_id"
        )
        block_queries = block_queries.select(
            "block",
            _hash_bucket(col("parts")).alias("part"),
            "vec_id",
            "embedding",
            "limit",
        )
        blocks = join_summary(index.blocks, salt_counts, ["block"], "inner")
        blocks = blocks.selectExpr(
            "block", "explode(sequence(0, parts - 1)) as part", "cells", "vectors"
        )
        distance_type = "long" if index.integral and _is_integral(queries) else "double"
        cogrouped = block_queries.groupBy("block", "part").cogroup(
            blocks.groupBy("block", "part")
        )
        return cogrouped.applyInArrow(
            lambda query_batch, block: self._read_block(query_batch, block),
            f"query_id long, vec_id long, distance {distance_type}",
        )

    def _bounds(self, index: ApproximationFile, queries: DataFrame) -> DataFrame:
        """Compute distance bounds by cogrouping every query batch with every group of index blocks."""
        distribute_library(queries.sparkSession)
        n_batches = max(math.ceil(queries.count() / self.block_rows), 1)
        min_parallel_groups = min(
            math.ceil(core_count(queries.sparkSession) / n_batches), index.n_blocks
        )
        n_groups = max(
            math.ceil(index.n_blocks / _MAX_BLOCKS_PER_GROUP), min_parallel_groups, 1
        )
        query_batches = queries.select(
            "*",
            _hash_bucket(lit(n_batches)).alias("part"),
            _explode_buckets(n_groups).alias("lane"),
        )
        cells = index.blocks.select(
            "block",
            "cells",
            _explode_buckets(n_batches).alias("part"),
            expr(f"block % {n_groups} as lane"),
        )
        cogrouped = query_batches.groupBy("part", "lane").cogroup(
            cells.groupBy("part", "lane")
        )
        return cogrouped.applyInArrow(
            lambda query_batch, block_group: self._scan_lane(query_batch, block_group),
            _BOUNDS_SCHEMA,
        )

    def _scan_lane(self, query_batch: pa.Table, block_group: pa.Table) -> pa.Table:
        """Return each query's k smallest upper bounds, and the unpruned blocks with their minimum lower bounds."""
        ids, queries = _ids_and_matrix(query_batch)
        upper_bounds = np.full((len(ids), self.k), _UNLIMITED)
        lower_bounds = np.empty((len(ids), len(block_group)))
        for block_index, cells in enumerate(block_group["cells"]):
            approximations = QuantizedVectors(**_deserialize_arrays(cells))
            for query_slice, lower, upper in approximations.scan(
                queries, self.metric, ids if self.exclude_own else None
            ):
                lower_bounds[query_slice, block_index] = lower.min(axis=1)
                upper_bounds[query_slice] = np.partition(
                    np.hstack([upper_bounds[query_slice], upper]), self.k - 1
                )[:, : self.k]
        is_candidate = lower_bounds <= upper_bounds.max(axis=1, keepdims=True)
        offsets = counts_to_offsets(is_candidate.sum(axis=1))
        columns = {
            "vec_id": ids,
            "uppers": to_list_array(
                np.arange(len(ids) + 1) * self.k, upper_bounds.ravel()
            ),
            "blocks": to_list_array(
                offsets, block_group["block"].to_numpy()[is_candidate.nonzero()[1]]
            ),
            "lowers": to_list_array(offsets, lower_bounds[is_candidate]),
        }
        return pa.table(columns)

    def _read_block(self, query_batch: pa.Table, block: pa.Table) -> pa.Table:
        (ids, queries), limits = (
            _ids_and_matrix(query_batch),
            query_batch["limit"].to_numpy(),
        )
        approximations = QuantizedVectors(**_deserialize_arrays(block["cells"][0]))
        vectors = _deserialize_arrays(block["vectors"][0])["vectors"]
        query_ids = [ids[:0]]
        row_indices = [ids[:0]]
        distances = [np.empty(0, np.result_type(vectors, queries))]
        for query_slice, lower_bounds, _ in approximations.scan(
            queries, self.metric, ids if self.exclude_own else None
        ):
            for query_id, query, lower, limit in zip(
                ids[query_slice],
                queries[query_slice],
                lower_bounds,
                limits[query_slice],
            ):
                top_indices, top_distances, _ = refine_candidates(
                    vectors, query, lower, limit, self.k, self.metric
                )
                query_ids.append(np.full(len(top_indices), query_id))
                row_indices.append(top_indices)
                distances.append(top_distances)
        query_ids, row_indices, distances = map(
            np.concatenate, (query_ids, row_indices, distances)
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": approximations.ids[row_indices],
                "distance": distances,
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = "long" if _is_integral(vectors) else "double"
    return (
        vectors.selectExpr(
            "bigint(vec_id) as vec_id",
            f"cast(embedding as array<{element_type}>) as embedding",
        )
        .filter(
            "vec_id is not null and forall(embedding, x -> abs(double(x)) < double('infinity'))"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("vec_id"), n_buckets).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(payload.as_py())))


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
