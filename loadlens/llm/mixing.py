"""Mix sources to target weights using hash-based sampling.

Each document's id is hashed to a sample hash (the ``draw`` column). A source reaches its target size with a number of
full passes, plus the documents whose hash is below a threshold. The threshold is found by refining histograms of size
by hash, each covering only the bucket where the previous one crossed the target. Documents are never sorted or
shuffled, large sources cause no task skew, and the mix for a smaller budget is always a subset of a larger one's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loadlens.execution import checkpoint
from loadlens.llm.corpus import word_count

Source = str | None

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_QUOTA_SCHEMA = pa.schema(
    dict(
        source="string",
        source_size="int64",
        target="double",
        passes="int32",
        below="int64",
    )
)
_SEARCH_SCHEMA = pa.schema(
    dict(search="int32", of_source="string", prefix="int64", wanted="double")
)


@dataclass(frozen=True)
class CorpusStats:
    """Document and source sizes for a corpus.

    ``documents`` holds each row's ``doc_id``, ``source`` and ``size``. Sources are in code point order, null last.
    """

    documents: DataFrame
    source_sizes: Mapping[Source, int]


@dataclass(frozen=True)
class Mix:
    """A sampling plan with one row in ``quotas`` per source.

    Each document is included ``passes`` times, plus once more if its sample hash is less than ``below``.
    """

    quotas: pa.Table
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row as many times as it is sampled. Rows whose source has no quota are dropped."""
        return (
            self._with_copies(docs)
            .select("row", explode(array_repeat(lit(0), "copies")))
            .select("row.*")
        )

    def report(self, stats: CorpusStats) -> DataFrame:
        """Return each row's size, source size and target, sampled size (``taken``) and number of ``copies``."""
        return self._with_copies(stats.documents).selectExpr(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            "row.size * copies as taken",
            "row.source",
            "copies",
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        quotas = broadcast(docs.sparkSession.createDataFrame(self.quotas))
        rows = docs.select(
            struct("*").alias("row"), _sample_hash(self.seed).alias("draw")
        )
        with_quota = rows.join(quotas, expr("row.source <=> source"))
        return with_quota.selectExpr("*", "passes + int(draw < below) as copies")


def compute_corpus_stats(
    docs: DataFrame, size: Column | None = None, max_sources: int = 100_000
) -> CorpusStats:
    """Compute each row's size once, as a word count unless ``size`` is given, and total the sizes by source.

    Null sizes count as 0, and null is treated as its own source. Weights are specified per source, so sources must be
    few enough to list. Raises ``ValueError`` if there are more than ``max_sources``.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size, lit(0)).cast("long")
    )
    documents = checkpoint(
        docs.select("doc_id", col("source").cast("string"), size.alias("size"))
    )
    totals = (
        documents.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(f"source has more than {max_sources} values")
    return CorpusStats(
        documents,
        dict(sorted(totals, key=lambda row: (row.source is None, row.source))),
    )


def plan_mixes(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    shares: Sequence[float] = (1.0,),
    max_repeats: float = 3,
    seed: int = 0,
) -> list[Mix]:
    """Plan one mix per budget in ``shares`` (fractions of the total corpus size), using a single threshold search.

    Each source is within half a document of its target. Rows with the same id, including null, get the same sample
    hash and count as one document here. Sources with no weight or a size of 0 are excluded.
    """
    sizes = stats.source_sizes
    quotas, remainders = [], []
    for share in shares:
        for source, target in allocate_budget(
            sizes, weights, Fraction(share) * sum(sizes.values()), max_repeats
        ).items():
            passes, remainder = divmod(target, sizes[source] or 1)
            quotas.append(
                dict(
                    source=source,
                    source_size=sizes[source],
                    target=float(target),
                    passes=passes,
                )
            )
            remainders.append((source, float(remainder)))
    hashed_docs = stats.documents.filter("size > 0").select(
        "source", "size", _sample_hash(seed).alias("draw")
    )
    thresholds = _find_sampling_thresholds(hashed_docs, remainders)
    table = pa.Table.from_pylist(
        [{**quota, "below": threshold} for quota, threshold in zip(quotas, thresholds)],
        _QUOTA_SCHEMA,
    )
    return [
        Mix(table.slice(index * len(sizes), len(sizes)), seed)
        for index in range(len(shares))
    ]


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction | int,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, capping each source at ``max_repeats`` times its size and redistributing the rest."""
    if min([budget, max_repeats, *weights.values()]) < 0:
        raise ValueError("Budgets, repeats and weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_repeats) * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def cycling_weights(
    stats: CorpusStats, cycle: Sequence[float] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign the weights in ``cycle`` to the sources round-robin."""
    return {
        source: cycle[index % len(cycle)]
        for index, source in enumerate(stats.source_sizes)
    }


def _find_sampling_thresholds(
    hashed_docs: DataFrame, targets: Sequence[tuple[Source, float]]
) -> list[int]:
    """For each ``(source, size)``, find the hash threshold that brings the source's sampled size closest to it."""
    thresholds = [0] * len(targets)
    searches = [
        dict(search=i, of_source=source, prefix=0, wanted=size)
        for i, (source, size) in enumerate(targets)
        if size
    ]
    remaining_bits = _SAMPLE_HASH_BITS
    while searches:
        boundaries = _boundary_buckets(
            hashed_docs, pa.Table.from_pylist(searches, _SEARCH_SCHEMA), remaining_bits
        ).collect()
        searches = []
        remaining_bits = remaining_bits - _BUCKET_BITS
        for bucket in boundaries:
            if bucket.lowest == bucket.highest:
                thresholds[bucket.search] = bucket.lowest + (
                    2 * bucket.wanted >= bucket.total
                )
            else:
                searches.append(bucket.asDict())
    return thresholds


def _boundary_buckets(
    hashed_docs: DataFrame, searches: pa.Table, remaining_bits: int
) -> DataFrame:
    """Split each search's bucket and return the sub-bucket that reaches its target, with the size still needed."""
    in_bucket = expr(
        f"source <=> of_source and shiftright(draw, {remaining_bits}) = prefix"
    )
    histogram = (
        hashed_docs.join(
            broadcast(hashed_docs.sparkSession.createDataFrame(searches)), in_bucket
        )
        .groupBy(
            "search",
            "of_source",
            "wanted",
            shiftright("draw", remaining_bits - _BUCKET_BITS).alias("prefix"),
        )
        .agg(
            F.sum("size").alias("total"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_size = F.sum("total").over(
        Window.partitionBy("search").orderBy("prefix")
    ) - col("total")
    return histogram.withColumn("wanted", col("wanted") - preceding_size).filter(
        "wanted > 0 and wanted <= total"
    )


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long")), 64 - _SAMPLE_HASH_BITS
    )
