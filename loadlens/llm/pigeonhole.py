"""An exact Hamming self-join of 64-bit codes using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign any thresholds of at least -1 that sum to ``distance - m + 1``. Two codes
within ``distance`` are then within the threshold of at least one partition. Thresholds are chosen per code to
minimise the estimated number of candidates: partitions where its bucket is dense are skipped, and those where it is
sparse get a larger search radius. Correlated bits share a partition so that selectivity varies between partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from loadlens.execution import checkpoint
from loadlens.llm.arrays import counts_to_run_ids
from loadlens.llm.components import spanning_star_edges
from loadlens.llm.workers import Batches, map_batches
from loadlens.operators.groups import join_summary

_BITS = 64
# A histogram is kept for each field of this many bits. Fields within a partition are assumed to be independent.
_FIELD_BITS = 11
# Sending one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBES_PER_BATCH = 2**18
_ROWS_PER_VERIFY = 1024
_MAX_BUFFERED_LINKS = 2**19


def hamming_links(
    codes: DataFrame, distance: int, partitions: int | None = None, list_size: int = 512
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all distinct ``code`` values within ``distance`` bits.

    Every such pair is found, but each task emits only a spanning forest of its matches, so dense clusters produce few
    rows. ``codes`` is scanned several times. The result is exact for any number of bit ``partitions``; the default
    depends on the number of codes. Buckets with more than ``list_size`` codes are split across tasks.
    """
    if distance < 0 or not 2 <= (partitions or 2) <= _BITS:
        raise ValueError(
            "distance must not be negative, and there must be 2 to 64 partitions"
        )
    plan = codes.sparkSession.sparkContext.broadcast(
        SearchPlan.fit(codes, distance, partitions)
    )

    def build_index(batches: Batches) -> Batches:
        for values in _iter_code_arrays(batches):
            for partition, keys in enumerate(
                partition_keys(values, plan.value.partitions)
            ):
                yield pa.record_batch(
                    {"bucket": partition << 32 | keys, "code": values}
                )

    def build_probes(batches: Batches) -> Batches:
        for values in _iter_code_arrays(batches):
            for buckets, query_codes in plan.value.probes(values):
                yield pa.record_batch({"bucket": buckets, "code": query_codes})

    def verify(batches: Batches) -> Batches:
        for nodes, others in _spanning_forests(_close_pairs(batches, distance)):
            yield pa.record_batch({"node": nodes, "other": others})

    entries = checkpoint(map_batches(codes, build_index, "bucket long, code long"))
    candidates = _join_probes_to_buckets(
        map_batches(codes, build_probes, "bucket long, code long"), entries, list_size
    )
    return map_batches(candidates, verify, "node long, other long")


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the selectivity statistics used to choose search thresholds.

    ``shares[p, f, v, d]`` is the fraction of codes at distance ``d`` from value ``v`` in field ``f`` of partition ``p``.
    """

    distance: int
    n_codes: int
    partitions: Sequence[Sequence[int]]
    shares: np.ndarray

    @classmethod
    def fit(
        cls, codes: DataFrame, distance: int, n_partitions: int | None = None
    ) -> SearchPlan:
        """Build a plan from bit co-occurrence counts and field histograms over all codes."""

        def count_cooccurrences(values: np.ndarray) -> np.ndarray:
            bits = _unpack_bits(values).astype(np.float64)
            return bits.T @ bits

        n_codes = max(codes.count(), 1)
        cooccurrence = (
            _sum_batch_counts(codes, count_cooccurrences, (_BITS, _BITS)) / n_codes
        )
        partitions = correlated_partitions(
            cooccurrence, n_partitions or (3 if n_codes < 2**29 else 2)
        )
        shape = (
            len(partitions),
            math.ceil(len(partitions[0]) / _FIELD_BITS),
            2**_FIELD_BITS,
        )

        def build_histograms(values: np.ndarray) -> np.ndarray:
            fields = (
                field
                for keys in partition_keys(values, partitions)
                for field in _split_bit_fields(keys, shape[1])
            )
            return np.stack(
                [np.bincount(field, minlength=shape[2]) for field in fields]
            )

        shares = np.zeros((*shape, distance + 1))
        shares[..., 0] = _sum_batch_counts(codes, build_histograms, shape) / n_codes
        for bit in range(_FIELD_BITS):
            shares[..., 1:] += shares[:, :, np.arange(shape[2]) ^ (1 << bit), :-1]
        return cls(distance, n_codes, partitions, shares)

    def costs(self, partition: int, keys: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost of searching a partition, for each key and each threshold from -1."""
        n_radii = self.distance + 1
        distance_pmf = np.tile(np.eye(1, n_radii), (len(keys), 1))
        for table, field in zip(
            self.shares[partition], _split_bit_fields(keys, self.shares.shape[1])
        ):
            previous_pmf = distance_pmf
            field_pmf = table[field]
            distance_pmf = np.zeros_like(distance_pmf)
            for bits in range(n_radii):
                distance_pmf[:, bits:] += (
                    previous_pmf[:, : n_radii - bits] * field_pmf[:, [bits]]
                )
        n_probes = np.array(
            [
                math.comb(len(self.partitions[partition]), bits)
                for bits in range(n_radii)
            ]
        )
        return np.pad(
            np.cumsum(self.n_codes * distance_pmf + _PROBE_COST * n_probes, axis=1),
            [(0, 0), (1, 0)],
        )

    def probes(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the buckets to probe, paired with their query codes."""
        all_keys = partition_keys(values, self.partitions)
        thresholds = allocate_thresholds(
            [self.costs(partition, keys) for partition, keys in enumerate(all_keys)]
        )
        for partition, (keys, radii) in enumerate(zip(all_keys, thresholds)):
            for radius in np.unique(radii[radii >= 0]).tolist():
                masks = _bit_flip_masks(len(self.partitions[partition]), radius)
                query_rows = np.flatnonzero(radii == radius)
                for rows in np.array_split(
                    query_rows,
                    math.ceil(len(query_rows) * len(masks) / _PROBES_PER_BATCH),
                ):
                    yield partition << 32 | (
                        keys[rows, None] ^ masks
                    ).ravel(), np.repeat(values[rows], len(masks))


def correlated_partitions(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Group bits into partitions of nearly equal width, given the fraction of codes with each pair of bits set.

    Each partition starts from the unassigned bit with the strongest correlation, then greedily adds the bit most
    correlated with its current members.
    """
    means = np.diag(cooccurrence)
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(_BITS)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return minimum-cost thresholds by partition and code. ``costs[p][code, t + 1]`` is the cost of threshold ``t``.

    A threshold ``t`` uses ``t + 1`` units, and the units must total ``distance + 1``. Dynamic programming finds the
    minimum cost of allocating each number of units to each prefix of the partitions.
    """
    n_codes, n_options = costs[0].shape
    min_costs = np.tile([0, *[np.inf] * (n_options - 1)], (n_codes, 1))
    choices = []
    for cost in costs:
        totals = np.full((n_options, n_codes, n_options), np.inf)
        for units in range(n_options):
            totals[units, :, units:] = (
                min_costs[:, : n_options - units] + cost[:, [units]]
            )
        min_costs = totals.min(axis=0)
        choices.append(totals.argmin(axis=0))
    remaining_units = np.full(n_codes, n_options - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_codes), remaining_units]
        remaining_units -= units
        thresholds.append(units - 1)
    return np.stack(thresholds[::-1])


def partition_keys(
    values: np.ndarray, partitions: Sequence[Sequence[int]]
) -> list[np.ndarray]:
    """Pack each code's bits into one integer key per partition."""
    bits = _unpack_bits(values)
    return [bits[:, members] @ (1 << np.arange(len(members))) for members in partitions]


def _join_probes_to_buckets(
    probes: DataFrame, entries: DataFrame, list_size: int
) -> DataFrame:
    """Join each probe's ``code`` to every ``members`` list of its bucket.

    A skewed bucket is split into n lists. Its probes are salted n ways, and the lists are replicated for each salt.
    """
    skewed = (
        entries.groupBy("bucket")
        .agg(expr(f"int(ceil(count(*) / {list_size})) as parts"))
        .filter("parts > 1")
    )

    def add_salt(df: DataFrame) -> DataFrame:
        with_salt_count = join_summary(df, skewed, ["bucket"]).fillna({"parts": 1})
        return with_salt_count.selectExpr(
            "*", "int(pmod(xxhash64(code), parts)) as part"
        )

    member_lists = (
        add_salt(entries)
        .groupBy("bucket", "parts", "part")
        .agg(collect_list("code").alias("members"))
    )
    replicated = member_lists.selectExpr(
        "bucket", "members", "explode(sequence(0, parts - 1)) as part"
    )
    return replicated.join(add_salt(probes).drop("parts"), ["bucket", "part"]).select(
        "code", "members"
    )


def _close_pairs(
    batches: Batches, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROWS_PER_VERIFY):
            batch = input_batch.slice(start, _ROWS_PER_VERIFY)
            members = batch["members"].flatten().to_numpy()
            query_codes = batch["code"].to_numpy()[
                counts_to_run_ids(batch["members"].value_lengths().to_numpy())
            ]
            is_match = (members < query_codes) & (
                np.bitwise_count((members ^ query_codes).view(np.uint64)) <= distance
            )
            yield query_codes[is_match], members[is_match]


def _spanning_forests(
    edge_batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, n_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_edges += len(edges[0])
        if n_edges > _MAX_BUFFERED_LINKS:
            yield spanning_star_edges(*np.concatenate(buffer, axis=1))
            buffer, n_edges = [], 0
    if n_edges:
        yield spanning_star_edges(*np.concatenate(buffer, axis=1))


def _sum_batch_counts(
    codes: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``count_fn`` over all batches of codes. The result size is independent of the table size."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = sum(
            (count_fn(values).ravel() for values in _iter_code_arrays(batches)),
            np.zeros(math.prod(shape)),
        )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "count": sums[cells].astype(np.int64)})

    counts = (
        map_batches(codes, compute_partial_sums, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[counts[0].to_numpy()] = counts[1].to_numpy()
    return total.reshape(shape)


def _iter_code_arrays(batches: Batches) -> Iterator[np.ndarray]:
    return (batch["code"].to_numpy() for batch in batches)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def _split_bit_fields(keys: np.ndarray, n_fields: int) -> list[np.ndarray]:
    return [
        (keys >> (field * _FIELD_BITS)) % 2**_FIELD_BITS for field in range(n_fields)
    ]


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
