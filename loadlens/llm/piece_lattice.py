"""Vectorised subword sampling over all segmentations that a SentencePiece vocabulary allows (Kudo, 2018).

The lattice has a node at every byte boundary and an edge for every matching piece. Forward filtering sums the weight
of all paths into each node. Backward sampling then starts at the end and picks each edge by its fraction of that sum.

No edge spans a byte pair that does not occur in any piece, so the lattice splits at those points into independent
segments, mostly words. The forward pass runs once per distinct segment, and the backward pass once per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loadlens.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
)

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Edge probabilities are fixed-point integers with this many bits, so rounding is independent of the rest of the batch.
_SHARE_BITS = 30


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    """Load the vocabulary of a serialised model. Each Python worker caches it across tasks."""
    return Vocabulary(model)


class Vocabulary:
    """The pieces and log probabilities of a model with byte fallback.

    Unigram models provide log probabilities. BPE models only provide ranks, so a Zipf distribution over them is used.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        bytes_by_id = pieces | {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self._lengths = np.diff(TextBuffer.of(self._spellings).offsets)
        self.log_probabilities = np.array(processor.get_score(list(ids)))
        if np.all(self.log_probabilities % 1 == 0):
            zipf = 1 / np.arange(1, len(ids) + 1)
            self.log_probabilities = np.log(zipf / zipf.sum())
        self._trie = _SuffixTrie(pieces)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {
            pair
            for piece_bytes in pieces.values()
            for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            self._joinable[pair] = True

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text and return the concatenated piece ids and per-text offsets.

        A segmentation is sampled in proportion to its probability raised to ``alpha``. The random draws for a text
        depend only on its seed. As in SentencePiece, a space is prepended to non-empty text.
        """
        raw_text = TextBuffer.of(texts)
        non_empty = np.diff(raw_text.offsets) > 0
        text = TextBuffer(
            np.insert(raw_text.data, raw_text.offsets[:-1][non_empty], ord(" ")),
            raw_text.offsets + counts_to_offsets(non_empty),
        )
        piece_ending_at = np.full(len(text.data) + 1, -1, np.int32)
        if len(text.data):
            boundaries = text.edges(
                ~self._joinable.ravel()[
                    text.data[:-1].astype(np.uint16) << 8 | text.data[1:]
                ]
            )
            segments = text.pieces(boundaries).dictionary_encode()
            lattice = self._lattice(TextBuffer.of(segments.dictionary))
            edge_cdf = lattice.filter_forward(alpha * self.log_probabilities)
            rng_keys = (seeds - text.offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64)[
                text.rows_at(boundaries[:-1])
            ]
            nodes = lattice.last_nodes[segments.indices.to_numpy()]
            positions = boundaries[1:]
            while len(nodes):
                draws = mix64(
                    rng_keys + positions.view(np.uint64) * GOLDEN_RATIO_64
                ) >> (64 - _SHARE_BITS)
                sampled_edges = lattice.choose(nodes, edge_cdf, draws.astype(np.int32))
                piece_ending_at[positions] = piece_ids = lattice.pieces[sampled_edges]
                nodes = lattice.origins[sampled_edges]
                active = np.flatnonzero(nodes != lattice.start)
                nodes = nodes[active]
                rng_keys = rng_keys[active]
                positions = (positions - self._lengths[piece_ids])[active]
        ends = np.flatnonzero(piece_ending_at >= 0)
        return piece_ending_at[ends], np.searchsorted(ends, text.offsets, "right")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between consecutive offsets into texts. Invalid UTF-8 bytes are replaced with U+FFFD."""
        buffer = TextBuffer.of(self._spellings.take(ids))
        texts = buffer.pieces(buffer.offsets[offsets]).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]

    def _lattice(self, segments: TextBuffer) -> _Lattice:
        data = segments.data
        sizes = np.diff(segments.offsets)
        segment_ids = counts_to_run_ids(sizes)
        depth = np.arange(len(data)) - segments.offsets[segment_ids]
        # Rank segments by descending length so that node ids are contiguous at each depth.
        rank = np.argsort(np.argsort(-sizes))
        levels = counts_to_offsets(np.bincount(depth))
        node_after = levels[depth] + rank[segment_ids]
        matches = self._trie.matches(data, depth)
        fallback_positions = self._bytes_without_piece(data, matches)
        # Order each node's edges longest piece first, since those are the most likely.
        matches = [
            *reversed(matches),
            (1, fallback_positions, self._byte_ids[data[fallback_positions]]),
        ]
        in_degrees = np.bincount(
            np.concatenate([node_after[ends] for _, ends, _ in matches]),
            minlength=len(data),
        )
        first_edges = counts_to_offsets(in_degrees)
        next_slot = first_edges[node_after]
        node_before = np.where(depth > 0, np.roll(node_after, 1), len(data))
        origins, piece_ids = np.empty((2, first_edges[-1]), np.int32)
        for length, ends, ids in matches:
            slots = next_slot[ends]
            origins[slots], piece_ids[slots], next_slot[ends] = (
                node_before[ends - (length - 1)],
                ids,
                slots + 1,
            )
        return _Lattice(
            levels,
            first_edges,
            origins,
            piece_ids,
            node_after[segments.offsets[1:] - 1],
        )

    @staticmethod
    def _bytes_without_piece(
        data: np.ndarray, matches: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the positions that get a byte fallback edge.

        The last byte of a character that is itself a piece is excluded, so fallback can never encode that character.
        """
        char_index = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(len(data), bool)
        for length, ends, _ in matches[:4]:
            has_piece[ends[char_index[ends] == char_index[ends - (length - 1)]]] = True
        return np.flatnonzero(~has_piece)


@dataclass(frozen=True)
class _Lattice:
    """A lattice with nodes numbered by depth in their segment and edges by target node. Segments share a start node."""

    levels: np.ndarray
    first_edges: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray
    last_nodes: np.ndarray

    @property
    def start(self) -> int:
        return self.levels[-1]

    def filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's fixed-point cumulative probability among the incoming edges of its target node."""
        targets = counts_to_run_ids(np.diff(self.first_edges))
        log_totals = np.zeros(self.start + 1)
        edge_weights = log_weights[self.pieces]
        for first, stop in zip(self.levels, self.levels[1:]):
            edges = slice(self.first_edges[first], self.first_edges[stop])
            weights = edge_weights[edges] + log_totals[self.origins[edges]]
            nodes = targets[edges] - first
            log_max = np.full(stop - first, -np.inf)
            np.maximum.at(log_max, nodes, weights)
            weights = np.exp(weights - log_max[nodes])
            totals = np.bincount(nodes, weights)
            log_totals[first:stop], edge_weights[edges] = (
                log_max + np.log(totals),
                weights / totals[nodes],
            )
        prefix_sums = counts_to_offsets(
            (edge_weights * 2**_SHARE_BITS).astype(np.int64)
        )
        edge_cdf = (prefix_sums[1:] - prefix_sums[self.first_edges][targets]).astype(
            np.int32
        )
        edge_cdf[self.first_edges[1:] - 1] = 2**_SHARE_BITS
        return edge_cdf

    def choose(
        self, nodes: np.ndarray, edge_cdf: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Return each node's first incoming edge whose cumulative probability exceeds the random draw."""
        sampled_edges = self.first_edges[nodes]
        pending = np.flatnonzero(draws >= edge_cdf[sampled_edges])
        while len(pending):
            sampled_edges[pending] += 1
            pending = pending[draws[pending] >= edge_cdf[sampled_edges[pending]]]
        return sampled_edges


class _SuffixTrie:
    """A trie of reversed pieces stored in flat arrays. A state's transition on a byte is in slot ``base + byte``."""

    def __init__(self, pieces: dict[int, bytes]) -> None:
        children: dict[tuple[int, int], int] = {}
        piece_by_state = {}
        for piece_id, piece_bytes in pieces.items():
            state = 0
            for byte in reversed(piece_bytes):
                state = children.setdefault((state, byte), len(children) + 1)
            piece_by_state[state] = piece_id
        parents, labels = np.array(list(children)).T
        n_states = len(children) + 1
        min_labels = np.full(n_states, 255)
        max_labels = np.zeros(n_states, int)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        slots = 256 + counts_to_offsets(np.maximum(max_labels - min_labels + 1, 0))
        self._base = slots[:-1] - min_labels
        self._parent, self._child = np.full((2, slots[-1] + 256), -1, np.int32)
        self._parent[self._base[parents] + labels] = parents
        self._child[self._base[parents] + labels] = np.arange(1, n_states)
        self._piece = np.full(n_states, -1, np.int32)
        self._piece[list(piece_by_state)] = list(piece_by_state.values())

    def matches(
        self, data: np.ndarray, depth: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find all pieces within segments and return ``(length, last byte positions, ids)`` for each length from 1."""
        matches = []
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        while len(ends):
            length = len(matches) + 1
            slots = self._base[states] + data[ends - (length - 1)]
            active = np.flatnonzero(
                (self._parent[slots] == states) & (depth[ends] >= length - 1)
            )
            ends = ends[active]
            states = self._child[slots[active]]
            piece_ids = self._piece[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((length, ends[terminal], piece_ids[terminal]))
        return matches
