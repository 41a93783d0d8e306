"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

A rolling hash is computed for every n-gram of ``gram`` tokens. The minimum of each ``window`` consecutive hashes is
selected along with its position, taking the rightmost on ties. Two texts that share ``gram + window - 1`` consecutive
tokens therefore share a selected hash, and the positions locate the match. Each row is processed independently, in
time linear in its length and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadlens.llm.corpus import prepare_texts

# Thai, Lao, kana and ideographs are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORDS = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
CHARACTERS = r"\S"

# Appending to an array copies it, so the rolling hash is computed in chunks of this many steps.
_ROLLS = 8


@dataclass(frozen=True)
class Winnowing:
    """Winnowing settings. Tokens are matches of the ``token`` regex in the lowercased text, ignoring spacing."""

    gram: int = 5
    window: int = 8
    token: str = WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError("gram must be from 1 to 63, and window at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def marks(self, text: Column) -> Column:
        """Return the fingerprint as an array of ``(hash, position)``, ordered by zero-based token position.

        A text shorter than ``gram`` is treated as one n-gram, and one with fewer than ``window`` n-grams as one
        window. A text that is null or has no tokens gets an empty fingerprint.
        """
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.token), 0)
        hashes = _evaluate_once(
            transform(tokens, lambda token: xxhash64(token)), self._rolling_hashes
        )
        return _evaluate_once(hashes, self._window_minima)

    def _rolling_hashes(self, tokens: Column) -> Column:
        """Compute cyclic polynomial hashes: each step rotates the hash, removes the oldest token and adds the next."""
        last_start = greatest(size(tokens) - self.gram, lit(0))

        def hash_ngram(start: Column) -> Column:
            indices = sequence(start, least(start + self.gram, size(tokens)) - 1)
            return aggregate(
                indices,
                lit(0).cast("long"),
                lambda acc, i: _rotate_left(acc, 1).bitwiseXOR(tokens[i]),
            )

        def append_next_hash(hashes: Column, start: Column) -> Column:
            delta = _rotate_left(tokens[start - 1], self.gram).bitwiseXOR(
                tokens[start + (self.gram - 1)]
            )
            return array_append(
                hashes, _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta)
            )

        def hash_chunk(start: Column) -> Column:
            initial = array(hash_ngram(start))
            hashes = aggregate(
                sequence(start + 1, least(start + _ROLLS, last_start)),
                initial,
                append_next_hash,
            )
            return when(start < last_start, hashes).otherwise(initial)

        chunks = transform(sequence(lit(0), last_start, lit(_ROLLS + 1)), hash_chunk)
        return when(size(tokens) > 0, flatten(chunks)).otherwise(tokens)

    def _window_minima(self, hashes: Column) -> Column:
        """Select each window's minimum hash and its position. Each pass merges windows, at most doubling the width."""

        def merge_windows(positions: Column, step: int) -> Column:
            return zip_with(
                positions,
                F.slice(positions, step + 1, size(positions)),
                lambda left, right: when(
                    hashes[right] <= hashes[left], right
                ).otherwise(left),
            )

        positions, width = transform(hashes, lambda _, pos: pos), 1
        while width < self.window:
            step = min(width, self.window - width)
            positions, width = (
                _evaluate_once(positions, partial(merge_windows, step=step)),
                width + step,
            )
        selected = array_distinct(
            F.slice(positions, 1, greatest(size(hashes) - (self.window - 1), lit(1)))
        )
        return transform(
            selected,
            lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position")),
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id`` and the full-text fingerprint (``marks``) for every row, including duplicates and null ids."""
    return prepare_texts(docs).select(
        "doc_id", winnowing.marks(col("text")).alias("marks")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    shared_count = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(shared_count, size(array_union(left["hash"], right["hash"]))),
        lit(1.0),
    )


def matches(left: Column, right: Column) -> Column:
    """Return sorted ``(position, other_position)`` pairs for each shared hash's first occurrence in each fingerprint.

    Both fingerprints are sorted together, with the left positions encoded as ``-1 - position``. This makes the two
    first occurrences of a shared hash adjacent, so long texts cost no more than that sort.
    """

    def map_positions(fingerprint: Column, func: Callable[[Column], Column]) -> Column:
        return transform(
            fingerprint,
            lambda x: struct(x["hash"].alias("hash"), func(x["position"]).alias("at")),
        )

    def match_adjacent(entry: Column, other: Column) -> Column:
        is_match = (
            (entry["hash"] == other["hash"]) & (entry["at"] < 0) & (other["at"] >= 0)
        )
        return when(
            is_match,
            struct(
                (-1 - entry["at"]).alias("position"),
                other["at"].alias("other_position"),
            ),
        )

    merged = sort_array(
        concat(
            map_positions(left, lambda pos: -1 - pos),
            map_positions(right, lambda pos: pos),
        )
    )
    pairs = _evaluate_once(
        merged, lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), match_adjacent)
    )
    return sort_array(array_compact(pairs))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal ``position:hash`` pairs."""
    return array_join(
        transform(
            fingerprint,
            lambda x: concat_ws(":", F.hex(x["position"]), F.hex(x["hash"])),
        ),
        ",",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
