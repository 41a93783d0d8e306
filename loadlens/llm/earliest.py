"""Linking every place at which a key occurs to the key's earliest place, however common the key is.

Within a task, the places of a recurring key follow an earlier one that leads them. Only leaders and lone places meet
by key, so a passage that a third of all documents share sends a few rows per task there. Each leader then hands the
answer to its own followers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from loadlens.llm.arrays import GOLDEN_RATIO_64, change_mask, mix64
from loadlens.llm.parcels import pack_records, unpack_records

OCCURRENCE_SCHEMA = (
    "key long, doc_id long, start int, size int, leader_id long, leads boolean"
)

# A task that knows more leaders forgets them all, which costs a key one more leader and loses no link.
_MAX_LEADERS = 2**18
_PACK_BATCH_SIZE = 2**18
_OCCURRENCE_DTYPE = np.dtype(
    {
        "names": "key doc_id leader_id start size leads follows".split(),
        "formats": "i8 i8 i8 i4 i4 ? ?".split(),
    }
)
_SOURCE_COLUMNS = {
    "source_id": "doc_id",
    "source_start": "start",
    "source_size": "size",
}
_IS_LATER = "source_id != doc_id or source_start != start"


class LeaderCache:
    """One task's memory of the keys that have recurred within a batch, and of the document that leads each."""

    def __init__(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._doc_ids = np.empty(0, np.int64)

    def places(
        self,
        keys: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> dict:
        """A batch's columns for ``link_to_earliest``, which must get all of the task's batches."""
        by_key = np.argsort(keys)
        ascending = keys[by_key]
        opens = change_mask(ascending)
        recurring = by_key[~(opens & np.roll(opens, -1))]
        recurring = recurring[
            np.lexsort((starts[recurring], doc_ids[recurring], keys[recurring]))
        ]
        first = change_mask(keys[recurring])
        (leads, follows), leader_ids = np.zeros((2, len(keys)), bool), np.zeros(
            len(keys), np.int64
        )
        leads[recurring], follows[recurring] = first, ~first
        leader_ids[recurring] = doc_ids[recurring[first]][np.cumsum(first) - 1]
        if len(self._keys):
            slots = np.minimum(
                np.searchsorted(self._keys, ascending), len(self._keys) - 1
            )
            later = (self._keys[slots] == ascending) & (
                self._doc_ids[slots] < doc_ids[by_key]
            )
            led = by_key[later]
            leads[led], follows[led], leader_ids[led] = (
                False,
                True,
                self._doc_ids[slots[later]],
            )
        leading = recurring[leads[recurring]]
        self._remember(keys[leading], doc_ids[leading])
        return {
            "key": pa.array(keys.view(np.int64)),
            "doc_id": pa.array(doc_ids),
            "start": pa.array(starts, pa.int32()),
            "size": pa.array(sizes, pa.int32()),
            "leader_id": pa.array(leader_ids, mask=~follows),
            "leads": pa.array(leads),
        }

    def _remember(self, ascending: np.ndarray, doc_ids: np.ndarray) -> None:
        """A new leader of a known key goes before the old one, where a search finds it first."""
        kept = slice(None if len(self._keys) < _MAX_LEADERS else 0)
        slots = np.searchsorted(self._keys[kept], ascending)
        self._keys = np.insert(self._keys[kept], slots, ascending)
        self._doc_ids = np.insert(self._doc_ids[kept], slots, doc_ids)


def link_to_earliest(places: DataFrame) -> DataFrame:
    """Every place but the earliest of its key, with that one as ``source_id``, ``source_start`` and ``source_size``."""
    met = places.withColumns(
        _earliest_source_columns(col("leader_id"), *_SOURCE_COLUMNS.values())
    )
    return _link_within_leader_groups(
        met.filter(f"leads or leader_id is not null or {_IS_LATER}")
    )


def pack_occurrences(places: Iterable[dict], lots: int) -> Iterator[pa.RecordBatch]:
    """A task's places for ``link_parcels``. Followers go to a lot of their leader's, and not to that of their key."""

    def parcels(records: np.ndarray) -> pa.RecordBatch:
        return pack_records(records, _shuffle_keys(records) % np.uint64(lots))

    waiting = bytearray()
    for columns in places:
        records, leader_ids = (
            np.empty(len(columns["key"]), _OCCURRENCE_DTYPE),
            columns["leader_id"],
        )
        for name, column in dict(
            columns, leader_id=leader_ids.fill_null(0), follows=leader_ids.is_valid()
        ).items():
            records[name] = column.to_numpy(zero_copy_only=False)
        waiting += records.view(np.uint8).data
        if len(waiting) >= _PACK_BATCH_SIZE * _OCCURRENCE_DTYPE.itemsize:
            yield parcels(np.frombuffer(waiting, _OCCURRENCE_DTYPE))
            waiting = bytearray()
    yield parcels(np.frombuffer(waiting, _OCCURRENCE_DTYPE))


def link_packed_to_earliest(parcels: DataFrame) -> DataFrame:
    """As ``link_to_earliest``, where most keys occur once: their places never become rows."""

    def meet(lot: pa.Table) -> pa.Table:
        places = unpack_records(lot, _OCCURRENCE_DTYPE)
        meetings = _shuffle_keys(places)
        order = meetings.argsort()
        opens = change_mask(meetings[order])
        linked = (
            ~(opens & np.roll(opens, -1)) | (places["leads"] | places["follows"])[order]
        )
        places, opens = places.take(order[linked]), opens[linked]
        firsts = np.flatnonzero(opens)
        groups = opens.cumsum() - 1
        earliest = np.ones(len(places), bool)
        columns = {name: places[name] for name in ("key", *_SOURCE_COLUMNS.values())}
        columns |= {
            "leader_id": pa.array(places["leader_id"], mask=~places["follows"]),
            "leads": places["leads"],
        }
        for name, field in _SOURCE_COLUMNS.items():
            tied = np.where(
                earliest, places[field], np.iinfo(_OCCURRENCE_DTYPE[field]).max
            )
            columns[name] = np.minimum.reduceat(tied, firsts)[groups]
            earliest &= places[field] == columns[name]
        later = (columns["source_id"] != places["doc_id"]) | (
            columns["source_start"] != places["start"]
        )
        return pa.table(columns).filter(later | places["leads"] | places["follows"])

    schema = f"{OCCURRENCE_SCHEMA}, source_id long, source_start int, source_size int"
    return _link_within_leader_groups(parcels.groupBy("lot").applyInArrow(meet, schema))


def _shuffle_keys(places: np.ndarray) -> np.ndarray:
    """The key of a leader or a lone place, and for a follower a hash of its key and its leader."""
    keys = places["key"].view(np.uint64).copy()
    followers = np.flatnonzero(places["follows"])
    keys[followers] = mix64(
        mix64(keys[followers] + GOLDEN_RATIO_64)
        + places["leader_id"][followers].view(np.uint64)
    )
    return keys


def _link_within_leader_groups(met: DataFrame) -> DataFrame:
    return met.withColumns(
        _earliest_source_columns(coalesce("leader_id", "doc_id"), *_SOURCE_COLUMNS)
    ).filter(_IS_LATER)


def _earliest_source_columns(group: Column, *place: str) -> dict[str, Column]:
    in_order = (
        Window.partitionBy("key", group)
        .orderBy(*place)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        name: F.first(column).over(in_order)
        for name, column in zip(_SOURCE_COLUMNS, place)
    }
