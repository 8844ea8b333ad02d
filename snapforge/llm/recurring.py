"""Which hashed features of texts occur in more than one of them.

Hashes travel packed, many in one row, so that counting all shingles of a corpus
costs little more than moving their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapforge.llm.words import slices

#: Keys gathered before they are sent off packed.
PACK = 1_000_000
#: A key with so many owners in one pack is common: it is then sent once, without them.
COMMON = 8
EVERYWHERE = np.int32(2**31 - 1)


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal values, and the end."""
    return np.concatenate([[0], np.flatnonzero(np.diff(sorted_keys)) + 1, [len(sorted_keys)]]) if len(sorted_keys) else np.zeros(1, np.int64)


def _cells(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary cells cut from one array."""
    at = (bounds * data.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


_PACKED = "task int, owners binary, sizes binary, keys binary, counts binary"


def _pack(task: np.ndarray, owner: np.ndarray, key: np.ndarray, count: np.ndarray | None) -> pa.RecordBatch:
    """One row for each task: its owners once each, the number of their keys, and the keys."""
    order = np.lexsort((owner, task))
    task, owner, key = task[order].astype(np.int32), owner[order], key[order]
    new = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]) | (owner[1:] != owner[:-1])])) if len(task) else np.zeros(0, int)
    at, groups = runs(task), runs(task[new])
    sizes = np.diff(np.concatenate([new, [len(task)]])).astype(np.int32)
    counts = pa.nulls(len(at) - 1, pa.binary()) if count is None else _cells(at, count[order].astype(np.int32))
    return pa.RecordBatch.from_pydict({"task": task[at[:-1]], "owners": _cells(groups, owner[new]), "sizes": _cells(groups, sizes), "keys": _cells(at, key), "counts": counts})


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, keys and counts (none if they were not packed), one for each key."""
    owner, size, key, count = (np.frombuffer(b"".join(table[c].drop_null().to_pylist()), t) for c, t in (("owners", np.int64), ("sizes", np.int32), ("keys", np.uint64), ("counts", np.int32)))
    return np.repeat(owner, size), key, count


def recurring_keys(docs: DataFrame, keys_of: Callable, tasks: int) -> DataFrame:
    """Per owner: its keys that another owner has too, with their numbers of owners.

    ``keys_of`` gives a batch's keys (uint64) and their owners (int64, not 0). Columns:
    owner, n (its keys found), and ``keys`` and ``counts``, packed as uint64 and int32.
    A key is counted in the task of its hash, and the findings are sent on to the task
    of their owner. A key that is common within a pack is known to recur there and then,
    and only announced to its own task, so that no task receives every text that has a
    widespread phrase; its number of owners is then EVERYWHERE. Work is spread over
    ``tasks`` tasks.
    """

    def send(held) -> Iterator[pa.RecordBatch]:
        key, owner = (np.concatenate(x) for x in zip(*held))
        key, owner = _distinct(key, owner)
        at = runs(key)
        common = np.repeat(np.diff(at) >= COMMON, np.diff(at))
        first = at[:-1][common[at[:-1]]]
        yield _pack(owner[common] % tasks, owner[common], key[common], np.full(int(common.sum()), EVERYWHERE))
        key, owner = np.concatenate([key[~common], key[first]]), np.concatenate([owner[~common], np.zeros(len(first), np.int64)])
        yield _pack((key % np.uint64(tasks)).astype(np.int32), owner, key, None)

    def pack(batches):
        held, n = [], 0
        for batch in slices(batches):
            held.append(keys_of(batch))
            n += len(held[-1][0])
            if n >= PACK:
                yield from send(held)
                held, n = [], 0
        if n:
            yield from send(held)

    def count(table: pa.Table) -> pa.Table:
        ready = table.filter(pc.is_valid(table["counts"]))
        owner, key, _ = _unpack(table.filter(pc.is_null(table["counts"])))
        key, owner = _distinct(key, owner)
        owners = np.diff(runs(key))
        told = np.bincount(np.repeat(np.arange(len(owners)), owners), owner == 0, len(owners)) > 0
        owners = np.repeat(np.where(told, EVERYWHERE, owners), owners)
        keep = (owners > 1) & (owner != 0)
        found = _pack(owner[keep] % tasks, owner[keep], key[keep], owners[keep])
        return pa.concat_tables([pa.Table.from_batches([found]), ready.cast(found.schema)])

    def gather(table: pa.Table) -> pa.Table:
        owner, key, number = _unpack(table)
        order = np.lexsort((key, owner))
        owner, key, number = owner[order], key[order], number[order]
        # Copies of a text in several packs report the same keys; the larger number holds.
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])])) if len(owner) else np.zeros(0, int)
        number = np.maximum.reduceat(number, new) if len(new) else number
        owner, key = owner[new], key[new]
        at = runs(owner)
        return pa.table({"owner": owner[at[:-1]], "n": np.diff(at), "keys": _cells(at, key), "counts": _cells(at, number)})

    counted = docs.mapInArrow(pack, _PACKED).groupBy("task").applyInArrow(count, _PACKED)
    return counted.groupBy("task").applyInArrow(gather, "owner long, n long, keys binary, counts binary")


def _distinct(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, sorted by key and owner."""
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[new], owner[new]
