"""Exact counts of different 64-bit keys, shuffled as sorted and compressed blocks.

Hashed keys hardly compress one by one. Sorted, the gaps between them are small numbers, and their
high bytes, laid side by side, take next to no room. A block holds one range of keys, so the copies of a
key meet in one block, and a task reads its blocks one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 11
MOST_PENDING = 3_000_000
BLOCKS_SCHEMA = "block int, size int, planes array<binary>"

Keyed = tuple[np.ndarray, np.ndarray]
Batches = Iterator[pa.RecordBatch]


def key_blocks(parts: Iterator[Keyed], most_pending: int = MOST_PENDING) -> Batches:
    """Blocks of the different keys of ``parts``, pairs of 64-bit keys and the small number of each key's group.

    About ``most_pending`` keys are held in memory; a key that comes again later gets into another row of its block.
    """
    pending: list[Keyed] = []
    for part in parts:
        pending.append(part)
        if sum(len(keys) for keys, _ in pending) > most_pending:
            pending = [_different(pending)]
            if len(pending[0][0]) > most_pending // 2:
                yield _packed(*pending.pop())
    if pending:
        yield _packed(*_different(pending))


def group_sizes(blocks: DataFrame, groups: int) -> np.ndarray:
    """Number of different keys of each group in all blocks; only these ``groups`` numbers are collected."""
    def count(batches: Batches) -> Batches:
        sizes, current, parts = np.zeros(groups, np.int64), None, []
        for batch in batches:
            for block, size, planes in zip(*(batch.column(c).to_pylist() for c in ("block", "size", "planes"))):
                if block != current and parts:
                    sizes += np.bincount(_different(parts)[1], minlength=groups)
                    parts = []
                current = block
                parts.append(_unpacked(size, planes))
        if parts:
            sizes += np.bincount(_different(parts)[1], minlength=groups)
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes[found])], names=["place", "n"])

    counted = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(count, "place long, n long")
    found = counted.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(groups, np.int64)
    sizes[found["place"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return sizes


def _different(parts: list[Keyed]) -> Keyed:
    keys, first = np.unique(np.concatenate([k for k, _ in parts]), return_index=True)
    return keys, np.concatenate([g for _, g in parts])[first]


def _packed(keys: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """One row for each range of the sorted keys: the bytes of gaps and groups by place value, each place compressed."""
    block = (keys >> np.uint64(64 - BLOCK_BITS)).astype(np.int32)
    numbers, starts = np.unique(block, return_index=True)
    ends = np.append(starts[1:], len(keys))
    rows = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        gaps = np.diff(keys[start:end], prepend=np.uint64(0))
        planes = [*gaps.view(np.uint8).reshape(-1, 8).T, *groups[start:end].astype(np.int32).view(np.uint8).reshape(-1, 4).T]
        rows.append([pa.compress(p.tobytes(), "zstd", asbytes=True) if p.any() else b"" for p in planes])
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers), pa.array((ends - starts).astype(np.int32)), pa.array(rows, pa.list_(pa.binary()))],
        names=["block", "size", "planes"])


def _unpacked(size: int, planes: list[bytes]) -> Keyed:
    raw = np.zeros((size, len(planes)), np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            raw[:, i] = np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
    gaps, groups = np.ascontiguousarray(raw[:, :8]).view(np.uint64), np.ascontiguousarray(raw[:, 8:]).view(np.int32)
    return np.cumsum(gaps.ravel(), dtype=np.uint64), groups.ravel()
