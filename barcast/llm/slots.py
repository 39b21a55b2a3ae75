"""Fixed-size arrays of counts over hashed values, summed by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK = 2048


def slot_counts(frame: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often each of ``size`` slots occurs in what ``slots`` yields for the batches of ``frame``.

    Each task counts into one array and sends it in chunks, which other tasks
    add up, so the result's size does not depend on the number of rows.
    """
    names = ["chunk", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for found in slots(batch):
                np.add.at(total, found, 1)
        chunks = [total[i : i + _CHUNK] for i in range(0, size, _CHUNK)]
        used = [i for i, c in enumerate(chunks) if c.any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([chunks[i].astype("<u4").tobytes() for i in used], pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(counts, dtype="<u4").astype(np.int64)
                sums[chunk] = sums[chunk] + own if chunk in sums else own
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.astype("<i8").tobytes() for s in sums.values()], pa.binary())], names)

    schema = "chunk int, counts binary"
    out = np.zeros(size, dtype=np.int64)
    for row in frame.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        own = np.frombuffer(row.counts, dtype="<i8")
        out[row.chunk * _CHUNK : row.chunk * _CHUNK + len(own)] = own
    return out


def used_slots(frame: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Which of ``size`` slots occur in what ``slots`` yields, one bit each, packed from the highest bit of a byte on."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=bool)
        for batch in batches:
            for found in slots(batch):
                seen[found] = True
        bits = np.packbits(seen)
        used = [i for i in range(0, len(bits), _CHUNK) if bits[i : i + _CHUNK].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([bits[i : i + _CHUNK].tobytes() for i in used], pa.binary())], ["start", "bits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, bits in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(bits, dtype=np.uint8)
                joined[start] = joined[start] | own if start in joined else own
        yield pa.RecordBatch.from_arrays([pa.array(list(joined), pa.int32()), pa.array([b.tobytes() for b in joined.values()], pa.binary())], ["start", "bits"])

    schema = "start int, bits binary"
    out = np.zeros(-(-size // 8), dtype=np.uint8)
    for row in frame.mapInArrow(mark, schema).repartition("start").mapInArrow(join, schema).collect():
        out[row.start : row.start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return out
