"""Hashed word and character n-gram features of texts, and linear models on them.

A text's features are the words and the runs of four bytes that it holds, hashed
to a fixed number of slots.  Counts are damped by a small power of the text's
length, so that a few telling words still show in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.textblocks import TextBlock, text_blocks

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
GRAM = 4
#: Power of a text's length by which its feature counts are divided.
DAMPING = 0.25


def _slots(block: TextBlock) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """For words and for byte runs: each feature's slot, and the first feature of each text."""
    starts, ends = block.words()
    words = (block.hashes(starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    data = block.data.astype(np.uint32)
    grams = np.zeros(0, dtype=np.int64)
    bounds = np.zeros(block.n + 1, dtype=np.int64)
    if len(data) >= GRAM:
        code = data[3:] | data[2:-1] << 8 | data[1:-2] << 16 | data[:-3] << 24
        slots = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64) + SLOTS
        # Runs that reach over the end of a text are left out.
        whole = np.ones(len(slots), dtype=bool)
        inner = block.offsets[1:-1]
        for k in range(1, GRAM):
            at = inner - k
            whole[at[(at >= 0) & (at < len(slots))]] = False
        kept = np.flatnonzero(whole)
        grams, bounds = slots[kept], np.searchsorted(kept, block.offsets)
    return (words, block.bounds(starts)), (grams, bounds)


def text_scores(block: TextBlock, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features."""
    total = np.zeros(block.n)
    for slots, bounds in _slots(block):
        sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
        total += (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)) ** DAMPING
    return total


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in text_blocks(batch.column(1)):
            families = _slots(block)
            for i in range(block.n):
                parts = []
                for slots, bounds in families:
                    own, counts = np.unique(slots[bounds[i] : bounds[i + 1]], return_counts=True)
                    parts.append((own, counts / max(1, counts.sum()) ** DAMPING))
                slot, value = (np.concatenate(x) for x in zip(*parts))
                rows.append((slot.astype("<i4").tobytes(), value.astype("<f4").tobytes()))
        slots, values = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(slots, pa.binary()), pa.array(values, pa.binary())], ["label", "slots", "values"])


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most about ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` holds ``doc_id, label``; a document with several labels counts
    once, with the smallest.  Returns ``label, text``.
    """
    labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    rates = {r["label"]: min(1.0, per_label / r["n"]) for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    keep = F.lit(False)
    for label, rate in rates.items():
        keep = keep | ((F.col("label") == label) & (share < rate))
    chosen = labels.filter(keep).limit(2 * per_label * max(1, len(rates)))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


class SparseRows:
    """Feature rows of a bounded sample, held on the driver for fitting."""

    def __init__(self, sample: DataFrame, min_deviation: float = 9.0):
        rows = sample.mapInArrow(_features, "label int, slots binary, values binary").collect()
        rows.sort(key=lambda r: (r.label, bytes(r.slots), bytes(r["values"])))
        self.labels = np.array([r.label for r in rows], dtype=np.int64)
        slots = [np.frombuffer(r.slots, dtype="<i4") for r in rows]
        self.slots = np.concatenate(slots) if rows else np.zeros(0, dtype=np.int32)
        self.values = np.concatenate([np.frombuffer(r["values"], dtype="<f4") for r in rows]) if rows else np.zeros(0, dtype=np.float32)
        self.row = np.repeat(np.arange(len(rows)), [len(s) for s in slots])
        self.keep_telling(min_deviation)

    def keep_telling(self, min_deviation: float) -> None:
        """Leave out slots whose share of texts differs between the labels by chance at most.

        A slot stays if its share under some label lies ``min_deviation``
        standard errors or more from its share under the others.  The rest
        would only be learnt by heart.
        """
        n, has = len(self.labels), np.bincount(self.slots, minlength=2 * SLOTS).astype(float)
        telling = np.zeros(2 * SLOTS, dtype=bool)
        for label in np.unique(self.labels):
            own = self.labels == label
            size, count = own.sum(), np.bincount(self.slots[own[self.row]], minlength=2 * SLOTS)
            if 0 < size < n:
                share = has / n
                error = np.sqrt(share * (1 - share) * (1 / size + 1 / (n - size))) + 1e-12
                telling |= np.abs(count / size - (has - count) / (n - size)) >= min_deviation * error
        telling &= has > 0
        kept = telling[self.slots]
        self.slots, self.values, self.row = self.slots[kept], self.values[kept], self.row[kept]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.slots] * self.values, minlength=len(self.labels))

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.slots, weights=residuals[self.row] * self.values, minlength=2 * SLOTS)


def fit_weights(
    rows: SparseRows,
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    extra: np.ndarray,
    used: np.ndarray,
    penalty: float = 1e-5,
    steps: int = 150,
    rate: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and a few ``extra`` parameters by adaptive gradient steps.

    ``loss`` gives the gradients of the mean loss by score and by ``extra``.
    Only rows marked in ``used`` count.
    """
    weights = np.zeros(2 * SLOTS)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(extra), np.zeros_like(extra)]
    for step in range(1, steps + 1):
        by_score, by_extra = loss(rows.scores(weights), extra)
        gradients = (rows.gradient(np.where(used, by_score, 0.0)) + penalty * weights, by_extra)
        for k, (value, g) in enumerate(zip((weights, extra), gradients)):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights, extra


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
