"""Quality rules and a hashed n-gram quality model, scored in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.hashed_text import SparseRows, fit_weights, labelled_sample, sigmoid, text_scores
from barcast.llm.tables import read_table
from barcast.llm.textblocks import TextBlock, shingle_hashes, text_blocks

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEW_LINE = 0x0A

RULES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality_probability double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed features; ``slope`` and ``intercept`` calibrate their sum."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def _calibrate(scores: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve of the label's probability by score, with softened targets."""
    positives, negatives = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    x = np.stack([scores, np.ones_like(scores)], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weight * (p - target)))
        beta -= np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Fit logistic regression on ``labels`` (``doc_id, label``; 1 is good).

    Uses about ``per_label`` documents of each label.  A fifth of them is held
    out to calibrate the probability to the labels' true shares.  With no label
    or only one, every text gets the same probability: 1.0, or that label's.
    """
    counts = {r["label"]: r["n"] for r in labels.dropna().groupBy("label").agg(F.countDistinct("doc_id").alias("n")).collect()}
    rows = SparseRows(labelled_sample(documents, labels, per_label))
    y = rows.labels.astype(float)
    if len(set(rows.labels.tolist())) < 2:
        return QualityModel(np.zeros(len(rows.gradient(y))), 0.0, 40.0 if not len(y) or y[0] else -40.0)
    held = np.arange(len(y)) % 5 == 0
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))

    def loss(scores: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual = (sigmoid(scores + extra[0]) - y) * share * ~held
        return residual, np.array([residual.sum()])

    weights, extra = fit_weights(rows, loss, np.zeros(1), ~held)
    seen = np.bincount(rows.labels, minlength=2)
    true_share = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(1, seen)
    slope, intercept = _calibrate(rows.scores(weights)[held] + extra[0], y[held], true_share[rows.labels][held])
    return QualityModel(weights, slope, intercept + slope * extra[0])


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of hashes that an owner has several times, and of all but the first of those."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    several, later = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    several[order[1:][same]] = several[order[:-1][same]] = later[order[1:][same]] = True
    return several, later


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, repeated lines and repeated words of each text."""
    starts, ends = block.words()
    first_word = block.bounds(starts)
    n_words = np.diff(first_word)
    owner = np.repeat(np.arange(block.n), n_words)
    lengths = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)])

    words = block.hashes(starts, ends)
    windows = shingle_hashes(words, 3)
    whole = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, dtype=np.int64)
    several, _ = _repeats(owner[whole], windows[whole])
    covered = np.zeros(len(words) + 3, dtype=bool)
    for k in range(3):
        covered[whole[several] + k] = True

    breaks = np.flatnonzero(block.data == _NEW_LINE)
    line_start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(block.data)]
    line_end = np.append(line_start, len(block.data))[1:]
    line_end = np.where(block.data[line_end - 1] == _NEW_LINE, line_end - 1, line_end) if len(line_end) else line_end
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_owner = np.searchsorted(block.offsets, line_start, side="right") - 1
    _, later = _repeats(line_owner, block.hashes(line_start, line_end))
    return {
        "n_words": n_words,
        "word_chars": _per_text(lengths[ends] - lengths[starts], first_word),
        "n_symbols": _per_text(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_owner[later], minlength=block.n),
        "n_repeat_words": _per_text(covered[: len(words)], first_word),
    }


def apply_quality_rules(documents: DataFrame, model: QualityModel, min_words: int = 50, max_repeat_percent: int = 50, min_quality: float = 0.5) -> DataFrame:
    """Counts, rule verdicts and model quality for every document's whole text.

    Adds the columns of ``RULES_SCHEMA`` to ``doc_id``.  A text fails the base
    rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them in repeated three-word windows; the others
    are kept from a calibrated probability of ``min_quality`` up.  A null text
    has no words.  Repeated rows are judged each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts = text_counts(block)
                n, repeated = counts["n_words"], counts["n_repeat_words"]
                failed = (n < min_words) | (100 * repeated > max_repeat_percent * n)
                quality = shared.value.probability(text_scores(block, shared.value.weights))
                columns = [batch.column(0).slice(block.first, block.n), *map(pa.array, counts.values()), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= min_quality))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "base_failed", "quality_probability", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, f"doc_id long, {RULES_SCHEMA}")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the keep or drop verdict for every document of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    judged = apply_quality_rules(documents, fit_quality_model(documents, labels))
    return judged.select(*(c for c in judged.columns if c != "quality_probability"), "quality_probability")
