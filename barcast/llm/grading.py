"""Ordinal grading of texts by a cumulative-link model on hashed features.

One set of text weights is shared by all grades; ordered thresholds cut the
score into grades.  The model gives an expected grade and the probability of
reaching the best one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.hashed_text import SparseRows, fit_weights, labelled_sample, sigmoid, text_scores
from barcast.llm.tables import read_table
from barcast.llm.textblocks import text_blocks


@dataclass(frozen=True)
class GradeModel:
    """Grades ``0`` to ``len(thresholds)``; thresholds rise."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above 0, above 1, and so on."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def _ordered(extra: np.ndarray) -> np.ndarray:
    """Thresholds from a first one and the logarithms of the gaps between them."""
    return np.cumsum(np.concatenate([extra[:1], np.exp(extra[1:])]))


def fit_grade_model(documents: DataFrame, ratings: DataFrame, grades: int, per_grade: int = 3000) -> GradeModel:
    """Fit on ``ratings`` (``doc_id, label`` from 0 to ``grades - 1``).

    Uses about ``per_grade`` documents of each grade, weighted to the grades'
    true shares.  Without ratings every grade is equally likely.
    """
    rows = SparseRows(labelled_sample(documents, ratings, per_grade))
    extra = np.concatenate([[-np.log(max(1, grades - 1))], np.full(max(0, grades - 2), np.log(1.5))])
    y = rows.labels
    if not len(y):
        shares = np.arange(grades - 1, 0, -1) / grades
        return GradeModel(np.zeros(len(rows.gradient(np.zeros(0)))), -np.log(shares / (1 - shares)))
    rated = {r["label"]: r["n"] for r in ratings.dropna().groupBy("label").agg(F.countDistinct("doc_id").alias("n")).collect()}
    share = np.array([rated[label] for label in y]) / np.bincount(y)[y]
    share /= share.sum()

    def loss(scores: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = _ordered(extra)
        above = np.concatenate([np.ones((len(y), 1)), sigmoid(scores[:, None] - cuts), np.zeros((len(y), 1))], axis=1)
        slope = above * (1 - above)
        at = np.arange(len(y))
        chance = np.maximum(above[at, y] - above[at, y + 1], 1e-9)
        by_score = -(slope[at, y] - slope[at, y + 1]) / chance * share
        by_cut = np.zeros(len(cuts) + 2)
        np.add.at(by_cut, y, slope[at, y] / chance * share)
        np.add.at(by_cut, y + 1, -slope[at, y + 1] / chance * share)
        later = np.cumsum(by_cut[1:-1][::-1])[::-1]
        return by_score, later * np.concatenate([[1.0], np.exp(extra[1:])])

    weights, extra = fit_weights(rows, loss, extra, np.ones(len(y), dtype=bool))
    return GradeModel(weights, _ordered(extra))


def grade_documents(documents: DataFrame, model: GradeModel, min_top_probability: float = 0.5) -> DataFrame:
    """Expected grade, probability of the best grade, and selection of each document.

    Returns ``doc_id, expected_grade, top_probability, selected`` for every row.
    A null or empty text has no features and is graded by the thresholds alone;
    an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tails = shared.value.tails(text_scores(block, shared.value.weights))
                top = tails[:, -1]
                columns = [batch.column(0).slice(block.first, block.n), pa.array(tails.sum(axis=1)), pa.array(top), pa.array(top >= min_top_probability)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "top_probability", "selected"])

    schema = "doc_id long, expected_grade double, top_probability double, selected boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(grade, schema)


def select_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: 0 poor, 1 well written but toxic, 2 good; select the good."""
    documents = read_table(spark, data_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("label"))
    return grade_documents(documents, fit_grade_model(documents, ratings, grades=3))
