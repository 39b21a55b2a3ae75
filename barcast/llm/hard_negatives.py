"""Hard negatives of anchor vectors, found exactly by lists that clusters of anchors share.

Anchors that point in similar directions form a cluster.  A candidate's inner
product with any member is at most its length times the cosine of its angle to
the cluster's centre less the cluster's width.  Candidates are sorted by that
bound once for each cluster; every member walks the list and stops where the
bound certifies that nothing better follows.  Candidates are dealt into groups
of bounded size, one task each, and the anchors stream past every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.tables import read_table, written
from barcast.llm.vectors import all_finite, longest, scaled_floors

#: Most candidates that one task holds in memory.
GROUP_ROWS = 1 << 17
#: Cluster centres are fitted to so many anchors at most; every anchor is then assigned and searched for.
CENTRE_SAMPLE = 4096
CLUSTERS = 16
_MEMBERS = 512
_CHUNK = 4096
_FOUND = "anchor_id long, other_id long, score long"


def fit_centres(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centres of the directions of ``vectors`` by spherical k-means, begun with vectors far apart."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    centres = units[:1]
    while len(centres) < min(clusters, len(units)):
        centres = np.vstack([centres, units[(units @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.array([units[own == c].sum(axis=0) for c in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1)
    return np.arccos(np.clip(vectors @ centre / np.where(lengths > 0, lengths, 1), -1, 1))


class CandidateGroup:
    """One task's candidates; rows repeated in full count once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((*vectors.T[:1], labels, ids))
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        self.ids, self.labels, self.vectors = ids[new], labels[new], vectors[new]
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def sort_for(self, centre: np.ndarray, width: float) -> None:
        """Sorts the candidates by how large their product with a unit member of the cluster can be."""
        bounds = self.lengths * np.cos(np.maximum(0, _angles(self.vectors, centre) - width - 1e-7))
        self.order = np.argsort(-bounds)
        self.bounds = bounds[self.order]

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """Each member's ``k`` best candidates with scores in each of its ranges: member, id and score.

        ``lowest`` and ``highest`` hold a row of ranges for each member; ``same``
        asks for candidates of the member's label, else of all others.
        """
        ranges = lowest.shape[1]
        least, lengths = lowest.astype(np.float64).copy(), np.linalg.norm(vectors, axis=1)
        slots, scores, found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        at, size = 0, 64
        active = np.arange(len(ids))
        while at < len(self.order):
            reach = lengths * self.bounds[at] + 1e-9 * lengths * abs(self.bounds[at]) + 1e-3
            active = np.flatnonzero((reach[:, None] >= least).any(axis=1))
            if not len(active):
                break
            part = self.order[at : at + size]
            product = vectors[active] @ self.vectors[part].T
            fits = ((labels[active, None] == self.labels[part]) == same) & (ids[active, None] != self.ids[part])
            for r in range(ranges):
                inside = np.where(fits & (product >= least[active, r, None]) & (product <= highest[active, r, None]), product, -np.inf)
                if inside.shape[1] > k:
                    inside[inside < np.partition(inside, -k, axis=1)[:, -k, None]] = -np.inf
                row, column = np.nonzero(inside > -np.inf)
                slots = np.concatenate([slots, active[row] * ranges + r])
                scores = np.concatenate([scores, inside[row, column]])
                found = np.concatenate([found, self.ids[part[column]]])
            order = np.lexsort((found, -scores, slots))
            slots, scores, found = slots[order], scores[order], found[order]
            rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
            full = rank == k - 1
            least[slots[full] // ranges, slots[full] % ranges] = scores[full]
            slots, scores, found = (x[rank < k] for x in (slots, scores, found))
            at, size = at + size, min(2 * size, _CHUNK)
        pairs = np.unique(np.stack([slots // ranges, found, scores.astype(np.int64)]), axis=1)
        return pairs[0], pairs[1], pairs[2]


def _best_in_groups(rows: DataFrame, anchors: DataFrame, groups: int, width: int, scale: int, centres: np.ndarray, spread: np.ndarray, same: bool, k: int, percent: int) -> DataFrame:
    """``anchor_id, other_id, score``: the ``k`` best rows of every group for each anchor.

    With ``same``, of the anchor's label; else of other labels, for each of its
    ``scores`` those between ``percent`` % of it and itself.
    """
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"), F.lit(-1).alias("cluster"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), "cluster", "id", "label", "vector", "scores")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        group, cluster = None, -1
        for batch in batches:
            clusters = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(clusters)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                for at in range(first, last, last - first if clusters[first] < 0 else _MEMBERS):
                    run = batch.slice(at, min(last - at, last - first if clusters[first] < 0 else _MEMBERS))
                    own = run.column(2).to_numpy(), run.column(3).to_numpy(), scaled_floors(run.column(4), width, scale)
                    if clusters[first] < 0:
                        kept.append(own)
                        continue
                    if not kept and group is None:
                        continue
                    if group is None:
                        group = CandidateGroup(*(np.concatenate(c) for c in zip(*kept)))
                        kept.clear()
                    if cluster != clusters[first]:
                        cluster = clusters[first]
                        group.sort_for(centres[cluster], spread[cluster])
                    if same:
                        highest = np.full((run.num_rows, 1), np.inf)
                        lowest = -highest
                    else:
                        lists = run.column(5).to_pylist()
                        highest = np.array([s + [-1] * (k - len(s)) for s in lists], dtype=np.int64)
                        lowest = np.where(highest < 0, np.inf, -(-percent * highest // 100))
                    member, other, score = group.walk(*own, lowest, highest, same, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[0][member]), pa.array(other), pa.array(score)], ["anchor_id", "other_id", "score"])

    return candidates.union(asked).repartitionById(groups, "part").sortWithinPartitions("cluster").mapInArrow(search, _FOUND)


def _ranked(frame: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, ties by smaller ``other_id``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
    return frame.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows of ``vec_id, embedding, label``.

    An anchor's positives are the ``k`` other rows of its label with the highest
    inner product; for each, its ``k`` best negatives score between ``percent`` %
    of the positive and the positive itself.  Products are of the whole numbers
    ``floor(scale * entry)`` and exact up to 2^53.  Rows with a null id or label, or
    with a null, NaN or infinite entry take no part; shorter vectors count as
    ending in zeros.  Rows repeated in full count once, and of anchors that share
    an id the smallest vector is asked for.  Without rows the result is empty.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite("embedding")
    rows = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("asked"))
    n, width = longest(rows, "vector")
    spark = vectors.sparkSession
    groups = max(-(-n // GROUP_ROWS), min(2 * spark.sparkContext.defaultParallelism, 64))
    anchors = rows.filter("asked").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    sample = anchors.orderBy(F.xxhash64("id")).limit(CENTRE_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    centres = fit_centres(scaled_floors(sample, width, scale), CLUSTERS)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = scaled_floors(batch.column(1), width, scale)
            cluster = (own @ centres.T).argmax(axis=1)
            angle = np.zeros(len(own))
            for c in np.unique(cluster):
                angle[cluster == c] = _angles(own[cluster == c], centres[c])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(angle)], [*batch.schema.names, "cluster", "angle"])

    kind = dict(anchors.dtypes)["vector"]
    anchors = written(anchors.select("id", "vector", "label").mapInArrow(assign, f"id long, vector {kind}, label long, cluster int, angle double"), "anchors")
    spread = np.zeros(len(centres))
    for row in anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect():
        spread[row.cluster] = row.angle

    def best(asked: DataFrame, same: bool) -> DataFrame:
        return _best_in_groups(rows, asked, groups, width, scale, centres, spread, same, k, percent)

    positives = _ranked(best(anchors.withColumn("scores", F.lit(None).cast("array<long>")), True), ["anchor_id"], k)
    positives = written(positives.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    found = best(anchors.join(scores, "id"), False).join(positives, "anchor_id")
    found = found.filter(f"{percent} * positive_score <= 100 * score and score <= positive_score")
    ranked = _ranked(found, ["anchor_id", "positive_id"], k)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings``, with the label of every seventh moved on by one."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
