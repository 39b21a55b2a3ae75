"""A bigram language model whose counts live in a log-frequency Bloom filter.

Spark counts the words and word pairs of the training texts.  A count is kept as
its order of magnitude: an n-gram of level ``q`` enters the filter ``q`` times,
with the numbers 1 to ``q``.  To read a level back, a worker asks for 1, 2 and so
on until the filter says no, so an error can only raise a count.  The filter is
broadcast in shards of bounded size, which the workers ask one after another;
probabilities interpolate the pair's and the word's counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.tables import read_table, written
from barcast.llm.textblocks import mix, text_blocks

#: Stands for the end of a text, and for what comes before its first word.
_END = np.uint64(0x5851F42D4C957F2C)
_PROBES = 3
_SEGMENT_BITS = 16
_SMOOTHING = 0.1
#: So many words are looked up at a time, each time in all shards.
_GROUP_WORDS = 1 << 20
_PROBED_AT_ONCE = 1 << 16


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, number of rows, hashes of the words and of the pairs they end, first word of each text.

    Hashes of words are even, those of pairs odd.  Every text ends with the end sign.
    """
    for block in text_blocks(column, lower=True):
        starts, ends = block.words()
        bounds = block.bounds(starts)
        words = np.insert(block.hashes(starts, ends), bounds[1:], _END) & ~np.uint64(1)
        bounds = bounds + np.arange(len(bounds))
        before = np.concatenate([words[-1:], words[:-1]])
        yield block.first, block.n, words, mix(before * np.uint64(3) + words) | np.uint64(1), bounds


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over all words and word pairs of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, pairs, _ in _grams(batch.column(0)):
                grams, n = np.unique(np.concatenate([words, pairs]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _segments(grams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of the filter that holds each n-gram; it never falls as the hashes rise."""
    return (grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def _places(grams: np.ndarray, level: int, segment: np.ndarray) -> np.ndarray:
    """The bits of n-grams at one level; all bits of an n-gram lie in one segment."""
    h = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    inner = np.stack([h >> np.uint64(16 * k) for k in range(_PROBES)]) & np.uint64((1 << _SEGMENT_BITS) - 1)
    return (segment << np.uint64(_SEGMENT_BITS)) + inner


def _read(shard: Broadcast) -> np.ndarray:
    """The bits of a shard; where they lie on disk and can be read again, the process does not keep them."""
    bits = shard.value
    if getattr(shard, "_path", None):
        vars(shard).pop("_value", None)
    return bits


@dataclass(frozen=True)
class BigramModel:
    """The filter in shards of ``shard_segments`` segments, and the mean count of the words and of the pairs of each level (0 for level 0)."""

    shards: list[Broadcast]
    segments: int
    shard_segments: int
    word_means: np.ndarray
    pair_means: np.ndarray
    tokens: int
    vocabulary: int
    share: float

    def levels(self, grams: np.ndarray, most: int) -> np.ndarray:
        """The level of each n-gram, by asking its shard until it says no.

        The shards are read one after another and not kept, so that memory does not grow with the filter.
        """
        own, place = np.unique(grams, return_inverse=True)
        level = np.zeros(len(own), dtype=np.uint8)
        segment = _segments(own, self.segments)
        cuts = np.searchsorted(segment, np.arange(len(self.shards) + 1, dtype=np.uint64) * np.uint64(self.shard_segments))
        for k, shard in enumerate(self.shards):
            bits = _read(shard) if cuts[k] < cuts[k + 1] else None
            for start in range(cuts[k], cuts[k + 1], _PROBED_AT_ONCE):
                open_ = np.arange(start, min(start + _PROBED_AT_ONCE, cuts[k + 1]))
                for step in range(1, most):
                    at = _places(own[open_], step, segment[open_] - np.uint64(k * self.shard_segments))
                    open_ = open_[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)]
                    if not len(open_):
                        break
                    level[open_] = step
        return level[place]

    def log_probabilities(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Base-10 logarithms of the probability of each word after the one before it."""
        top = len(self.word_means) - 1, len(self.pair_means) - 1
        levels = self.levels(np.concatenate([words, pairs]), max(top) + 1)
        counts = self.word_means[np.minimum(levels[: len(words)], top[0])]
        before = np.concatenate([counts[-1:], counts[:-1]])
        joint = np.minimum(self.pair_means[np.minimum(levels[len(words) :], top[1])], before)
        alone = (counts + _SMOOTHING) / (self.tokens + _SMOOTHING * (self.vocabulary + 1))
        return np.log10((1 - self.share) * alone + self.share * joint / np.maximum(before, 1))


def fit_bigram_model(counts: DataFrame, share: float = 0.1, bits_per_entry: int = 10, shard_bytes: int = 16 << 20) -> BigramModel:
    """Put the counts of ``gram, n`` into a filter.

    ``share`` is the weight of pairs beside single words.  The filter grows with
    the number of n-grams and holds every level of all of them; it is cut into
    shards of at most ``shard_bytes`` (one segment at least).
    """
    level = (F.floor(F.log2("n")) + 1).cast("int")
    graded = counts.select("gram", "n", level.alias("level"), (F.col("gram") % 2 != 0).alias("pair"))
    table = {(r.pair, r.level): (r.grams, r.total) for r in graded.groupBy("pair", "level").agg(F.count("*").alias("grams"), F.sum("n").alias("total")).collect()}
    entries = sum(level * grams for (_, level), (grams, _) in table.items())
    segments = max(1, -(-entries * bits_per_entry >> _SEGMENT_BITS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for batch in batches:
            grams, levels = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for step in range(1, int(levels.max(initial=0)) + 1):
                own = grams[levels >= step]
                at = np.unique(_places(own, step, _segments(own, segments)))
                segment, first = np.unique(at >> np.uint64(_SEGMENT_BITS), return_index=True)
                for s, inner in zip(segment.tolist(), np.split(at & np.uint64((1 << _SEGMENT_BITS) - 1), first[1:])):
                    filled.setdefault(s, np.zeros(1 << _SEGMENT_BITS, dtype=bool))[inner] = True
        packed = [np.packbits(bits, bitorder="little").tobytes() for bits in filled.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(filled), pa.int64()), pa.array(packed, pa.binary())], ["segment", "bits"])

    segment = F.shiftrightunsigned(F.shiftrightunsigned("gram", 32) * F.lit(segments).cast("long"), 32)
    filled = written(graded.repartition(segment).select("gram", "level").mapInArrow(fill, "segment long, bits binary"), "filter")
    size = 1 << (_SEGMENT_BITS - 3)
    shard_segments = max(1, min(segments, shard_bytes // size))
    shards: list[Broadcast] = []
    bits = np.zeros(shard_segments * size, dtype=np.uint8)
    for row in filled.orderBy("segment").toLocalIterator(prefetchPartitions=True):
        while row.segment >= (len(shards) + 1) * shard_segments:
            shards.append(counts.sparkSession.sparkContext.broadcast(bits))
            bits = np.zeros_like(bits)
        start = (row.segment - len(shards) * shard_segments) * size
        bits[start : start + size] = np.frombuffer(row.bits, dtype=np.uint8)
    while len(shards) * shard_segments < segments:
        shards.append(counts.sparkSession.sparkContext.broadcast(bits))
        bits = np.zeros_like(bits)

    def means(pair: bool) -> np.ndarray:
        top = max((level for p, level in table if p == pair), default=0)
        held = [table.get((pair, level), (0, 0)) for level in range(top + 1)]
        return np.array([total / grams if grams else 0.0 for grams, total in held])

    words = [v for (pair, _), v in table.items() if not pair]
    return BigramModel(shards, segments, shard_segments, means(False), means(True), sum(total for _, total in words), sum(grams for grams, _ in words), share)


def score_texts(documents: DataFrame, counts: DataFrame, model: BigramModel, common_words: int = 1 << 19) -> DataFrame:
    """Adds ``n_tokens, n_known, base_score, score`` to every row of ``doc_id, text, held_out``.

    ``score`` is the model's base-10 log-probability of the text, ``base_score``
    the one by exact counts of single words, ``n_known`` how many tokens the
    training texts hold.  A null or empty text has one token, its end.  Repeated
    rows are scored each; an empty table gives no rows.

    Counts of words above a share of ``1 / common_words`` of all tokens, of which
    there can be no more than that, are looked up in the tasks; the others are joined.
    """
    words = counts.filter("gram % 2 = 0")
    often = sorted((r.gram, r.n) for r in words.filter(F.col("n") > model.tokens / common_words).collect())
    shared = documents.sparkSession.sparkContext.broadcast((np.array([g for g, _ in often], dtype=np.int64), np.array([n for _, n in often], dtype=np.int64)))
    total = model.tokens + _SMOOTHING * (model.vocabulary + 1)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        group, size = [], 0
        for batch in batches:
            for first, n, words, pairs, bounds in _grams(batch.column(1)):
                group.append((batch.column(0).slice(first, n), batch.column(2).slice(first, n), words, pairs, bounds))
                size += len(words)
                if size >= _GROUP_WORDS:
                    yield group
                    group, size = [], 0
        if group:
            yield group

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, often_n = shared.value
        row = TaskContext.get().partitionId() << 40
        for group in groups(batches):
            chances = model.log_probabilities(np.concatenate([g[2] for g in group]), np.concatenate([g[3] for g in group]))
            for (ids, held_out, words, _, bounds), chance in zip(group, np.split(chances, np.cumsum([len(g[2]) for g in group])[:-1])):
                n = len(ids)
                sums = lambda values: np.add.reduceat(values, bounds[:-1])
                own = words.view(np.int64)
                place = np.minimum(np.searchsorted(often, own), max(0, len(often) - 1))
                found = often[place] == own if len(often) else np.zeros(len(own), dtype=bool)
                logs = np.zeros(len(own))
                logs[found] = np.log10((often_n[place[found]] + _SMOOTHING) / total)
                rare = np.flatnonzero(~found)
                rare_words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(own[rare]))
                columns = [
                    pa.array(np.arange(row, row + n)), ids, held_out, pa.array(np.diff(bounds)), pa.array(sums(found.astype(np.int64))),
                    pa.array(sums(logs)), pa.array(sums(chance)), rare_words,
                ]
                row += n
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_common", "common_score", "score", "rare"])

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, score double, rare array<long>"
    scored = written(documents.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(score, schema), "scores")
    n = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left").groupBy("row")
    rare = rare.agg(F.count_if(n > 0).alias("n_rare"), F.sum(F.log10((n + _SMOOTHING) / total)).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model of nine tenths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    counts = written(count_grams(documents.filter("not held_out")), "grams")
    model = fit_bigram_model(counts)
    scored = score_texts(documents, counts, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
