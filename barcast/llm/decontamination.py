"""Find documents that contain items of a benchmark.

The benchmark's items form an inverted index with BM25 weights, scaled so that
an item scores 1 on itself.  Every passage of every document is a query.  All
passages of an Arrow block advance through the index together, by block-max
WAND: a passage whose terms' largest weights cannot reach the threshold is
dropped, then every block of items whose own maxima cannot, and only the rest is
scored.  What is retrieved must also share the wording of the item's question
and of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.slots import slot_counts
from barcast.llm.tables import read_table
from barcast.llm.textblocks import TextBlock, shingle_hashes, text_blocks

_SLOT_BITS = 18
_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 8
#: Bytes as they count for words: signs of ASCII separate like spaces.
_WORD_BYTES = np.array([b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


def _word_blocks(column: pa.Array) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray]]:
    """Blocks of texts, the hashes of their words and each text's first word."""
    for block in text_blocks(column, lower=True):
        block.data = _WORD_BYTES[block.data]
        starts, ends = block.words()
        yield block, block.hashes(starts, ends), block.bounds(starts)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence or line, and that; a single sentence is both."""
    cuts = [m.end() for m in re.finditer(r"[.?!:\n]\s+", text.rstrip())]
    return (text[: cuts[-1]], text[cuts[-1] :]) if cuts else (text, text)


@dataclass(frozen=True)
class ItemIndex:
    """Postings by term, in item order: weights, and their maxima by term and by block of items."""

    ids: list
    parts: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    width: int

    def passages(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first and last word of overlapping passages; every run of ``width`` words lies within one."""
        counts = np.maximum(1, -(-np.diff(bounds) // self.width) - 1)
        text = np.repeat(np.arange(len(counts)), counts)
        start = bounds[text] + self.width * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        return text, start, np.minimum(start + 2 * self.width, bounds[text + 1])

    def search(self, hashes: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, passage, item and score of all passages that reach the threshold."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == hashes)
        term = at[known]
        text, start, end = self.passages(bounds)
        reach = np.concatenate([[0.0], np.cumsum(self.block_max.max(axis=1)[term])])
        a, b = np.searchsorted(known, start), np.searchsorted(known, end)
        live = np.flatnonzero(reach[b] - reach[a] >= threshold)
        for part in np.array_split(live, len(live) // 2000 + 1):
            size = b[part] - a[part]
            if not size.sum():
                continue
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - a[part], size)
            pairs = np.unique(np.repeat(np.arange(len(part)), size) * len(self.terms) + term[place])
            owner, own = pairs // len(self.terms), pairs % len(self.terms)
            cut = np.searchsorted(owner, np.arange(len(part) + 1))
            bound = np.add.reduceat(self.block_max[own], cut[:-1], axis=0)
            possible = bound >= threshold
            for i in np.flatnonzero(possible.any(axis=1)):
                mine = own[cut[i] : cut[i + 1]]
                lists = [np.arange(self.first[t], self.first[t + 1]) for t in mine]
                posting = np.concatenate(lists)
                posting = posting[possible[i, self.items[posting] // _BLOCK_ITEMS]]
                score = np.bincount(self.items[posting], self.weights[posting], len(self.ids))
                for item in np.flatnonzero(score >= threshold):
                    w = part[i]
                    yield int(text[w]), int(start[w]), int(end[w]), int(item), float(score[item])


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's runs of three words (fewer in shorter parts) that a passage holds."""
    size = min(3, len(part))
    return float(np.isin(shingle_hashes(part, size), shingle_hashes(passage, size)).mean()) if size else 1.0


def item_indexes(benchmark: DataFrame, shard_characters: int = 4_000_000) -> Iterator[ItemIndex]:
    """Indexes over ``item_id, text``; a large benchmark is split, so that each fits into memory.

    Word frequencies cover the whole benchmark.  Items without a word are left out.
    """
    benchmark = benchmark.select("item_id", "text").filter("text is not null").distinct()

    def slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, hashes, bounds in _word_blocks(batch.column(0)):
            for first, last in zip(bounds[:-1], bounds[1:]):
                yield np.unique(hashes[first:last]) >> np.uint64(64 - _SLOT_BITS)

    size = benchmark.agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("characters"), F.avg(F.size(F.split("text", r"\s+"))).alias("words")).first()
    held_by = slot_counts(benchmark.select("text"), lambda batch: (s.astype(np.int64) for s in slots(batch)), 1 << _SLOT_BITS)
    shards = -(-(size.characters or 0) // shard_characters)
    for shard in range(shards):
        rows = sorted(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect(), key=str)
        ids, parts, postings, width = [], [], [], 1
        for row in rows:
            (_, words, _), = _word_blocks(pa.array([row.text]))
            if not len(words):
                continue
            terms, counts = np.unique(words, return_counts=True)
            df = np.maximum(1, held_by[(terms >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)])
            weight = np.log1p((size.n - df + 0.5).clip(0.5) / (df + 0.5)) * counts / (counts + _K1 * (1 - _B + _B * len(words) / size.words))
            postings.append((terms, np.full(len(terms), len(ids)), weight / weight.sum()))
            ids.append(row.item_id)
            parts.append(tuple(next(_word_blocks(pa.array([part])))[1] for part in question_and_answer(row.text)))
            width = max(width, len(words))
        if not ids:
            continue
        term, item, weight = (np.concatenate(c) for c in zip(*postings))
        order = np.lexsort((item, term))
        terms, first = np.unique(term[order], return_index=True)
        block_max = np.zeros((len(terms), -(-len(ids) // _BLOCK_ITEMS)), dtype=np.float32)
        np.maximum.at(block_max, (np.searchsorted(terms, term), item // _BLOCK_ITEMS), weight * (1 + 1e-6))
        yield ItemIndex(ids, parts, terms, np.append(first, len(term)), item[order], weight[order], block_max, width)


def _leaks(column: pa.Array, index: ItemIndex, min_score: float, min_overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
    """By row and item, the best passage's score and overlaps."""
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    for block, hashes, bounds in _word_blocks(column):
        for text, start, end, item, score in index.search(hashes, bounds, min_score):
            question, answer = (_overlap(part, hashes[start:end]) for part in index.parts[item])
            if min(question, answer) >= min_overlap:
                key = (block.first + text, item)
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.6, min_overlap: float = 0.6) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every item found in a document.

    ``score`` is the best passage's BM25 score as a share of the item's own.
    Documents without a leak, null and empty texts among them, give no rows;
    repeated rows are reported each.  Without items the result is empty.
    """
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = _leaks(batch.column(1), shared.value, min_score, min_overlap)
                rows = [{"doc_id": batch.column(0)[row].as_py(), "item_id": shared.value.ids[item], "score": s, "question_overlap": q, "answer_overlap": a} for (row, item), (s, q, a) in leaks.items()]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

        found = found.union(documents.mapInArrow(search, schema))
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.6, min_overlap: float = 0.6) -> DataFrame:
    """The rows of ``documents``, columns unchanged, that contain no item of the benchmark."""
    place = documents.columns.index("text")
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _ in _leaks(batch.column(place), shared.value, min_score, min_overlap)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
