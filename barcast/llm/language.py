"""Language identification by a linear-chain conditional random field over words.

Every word of a line gets a language by forward-backward: its prefix, suffix,
byte n-grams and presence in a lexicon speak for languages, and learned
transitions say how seldom writers switch between words.  A text's language is
the one that most of its words are expected to be in, so code-switched texts
are weighed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.hashed_text import labelled_sample
from barcast.llm.tables import read_table
from barcast.llm.textblocks import TextBlock, text_blocks

UNDETERMINED = "und"
_BITS = 14
_FAMILIES = 4  # prefix, suffix, n-grams, whole word
#: Longer lines are cut into chains of this many words, so that no text needs one long run of steps.
_CHAIN_WORDS = 64
_LETTER_BYTE = np.zeros(256, dtype=bool)
_LETTER_BYTE[65:91] = _LETTER_BYTE[97:123] = _LETTER_BYTE[128:] = True


def _word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, their lines, and the hashed features that speak for their language.

    Gives each word's start, its line, its prefix, suffix and whole-word slots,
    the n-gram slots of all words in a row, and each word's first n-gram.
    """
    data = block.data
    inside = _LETTER_BYTE[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cut = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    before[cut], after[cut - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    lines = np.cumsum(data == 0x0A)[starts] if len(data) else starts
    owner = np.searchsorted(block.offsets, starts, side="right") - 1
    sizes = ends - starts
    slot = lambda h, family: (h >> np.uint64(64 - _BITS)).astype(np.int64) + (family << _BITS)
    fixed = np.stack(
        [
            slot(block.hashes(starts, starts + np.minimum(sizes, 3)), 0),
            slot(block.hashes(ends - np.minimum(sizes, 3), ends), 1),
            slot(block.hashes(starts, ends), 3),
        ]
    )
    counts = np.maximum(1, sizes - 2)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - starts, counts)
    code = data[at].astype(np.uint32)
    for k in (1, 2):
        inner = at + k < np.repeat(ends, counts)
        code = code << np.uint32(8) | np.where(inner, data[np.minimum(at + k, len(data) - 1)], 0).astype(np.uint32)
    grams = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)).astype(np.int64) + (2 << _BITS)
    return owner, lines, fixed, grams, first


@dataclass(frozen=True)
class LanguageModel:
    """Weights of features by language, and log-potentials of a language following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, fixed: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        out = self.weights[fixed].sum(axis=0)
        if len(first) > 1:
            out += np.add.reduceat(self.weights[grams], first[:-1], axis=0) / np.diff(first)[:, None]
        return out


def chains(owner: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain: up to 64 words in a row of one line of one text."""
    if not len(owner):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (lines[1:] != lines[:-1])]))
    place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    first = np.flatnonzero(place % _CHAIN_WORDS == 0)
    return first, np.diff(np.append(first, len(owner)))


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language, and the expected transition counts.

    All chains advance together, the longest first, so that step ``t`` works on
    one slice of those that still have a word ``t``.
    """
    potential = np.exp(emissions - emissions.max(axis=1, keepdims=True)) if len(emissions) else emissions
    step = np.exp(transitions)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(1, steps + 1), side="right")
    ahead = np.empty_like(potential)
    for t in range(steps):
        at = first[: active[t]] + t
        value = potential[at] * (ahead[at - 1] @ step) if t else potential[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    behind = np.ones_like(potential)
    expected = np.zeros_like(step)
    for t in range(steps - 2, -1, -1):
        at = first[: active[t + 1]] + t
        later = potential[at + 1] * behind[at + 1]
        value = later @ step.T
        norm = (ahead[at] * value).sum(axis=1, keepdims=True)
        expected += step * ((ahead[at] / norm).T @ later)
        behind[at] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / np.maximum(both.sum(axis=1, keepdims=True), 1e-300), expected


def fit_language_model(documents: DataFrame, per_language: int = 400, epochs: int = 12, max_bytes: int = 8_000_000) -> LanguageModel:
    """Fit on ``doc_id, text, lang``, with about ``per_language`` documents of each language.

    Every word of a document bears its language.  Lines of different documents
    are joined in pairs, so that the model also sees switches.  Training text
    beyond ``max_bytes`` is left out, which bounds the driver's memory.
    """
    languages = sorted(r["lang"] for r in documents.select("lang").dropna().distinct().collect())
    index = F.create_map(*[x for i, lang in enumerate(languages) for x in (F.lit(lang), F.lit(i))]) if languages else F.create_map()
    labels = documents.filter(F.col("lang").isNotNull()).select("doc_id", index[F.col("lang")].cast("int").alias("label")) if languages else None
    width = len(languages)
    weights, transitions = np.zeros((_FAMILIES << _BITS, width)), np.zeros((width, width))
    if width < 2:
        return LanguageModel(languages, weights, transitions)
    lines = [(line, r.label) for r in sorted(labelled_sample(documents, labels, per_language).dropna().collect()) for line in r.text.split("\n") if line.strip()]
    rng = np.random.default_rng(7)
    rng_order = rng.permutation(len(lines))
    total, batches, batch, size = 0, [], [], 0
    for i in rng_order:
        batch.append(lines[i])
        size += len(lines[i][0])
        if size > 100_000:
            batches.append(batch)
            total, batch, size = total + size, [], 0
            if total > max_bytes // 2:
                break
    batches += [batch] if batch else []
    ready = []
    for batch in batches:
        (block,) = text_blocks(pa.array([text for text, _ in batch], pa.string()), lower=True, block_bytes=1 << 40)
        owner, _, fixed, grams, first = _word_features(block)
        ready.append((np.array([label for _, label in batch])[owner], owner // 2, fixed, grams, first))
    squares = [np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)]
    for _ in range(epochs):
        for truth, owner, fixed, grams, first in ready:
            if not len(truth):
                continue
            model = LanguageModel(languages, weights, transitions)
            start, length = chains(owner, np.zeros_like(owner))
            chance, expected = forward_backward(model.emissions(fixed, grams, first), transitions, start, length)
            residual = chance
            residual[np.arange(len(truth)), truth] -= 1
            seen = np.zeros_like(expected)
            inner = np.ones(len(truth) - 1, dtype=bool)
            inner[start[1:] - 1] = False
            np.add.at(seen, (truth[:-1][inner], truth[1:][inner]), 1)
            counts = np.diff(first)
            gradient = np.empty_like(weights)
            spread = np.repeat(residual / counts[:, None], counts, axis=0)
            for k in range(width):
                gradient[:, k] = np.bincount(fixed.ravel(), np.tile(residual[:, k], len(fixed)), len(weights)) + np.bincount(grams, spread[:, k], len(weights))
            for value, g, square in zip((weights, transitions), (gradient / len(truth) + 1e-6 * weights, (expected - seen) / len(truth)), squares):
                square += g * g
                value -= 0.3 * g / np.sqrt(square)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def _predict(column: pa.Array, model: LanguageModel) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, languages and scores, for blocks of texts."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    width = len(names) - 1
    for block in text_blocks(column, lower=True):
        best, score = np.full(block.n, width), np.zeros(block.n)
        if width:
            owner, lines, fixed, grams, first = _word_features(block)
            chance, _ = forward_backward(model.emissions(fixed, grams, first), model.transitions, *chains(owner, lines))
            sums = np.stack([np.bincount(owner, chance[:, k], block.n) for k in range(width)], axis=1)
            lettered = pc.fill_null(pc.match_substring_regex(column.slice(block.first, block.n), r"\pL"), False).to_numpy(zero_copy_only=False)
            best = np.where(lettered, sums.argmax(axis=1), width)
            score = np.where(lettered, sums.max(axis=1) / np.maximum(1, np.bincount(owner, minlength=block.n)), 0.0)
        yield block.first, block.n, names[best], np.clip(score, 0, 1)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row's whole text.

    ``score`` is the share of the text's words expected to be in the predicted
    language.  A text that is null or has no letter is ``und`` with score 0; so
    is every text when the model knows no language.  Languages that tie go by
    name.  Repeated rows are answered each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, names, score in _predict(batch.column(1), shared.value):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, min_score: float = 0.3) -> DataFrame:
    """The rows, columns unchanged, whose text has a language that at least ``min_score`` of its words are in."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, names, score in _predict(batch.column(place), shared.value):
                yield batch.slice(first, n).filter(pa.array((names != UNDETERMINED) & (score >= min_score)))

    return documents.mapInArrow(keep, documents.schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(documents.filter(~F.coalesce(held_out, F.lit(False))))
    return identify_language(documents, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")
