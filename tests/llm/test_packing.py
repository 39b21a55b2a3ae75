"""Packing keeps every id once, in gapless windows within capacity."""

import os
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm.packing import differencing_partition, fill_windows, pack_documents, token_encoder

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids string"


def test_differencing_gives_near_equal_sums():
    sizes = np.random.default_rng(1).integers(1, 256, 600).tolist()
    part, sums = differencing_partition(sizes, 70)
    assert sums.tolist() == [sum(s for s, p in zip(sizes, part) if p == k) for k in range(70)]
    assert sums.max() - sums.min() <= 0.01 * sums.mean()


def test_window_count_rises_when_capacity_is_exceeded():
    assert sorted(fill_windows([6, 6, 6], 10).tolist()) == [0, 1, 2]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_pieces_give_back_every_document(spark):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [None, "", " ", "one", "one", "two  words\n and\tmore ", "é ü 漢字 's don't", "stop <|endoftext|> here", "long text, " * 3000]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack_documents(documents, RANKS, window=64, group_windows=8, max_piece=16, special_tokens={"<|endoftext|>": 50256}).collect()
    reference = tokenizers.Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = array("I", b"".join(r.ids for r in own)).tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) for r in own)
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(windows.values()) <= 64
    assert pack_documents(documents.filter(F.lit(False)), RANKS).count() == 0


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_very_long_runs_are_encoded():
    encode = token_encoder(RANKS, {})
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    assert len(encode(" " * 1_000_000)) > 0 and len(encode("a" * 1_000_000)) > 0
    text = "one" + " " * 30_000 + "two\n"
    assert array("I", encode(text)).tolist() == reference.encode(text, add_special_tokens=False).ids
