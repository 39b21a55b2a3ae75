"""Sharding on small made-up texts: even shards, gapless slots, equal texts together."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barcast.llm import sharding


def check(spark, rows, shards):
    table = spark.createDataFrame([(i, text, 5) for i, text in rows], "doc_id long, text string, shard int").repartition(3)
    found = sharding.shard_documents(table, shards).collect()
    assert found and len(found) == len(rows)
    texts = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == texts
    slots, places = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        places[r.text_crc32, r.size][r.shard] += 1
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return places


def test_equal_texts_lie_together(spark):
    texts = [f"copied {i // 4}" for i in range(200)] + [f"single {i}é" for i in range(150)] + [None, "", None]
    places = check(spark, list(enumerate(texts)), 8)
    assert max(map(len, places.values())) == 1


def test_a_group_larger_than_a_shard_is_cut_and_others_are_not(spark):
    texts = ["huge"] * 200 + [f"pair {i // 2}" for i in range(100)] + [f"single {i}" for i in range(200)]
    places = check(spark, list(enumerate(texts)), 5)
    cut = [key for key, found in places.items() if len(found) > 1]
    assert len(cut) <= 5 and max(max(p.values()) for p in places.values()) >= 80


def test_without_room_texts_swap_places(spark):
    places = check(spark, [(i, f"pair {i % 160}") for i in range(320)], 4)
    assert sum(len(p) > 1 for p in places.values()) < 40  # dealt in turn, about 120 would be cut


def test_repeated_rows_and_few_rows(spark):
    check(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None), (2, "b")], 8)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert not sharding.shard_documents(empty).collect()


@pytest.mark.parametrize("seed", range(5))
def test_quotas_hold_whatever_asks_to_move(seed):
    rng = np.random.default_rng(seed)
    waiting = rng.integers(0, 9, size=(4, 4, 8)) * (1 - np.eye(4, dtype=int))[:, :, None]
    load = waiting.sum(axis=(1, 2)) + rng.integers(0, 5, size=4)
    quota = load + rng.integers(0, 20, size=4) * (seed % 2)
    let = sharding.admitted(waiting, load, quota)
    moved = np.array([[waiting[s, t, : let[s, t]].sum() for t in range(4)] for s in range(4)])
    assert (load + moved.sum(axis=0) - moved.sum(axis=1) <= quota).all()
    assert seed % 2 == 0 or moved.sum() > 0
