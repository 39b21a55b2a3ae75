"""Sharding of documents by balanced label propagation.

Every document starts in a shard with room for it.  In each round it asks to
move to the shard that holds most of the documents linked to it; links are
equal texts.  Quotas decide how many may move between two shards at once, so
that no shard ever holds more than its share.  Documents without links fill what
is left, which makes the shards' row counts equal to within one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.tables import read_table, written

#: Waiting documents are let through in so many steps; a finer division fills shards more closely in a round.
STEPS = 256
ROUNDS = 12
_PARTS = 512


def _numbered(frame: DataFrame, key: Column, name: str) -> DataFrame:
    """Adds a gapless number from 0 within each value of ``key``, counted in parts so that no task holds a whole key.

    ``frame`` has a column ``part``.
    """
    keyed = frame.withColumn("_key", key)
    counts = keyed.groupBy("_key", "part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_key", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("_key", "part").orderBy("doc_id", "size", "text_crc32"))
    numbers = keyed.withColumn("_own", own).join(F.broadcast(first), ["_key", "part"])
    return numbers.withColumn(name, (F.col("_first") + F.col("_own") - 1).cast("long")).drop("_key", "_first", "_own")


def admitted(waiting: np.ndarray, load: np.ndarray, quota: np.ndarray) -> np.ndarray:
    """How many steps of the documents that wait to move from one shard to another may do so.

    ``waiting`` counts them by present shard, wanted shard and step.  Shards stay
    within ``quota``, whatever leaves them in the same round included.
    """
    shards, _, steps = waiting.shape
    total = np.concatenate([np.zeros((shards, shards, 1), dtype=np.int64), waiting.cumsum(axis=2)], axis=2)
    let, moved = np.full((shards, shards), steps), total[:, :, -1].copy()
    while True:
        room = quota - load + moved.sum(axis=1) - moved.sum(axis=0)
        t = int(room.argmin())
        if room[t] >= 0:
            return let
        # Hold back the last of those who come from the shard with the most room to keep them.
        s = int(np.where(moved[:, t] > 0, room, room.min() - 1).argmax())
        let[s, t] = np.searchsorted(total[s, t], moved[s, t]) - 1
        moved[s, t] = total[s, t, let[s, t]]


def _round(linked: DataFrame, load: np.ndarray, quota: np.ndarray, number: int) -> tuple[DataFrame, np.ndarray]:
    """One round of moves, and how many documents went from each shard to each other.

    In every other round a document may ask for any shard, else only for one with room.
    """
    shards = len(quota)
    cells = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
    places = cells.groupBy("link").agg(F.collect_list(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("places"), F.sum("n").alias("members"))
    open_shards = F.array(*(F.lit(bool(number % 2 == 0 or q > n)) for q, n in zip(quota, load)))
    allowed = F.filter("places", lambda p: (p.shard == F.col("shard")) | F.element_at(open_shards, p.shard + 1))
    # Equal texts wait in one step and so move together, unless they are too many for a step.
    many = F.col("members") > int(quota.max()) // 16
    step = F.pmod(F.xxhash64(F.when(many, F.col("doc_id")).otherwise(F.col("link")), F.lit(number)), F.lit(STEPS))
    asked = linked.join(places, "link").withColumn("wanted", F.array_max(allowed).getField("shard")).withColumn("step", step.cast("int")).drop("places", "members")
    asked = written(asked, "moves")
    waiting = np.zeros((shards, shards, STEPS), dtype=np.int64)
    for row in asked.filter("wanted <> shard").groupBy("shard", "wanted", "step").count().collect():
        waiting[row.shard, row.wanted, row.step] = row["count"]
    let = admitted(waiting, load, quota)
    moved = np.array([[waiting[s, t, : let[s, t]].sum() for t in range(shards)] for s in range(shards)])
    limits = F.array(*(F.lit(int(x)) for x in let.ravel()))
    goes = F.col("step") < F.element_at(limits, F.col("shard") * shards + F.col("wanted") + 1)
    return asked.withColumn("shard", F.when(goes, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted", "step"), moved


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``documents`` (``doc_id, text``).

    Shards hold equal numbers of rows to within one (``law`` is ``rows``), and
    equal texts lie together as far as that allows: a group larger than a shard
    is cut.  A null text has no bytes and counts as empty.  ``size`` is the text's
    bytes and one more.  Rows that repeat, or have no id, get a place each; an
    empty table gives no rows.  ``grown_shard`` is null: more shards need a new run.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    rows = written(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "link"), F.lit(_PARTS)).cast("int")), "documents")
    shared = rows.groupBy("link").count().filter("count > 1").select("link")
    linked, single = rows.join(shared, "link", "left_semi"), rows.join(shared, "link", "left_anti")

    linked = written(_numbered(linked, F.lit(0), "number").withColumn("shard", (F.col("number") % shards).cast("int")).drop("number"), "start")
    total, placed = rows.count(), linked.count()
    quota, load = (np.array([n // shards + (s < n % shards) for s in range(shards)]) for n in (total, placed))
    idle = 0
    for number in range(ROUNDS):
        if idle == 2 or not placed:
            break
        linked, moved = _round(linked, load, quota, number)
        load = load + moved.sum(axis=0) - moved.sum(axis=1)
        idle = 0 if moved.any() else idle + 1

    ends = np.cumsum(quota - load)
    first_open = reduce(lambda rest, s: F.when(F.col("number") < int(ends[s]), s).otherwise(rest), range(shards - 1, -1, -1), F.lit(shards - 1))
    single = _numbered(single, F.lit(0), "number").withColumn("shard", first_open.cast("int")).drop("number")
    placed_rows = written(linked.unionByName(single), "shards")
    slotted = _numbered(placed_rows, F.col("shard"), "slot")
    return slotted.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    return shard_documents(read_table(spark, data_dir, "documents"))
