"""Near-duplicate documents by an exact size-aware join of their shingle sets.

Two sets that are alike enough share some of their first shingles, whatever the
common order of shingles is; rare ones come first here.  Small sets meet by
pairs of such shingles, which few other texts share; large ones, for which pairs
would be too many, meet in the inverted lists of single shingles.  A cost
estimate draws the boundary.  In every list, all sets are first compared with
the least edited one alone, so no group of copies is expanded into pairs.  What
this leaves in different components meets again, but for sets that share too
little with any other component, and in each set's shortest lists only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.slots import slot_counts, used_slots
from barcast.llm.tables import read_table, written
from barcast.llm.textblocks import TextBlock, mix, shingle_hashes, text_blocks

_SLOT_BITS = 18
_MEMBER_BITS = 22
#: A large set is listed under this part more of its shingles than one shared key needs; as many keys must then be shared.
_SHARED_PART = 20


def shingle_sets(block: TextBlock, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle as a whole."""
    starts, ends = block.words()
    hashes, bounds = block.hashes(starts, ends), block.bounds(starts).tolist()
    windows = shingle_hashes(hashes, words)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(windows[first : last - words + 1])
        elif last > first:
            yield mix(shingle_hashes(hashes[first:last], last - first) + np.uint64(last - first))
        else:
            yield windows[:0]


def set_identity(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, equal for equal sets."""
    return int((mix(shingles) * np.uint64(0x9E3779B97F4A7C15 + 2 * 5)).sum(dtype=np.uint64).astype(np.int64))


def _distinct_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The non-empty sets of a task's texts with their identities, each once."""
    seen: set[int] = set()
    for batch in batches:
        for block in text_blocks(batch.column(0), lower=True):
            for shingles in shingle_sets(block, words):
                if len(shingles) and (own := set_identity(shingles)) not in seen:
                    seen.add(own)
                    yield own, shingles


def _list_keys(shingles: np.ndarray, load: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is listed, and how many of its shingles come before each."""
    n = len(shingles)
    spare = n - -(-percent * n // 100)
    listed = spare + 1 + max(0, n - boundary) // _SHARED_PART
    ordered = shingles[np.lexsort((shingles, load[shingles >> np.uint64(64 - _SLOT_BITS)]))[: max(listed, spare + 2)]]
    first = ordered[: spare + 2]
    keys, places = [], []
    if n <= boundary and len(first) > 1:
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * np.uint64(3) + first[b]))
        places.append(b - 1)
    if 100 * n > percent * boundary:
        keys.append(ordered[:listed])
        places.append(np.arange(min(n, listed)))
    return (np.concatenate(keys), np.concatenate(places)) if keys else (first[:0], np.zeros(0, dtype=np.int64))


def boundary_by_cost(load: np.ndarray, percent: int) -> int:
    """The largest set size for which pairs of shingles cost less than inverted lists.

    A set with ``s`` spare shingles has ``(s + 2)(s + 1) / 2`` pairs, or ``s + 1``
    lists to scan.  A list's length is estimated from how unevenly the rarer
    shingles fill the slots of ``load``.
    """
    used = np.sort(load[load > 0]).astype(float)
    if not len(used):
        return 0
    rare = used[: max(1, len(used) * (100 - percent) // 100)]
    length = 1 + rare.var() / max(1.0, rare.mean()) + len(used) / len(load)
    return int((2 * length - 1) * 100 // (100 - percent)) if percent < 100 else 0


def _with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted list entries, all but each list's first, beside that first one; repeated entries once."""
    start = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        if start is not None:
            rows = np.concatenate([start[None], last[None], rows])
        new = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        pivot = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        fresh = ~new & np.concatenate([[False], (rows[1:, 2] != rows[:-1, 2])])
        if start is not None:
            fresh[:2] = False
        start, last = rows[pivot[-1]], rows[-1]
        out = np.concatenate([rows[fresh], rows[pivot[fresh], 1:]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(out[:, k]) for k in range(7)], ["key", "place", "a", "size_a", "place_b", "b", "size_b"])


def _promising(entries: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Pairs ``a, b`` that share enough keys, with enough shingles left from the first shared one on.

    As a list shows only pairs with its first set, a third of the keys that linked sets share is asked for.
    """
    pairs = entries.filter(f"{percent} * greatest(size_a, size_b) <= 100 * least(size_a, size_b)").groupBy("a", "b")
    pairs = pairs.agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("place_a", "place_b", "size_a", "size_b")))
    shared = f"3 * n >= 1 + floor(greatest(0, least(size_a, size_b) - {boundary}) / {_SHARED_PART})"
    return pairs.filter(shared).filter(f"{100 + percent} * least(size_a - place_a, size_b - place_b) >= {percent} * (size_a + size_b)")


def _unlisted(size: str, percent: int, boundary: int) -> str:
    """At most how many shingles of a large set, of ``size`` or a little less, come after its listed ones; rounding may cost one."""
    return f"greatest(0, ceil({percent} * {size} / 100) - floor(greatest(0, {size} - {boundary}) / {_SHARED_PART}))"


def _enough(shared: str, size: str, other: str, longest: str, percent: int, boundary: int) -> str:
    """Whether sets of ``size`` and ``other`` shingles can link when they share ``shared`` listed ones.

    All shared shingles of one of the two are listed in both or come after its
    own listed ones.  ``longest`` is the larger size.  Small sets have other keys and pass.
    """
    overlap = f"({shared} + {_unlisted(longest, percent, boundary)})"
    return f"(least({size}, {other}) <= {boundary} or {100 + percent} * {overlap} >= {percent} * ({size} + {other}))"


def _open_entries(entries: DataFrame, percent: int, boundary: int, rounds: int = 3) -> DataFrame:
    """The list entries ``key, a, size_a, place_a, component`` that may still link two components.

    Where a set has too few entries in such lists for any size in one of them, it
    leaves that list, which may leave others without company; hence some rounds.
    This takes sums per list and per set, never pairs, and loses no link.
    """
    near, far = f"greatest(smallest, ceil({percent} * size_a / 100))", f"greatest(size_a, least(largest, floor(100 * size_a / {percent})))"
    enough = _enough("least(live, most_live)", "size_a", near, far, percent, boundary)
    for _ in range(rounds):
        parted = entries.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
        entries = entries.join(parted.select("key"), "key")
        entries = written(entries.join(entries.groupBy("a").agg(F.count("*").alias("live")), "a"), "entries")
        lists = entries.groupBy("key").agg(F.min("size_a").alias("smallest"), F.max("size_a").alias("largest"), F.max("live").alias("most_live"))
        entries = entries.join(lists, "key").filter(enough).select("key", "a", "size_a", "place_a", "component")
    return entries


def _open_pairs(entries: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Pairs ``a, b`` of different components that share enough of their ``entries``.

    Large sets can link only when they share many listed shingles.  So a set may
    leave out that many, less one, of its longest lists and still meets every
    partner in a list that both keep; the shared ones are then counted in full.
    """
    lists = entries.groupBy("key").agg(F.count("*").alias("length"), F.min("size_a").alias("least"), F.max("size_a").alias("most"))
    own = Window.partitionBy("a")
    kept = entries.join(lists, "key").withColumns({
        "place_in_lists": F.row_number().over(own.orderBy("length", "key")),
        "least": F.greatest(F.min("least").over(own), F.expr(f"ceil({percent} * size_a / 100)")),
        "most": F.least(F.max("most").over(own), F.expr(f"floor(100 * size_a / {percent})")),
        "live": F.count("*").over(own),
    })
    needed = [f"ceil({percent} * (size_a + {m}) / {100 + percent}) - {_unlisted(f'greatest(size_a, {m})', percent, boundary)}" for m in ("least", "most")]
    kept = kept.filter(f"least <= {boundary} or place_in_lists <= live - greatest(1, least({', '.join(needed)}) - 1) + 1")
    kept = kept.select("key", "a", "size_a", "place_a", "component", "live")
    other = kept.select("key", *(F.col(c).alias(n) for c, n in (("a", "b"), ("size_a", "size_b"), ("place_a", "place_b"), ("component", "other"), ("live", "live_b"))))
    largest = "greatest(size_a, size_b)"
    met = kept.join(other, "key").filter("component < other").filter(f"{percent} * {largest} <= 100 * least(size_a, size_b)")
    met = met.filter(_enough("least(live, live_b)", "size_a", "size_b", largest, percent, boundary))
    pairs = met.groupBy("a", "b", "size_a", "size_b").agg(F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b"))
    follow = f"{100 + percent} * least(size_a - place_a, size_b - place_b) >= {percent} * (size_a + size_b)"
    pairs = pairs.filter(f"least(size_a, size_b) > {boundary} or {follow}")
    keys = entries.groupBy("a").agg(F.collect_list("key").alias("keys_a"))
    pairs = pairs.join(keys, "a").join(keys.select(F.col("a").alias("b"), F.col("keys_a").alias("keys_b")), "b")
    shared = pairs.withColumn("n", F.size(F.array_intersect("keys_a", "keys_b")))
    return shared.filter(_enough("n", "size_a", "size_b", largest, percent, boundary)).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets are alike enough.

    Only sets that occur in a pair leave the tasks that read the texts, but for
    a few that share a bit of a fixed-size filter with one.
    """
    pairs = written(pairs, "pairs")

    def slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for column in batch.columns:
            yield (column.to_numpy().view(np.uint64) >> np.uint64(64 - _MEMBER_BITS)).astype(np.int64)

    wanted = texts.sparkSession.sparkContext.broadcast(used_slots(pairs, slots, 1 << _MEMBER_BITS))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for identity, shingles in _distinct_sets(batches, words):
            slot = (identity % (1 << 64)) >> (64 - _MEMBER_BITS)
            if wanted.value[slot >> 3] >> (7 - (slot & 7)) & 1:
                yield pa.RecordBatch.from_arrays([pa.array([identity]), pa.array([shingles.tobytes()], pa.binary())], ["identity", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype="<u8") for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                keep.append((100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    members = written(texts.mapInArrow(whole, "identity long, shingles binary").dropDuplicates(["identity"]), "members")
    a, b = (members.select(F.col("identity").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b")
    return written(both.mapInArrow(verify, "a long, b long"), "links")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash, component`` for every row of ``documents`` (``doc_id, text``).

    Texts link when their shingles' intersection is at least ``percent`` of
    their union; ``component_id`` is the smallest ``doc_id`` reachable by links.
    ``component`` names the group apart from ids, which may repeat.  A text
    without words, or null, has no shingles and no ``component``, and is alone.
    Repeated rows are answered each; an empty table gives no rows.
    """
    texts = documents.select("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                found = [(len(s), set_identity(s) if len(s) else None) for s in shingle_sets(block, words)]
                own = [batch.column(c).slice(block.first, block.n) for c in (0, 2)]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, pa.int64()) for c in zip(*found))], ["doc_id", "text_hash", "n_shingles", "identity"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    identified = written(rows.mapInArrow(identify, "doc_id long, text_hash long, n_shingles long, identity long"), "sets")

    def shingle_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in text_blocks(batch.column(0), lower=True):
            for shingles in shingle_sets(block, words):
                yield (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    load = slot_counts(texts, shingle_slots, 1 << _SLOT_BITS)
    boundary = boundary_by_cost(load, percent)
    shared_load = documents.sparkSession.sparkContext.broadcast(load)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, size = ["key", "place", "identity", "size"], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)

        for identity, shingles in _distinct_sets(batches, words):
            keys, places = _list_keys(shingles, shared_load.value, percent, boundary)
            rows.append((keys.view(np.int64), places.astype(np.int64), np.full(len(keys), identity), np.full(len(keys), len(shingles))))
            size += len(keys)
            if size > 50_000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    entries = texts.mapInArrow(listed, "key long, place long, identity long, size long")
    entries = entries.repartition("key").sortWithinPartitions("key", "place", "identity")
    lists = entries.mapInArrow(_with_pivots, "key long, place long, a long, size_a long, place_b long, b long, size_b long")
    lists = written(lists.withColumnRenamed("place", "place_a").filter("a <> b"), "lists")

    # Every set beside the one that most of its lists begin with; some pairs are missed here, none below.
    best = _promising(lists, percent, boundary).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = _linked(best, texts, words, percent)

    # Entries beside the component of their set; only those that can still link two components are paired.
    found = connected_components(links).select(F.col("node").alias("a"), "component")
    entry = lists.select("key", "a", "size_a", "place_a").union(lists.select("key", "b", "size_b", "place_b").distinct())
    entry = entry.join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
    entry = written(_open_entries(entry, percent, boundary), "entries")
    rest = _open_pairs(entry, percent, boundary)
    links = links.union(_linked(rest, texts, words, percent))

    first = identified.filter("identity is not null").groupBy("identity").agg(F.min("doc_id").alias("first"))
    sets = first.join(connected_components(links).withColumnRenamed("node", "identity"), "identity", "left")
    sets = written(sets.withColumn("component", F.coalesce("component", "identity")), "components")
    names = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(sets.join(names, "component").select("identity", "component", "component_id"), "components")
    alone = identified.filter("identity is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash", F.lit(None).cast("long"))
    return identified.filter("identity is not null").join(named, "identity").select("doc_id", "n_shingles", "component_id", "text_hash", "component").union(alone)


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows, columns unchanged, without near duplicates of a row with a smaller ``doc_id``.

    Texts without words stay; of rows repeated with their ``doc_id``, one does.
    """
    found = written(near_duplicates(documents, words, percent), "groups")
    first = found.filter("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    kept = first.union(found.filter("component is null").select("doc_id", "text_hash")).distinct()
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    stay = hashed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    return stay.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
