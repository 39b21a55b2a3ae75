"""Pack tokenised documents into windows of nearly equal fill.

Whole windows are cut off the front of long documents.  What remains is cut
into short pieces, and groups of pieces are split over windows by the
Karmarkar-Karp differencing method: the two partial partitions with the largest
imbalance merge, the fullest part of one joining the emptiest of the other, so
that their imbalances cancel.  The windows of a group then differ by a few
tokens at most; when one exceeds the capacity, the group is split anew over one
window more.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.tables import read_table

PIECES_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


#: The vocabulary's split rule: contractions, then letters, digits or other signs with at most one space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the split rule's engine, which runs out of stack at about a million characters.
_LONG_SPACE = re.compile(r"(?<!\s)\s{20000}")


def token_encoder(path: str, special_tokens: dict[str, int]) -> Callable[[str], bytes]:
    """Encodes a text to packed little-endian 32-bit ids, by the byte ranks in the file ``path``.

    The strings of ``special_tokens`` become their ids wherever they occur.  Texts
    with very long white space are encoded by the ``.json`` file beside ``path``,
    which holds the same vocabulary: slower, but safe.
    """
    slow = []
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)

    def encode(text: str) -> bytes:
        if _LONG_SPACE.search(text):
            if not slow:
                slow.append(tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json"))
                slow[0].encode_special_tokens = not special_tokens
            return array("I", slow[0].encode(text, add_special_tokens=False).ids).tobytes()
        plain = not any(token in text for token in special_tokens)
        ids = encoding.encode_ordinary(text) if plain else encoding.encode(text, allowed_special="all")
        return array("I", ids).tobytes()

    return encode


def differencing_partition(sizes: list[int], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sizes over ``parts`` with nearly equal sums: each item's part, and the sums."""
    if not sizes:
        return np.zeros(0, dtype=np.int64), np.zeros(parts, dtype=np.int64)
    nodes: list[tuple | None] = [None] * len(sizes)
    sums: list[np.ndarray | None] = []
    for size in sizes:
        own = np.zeros(parts, dtype=np.int64)
        own[0] = size
        sums.append(own)
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joint = sums[a] + sums[b][::-1]
        order = np.argsort(-joint, kind="stable")
        joint = joint[order]
        joint -= joint[-1]
        sums[a] = sums[b] = None
        nodes.append((a, b, order.astype(np.int32)))
        sums.append(joint)
        heapq.heappush(heap, (-int(joint[0]), len(nodes) - 1))
    part = np.zeros(len(sizes), dtype=np.int64)
    places: dict[int, np.ndarray] = {len(nodes) - 1: np.arange(parts)}
    for i in range(len(nodes) - 1, -1, -1):
        place = places.pop(i)
        if nodes[i] is None:
            part[i] = place[0]
            continue
        a, b, order = nodes[i]
        left = np.empty(parts, dtype=np.int64)
        left[order] = place
        places[a], places[b] = left, left[::-1]
    return part, np.bincount(part, weights=sizes, minlength=parts).astype(np.int64)


def fill_windows(sizes: list[int], window: int) -> np.ndarray:
    """The window of each piece, in as few windows as the differencing method needs."""
    parts = max(1, -(-sum(sizes) // window))
    while True:
        part, sums = differencing_partition(sizes, parts)
        if sums.max() <= window:
            return part
        parts += 1


class _Packer:
    def __init__(self, window: int, group_windows: int, max_piece: int, first_sequence: int):
        self.window, self.max_piece = window, max_piece
        # One token of slack a window leaves room for the windows' differences.
        self.group_tokens = group_windows * (window - 1)
        self.next = first_sequence
        self.pieces: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self.rows.append((doc_id, start, ids[4 * start : 4 * (start + self.window)], total, self.next, 0))
            self.next += 1
            start += self.window
        while start < total:
            left = total - start
            size = min(-(-left // -(-left // self.max_piece)), self.group_tokens - self.tokens)
            self.pieces.append((doc_id, start, ids[4 * start : 4 * (start + size)], total))
            self.tokens += size
            start += size
            if self.tokens == self.group_tokens:
                self.close()

    def close(self) -> None:
        if not self.pieces:
            return
        part = fill_windows([len(p[2]) // 4 for p in self.pieces], self.window)
        filled = [0] * (int(part.max()) + 1)
        for piece, w in zip(self.pieces, part.tolist()):
            self.rows.append((*piece, self.next + w, filled[w]))
            filled[w] += len(piece[2]) // 4
        self.next += len(filled)
        self.pieces, self.tokens = [], 0

    def take(self) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(self.rows), 4096):
            columns = zip(*self.rows[i : i + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
        self.rows = []


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    group_windows: int = 128,
    max_piece: int = 256,
    end_id: int = 0,
    special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Pack ``doc_id, text`` into windows; one row for each piece of a document.

    Every document's ids end with ``end_id``.  ``ids`` holds a piece's token ids
    as little-endian 32-bit integers, ``start`` the document's ids before it,
    ``sequence_id`` its window and ``offset`` its place there.  A null text is
    empty, and so is packed as the end id alone; repeated rows are packed each.
    An empty table gives no rows.

    Each task packs the documents of its own partition, so nothing is shuffled;
    it leaves at most one group of windows below full.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_path, special_tokens or {})
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = _Packer(window, group_windows, max_piece, TaskContext.get().partitionId() << 36)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for i, doc_id in enumerate(ids):
                packer.add(doc_id, encode(batch.column(1)[i].as_py() or "") + end)
                if len(packer.rows) >= 4096:
                    yield from packer.take()
        packer.close()
        yield from packer.take()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_SCHEMA)


def pack_with_corpus_vocabulary(documents: DataFrame) -> DataFrame:
    """Pack into windows of 1,024 tokens by the byte-pair vocabulary in the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents, path, special_tokens={"<|endoftext|>": 50256})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the corpus lies when packed."""
    length = (F.length("ids") / 4).cast("long").alias("length")
    pieces = pack_with_corpus_vocabulary(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
