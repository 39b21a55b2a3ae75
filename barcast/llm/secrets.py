"""Find credentials in texts through an inverted index of trigrams.

Each rule's pattern is turned into the trigrams that any match must hold.  The
texts of an Arrow batch form a segment of the index: postings name the rows that
hold a trigram, the rules' queries are answered by intersecting and joining
postings, and the pattern runs over the rows that remain.  A rule without
mandatory trigrams runs over all rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as node
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.spans import SPANS_TYPE, in_order, span_digest
from barcast.llm.tables import read_table
from barcast.llm.textblocks import TextBlock, text_blocks


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = [
    SecretRule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
]
#: Published formats of private keys and of access tokens of well-known services.
FORMAT_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("stripe", r"sk_live_[0-9A-Za-z]{24,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]

#: A trigram query: every clause must hold; a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[bytes]]]


def trigram_query(pattern: str, most: int = 64) -> Query:
    """The trigrams, in lower case, that every match of a pattern holds.

    Follows the literal strings that a part of the pattern can stand for, up to
    ``most`` of them; where a part can be anything, a new string begins.
    """
    clauses: Query = []

    def close(strings: set[str]) -> None:
        encoded = [s.encode() for s in strings]
        if encoded and all(len(s) >= 3 for s in encoded):
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in encoded])

    def literals(item: tuple) -> set[str] | None:
        op, value = item
        if op is node.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if op is node.IN and all(o is node.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is node.SUBPATTERN:
            return joined(value[3])
        if op is node.BRANCH:
            parts = [joined(branch) for branch in value[1]]
            return None if any(p is None for p in parts) else set().union(*parts)
        if op is node.MAX_REPEAT and value[:2] == (0, 1):
            inner = joined(value[2])
            return None if inner is None else inner | {""}
        return None

    def joined(items: list) -> set[str] | None:
        strings = {""}
        for item in items:
            own = literals(item)
            if own is None or len(own) * len(strings) > most:
                return None
            strings = {a + b for a in strings for b in own}
        return strings

    def walk(items: list) -> None:
        strings = {""}
        for item in items:
            own = literals(item)
            if own is not None and len(own) * len(strings) <= most:
                strings = {a + b for a in strings for b in own}
                continue
            close(strings)
            strings = own or {""}
            if own is None and item[0] is node.SUBPATTERN:
                walk(item[1][3])
        close(strings)

    walk(_parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Postings of the wanted trigrams over the texts of one block (in lower case)."""

    def __init__(self, block: TextBlock, wanted: np.ndarray):
        self.n, self.wanted = block.n, wanted
        self.rows = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(len(wanted) + 1, dtype=np.int64)
        if len(block.data) < 3 or not len(wanted):
            return
        data = block.data.astype(np.int32)
        code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[wanted & 0xFFFF] = True
        at = np.flatnonzero(maybe[code & 0xFFFF])
        place = np.searchsorted(wanted, code[at])
        real = wanted[np.minimum(place, len(wanted) - 1)] == code[at]
        at, place = at[real], place[real]
        row = np.searchsorted(block.offsets, at, side="right") - 1
        inside = at + 3 <= block.offsets[row + 1]
        pairs = np.unique(place[inside] * self.n + row[inside])
        self.rows, self.first = pairs % self.n, np.searchsorted(pairs, np.arange(len(wanted) + 1) * self.n)

    def posting(self, trigram: int) -> np.ndarray:
        k = int(np.searchsorted(self.wanted, trigram))
        return self.rows[self.first[k] : self.first[k + 1]]

    def search(self, query: list[list[list[int]]]) -> np.ndarray:
        """Rows that satisfy a query; all rows for an empty one."""
        found = np.ones(self.n, dtype=bool)
        for clause in query:
            any_set = np.zeros(self.n, dtype=bool)
            for trigrams in clause:
                rows = np.arange(self.n)
                for trigram in trigrams:
                    rows = np.intersect1d(rows, self.posting(trigram), assume_unique=True)
                any_set[rows] = True
            found &= any_set
        return np.flatnonzero(found)


def _finder(rule: SecretRule) -> Callable[[str], list[tuple[str, int, int]]]:
    pattern = re.compile(rule.pattern)

    def find(text: str) -> list[tuple[str, int, int]]:
        return [(rule.kind, *m.span()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.min_length]

    return find


def find_secrets(documents: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``doc_id, spans`` of all rules' matches in every row's whole text.

    Matches of one rule do not overlap, those of different rules may.  A null
    or empty text has no spans.  Repeated rows are searched each; an empty
    table gives no rows.
    """
    kinds = [rule.kind for rule in rules]
    number = lambda trigram: int.from_bytes(trigram, "big")
    queries = [[[sorted(map(number, trigrams)) for trigrams in clause] for clause in trigram_query(rule.pattern)] for rule in rules]
    wanted = np.array(sorted({t for query in queries for clause in query for trigrams in clause for t in trigrams}), dtype=np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [_finder(rule) for rule in rules]
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                index = TrigramIndex(block, wanted)
                texts = batch.column(1).slice(block.first, block.n).to_pylist()
                spans: list[list] = [[] for _ in texts]
                for find, query in zip(finders, queries):
                    for row in index.search(query).tolist():
                        if texts[row]:
                            spans[row] += find(texts[row])
                found = pa.array([in_order(s, kinds) for s in spans], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), found], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS_TYPE}")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the corpus holds passwords, access keys or long hexadecimal tokens."""
    found = find_secrets(read_table(spark, data_dir, "documents"), BASE_RULES + FORMAT_RULES)
    return span_digest(found, [rule.kind for rule in BASE_RULES])
