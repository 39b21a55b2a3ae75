"""Find and redact personal data: generous candidates, chosen by boosted trees.

Strict patterns with checks (card checksum, address range, digit counts) always
count.  Beside them, loose generators propose overlapping spans that look like
numbers or addresses of a person.  Boosted trees weigh each candidate's format
and surroundings; they learn from invented phone numbers, addresses and ordinary
numbers that are set into pieces of the corpus.  Those above a threshold
calibrated for precision are added.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.boosting import BoostedTrees, fit_boosted_trees
from barcast.llm.spans import SPANS_TYPE, in_order, span_digest
from barcast.llm.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["number", "address"]

_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Patterns that begin with a run begin where the run does, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")
_GROUP = re.compile(r"(?<![0-9])[0-9]++(?:[./-][0-9]+){2,}")
_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[](?:at|AT)[)\]])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]+)+")

_CUE = re.compile(r"\b(?:call|cell|contact|fax|mobile|phone|reach|tel|telephone|text|whatsapp)\b[^\n0-9]{0,12}$", re.I)

#: Formats of invented examples; every # is a digit, every ~ a digit from 1 on.
_PHONE_FORMATS = [
    "(~##) ###-####", "(~##)###-####", "~##-###-####", "~##.###.####", "~## ### ####", "(0##) #### ####", "0## #### ####", "0#### ######", "(0####) ######",
    "0###/#######", "0## / #######", "0# ## ## ## ##", "0#.##.##.##.##", "0##-####-####", "(0##) ###-####", "0### ### ###", "~## ## ## ##",
]
_ORDINARY_FORMATS = [
    "~###-0~-1#", "~###-1#-2#", "1#/0~/~###", "2#.1#.~###", "~###/0~/2#", "~###0~1#", "~###-~###", "~### ~### ~###", "~.#.#", "~#.~.#", "~.##.~", "~ ### ###", "~# ### ###", "~## ### ###",
    "~.###.###", "~##.###.###", "~.#######", "~#.######", "978-~-##-######-#", "97~##########", "~-~-~", "~ ~ ~ ~# ~# ~# ~#", "~######", "~#######", "~########", "~#########", "~###########",
    "~#############", "~###############", "~###############", "~##################", "~### #### #### ####", "~###############  ~###############", "~###-0~-1# 1#.##",
]
_ORDINARY_ADDRESSES = ["{} @ ~.##", "{} @ ~#.#", "{} (at) ~.#", "{} @~##.##"]


def _invented(rng: random.Random) -> tuple[bool, str]:
    """Whether it is personal, and a phone number, an address written out, or an ordinary number."""
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwyz", k=rng.randint(3, 9)))
    kind = rng.random()
    if kind < 0.15:
        at, dot = rng.choice(["(at)", " (at) ", "[at]", " [at] ", " @ "]), rng.choice([".", "(dot)", " (dot) "])
        name = rng.choice([word(), f"{word()}.{word()}", f"{word()}{rng.randint(1, 99)}"])
        return True, name + at + dot.join([word()] * rng.choice([1, 1, 2]) + [rng.choice(["com", "org", "net", "de", "example", "info"])])
    form = rng.choice(_PHONE_FORMATS if kind < 0.5 else _ORDINARY_ADDRESSES if kind < 0.55 else _ORDINARY_FORMATS).format(word())
    return kind < 0.5, re.sub("[#~]", lambda m: str(rng.randint(m[0] == "~", 9)), form)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses ``name@host.domain``, the leftmost first, each found from its sign outwards."""
    found, last, sign = [], 0, text.find("@")
    while sign >= 0:
        start, domain = sign, _DOMAIN.match(text, sign + 1)
        while domain and start > last and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        if start < sign:
            last = domain.end()
            found.append(("email", start, last))
        sign = text.find("@", max(last, sign + 1))
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the strict patterns that pass their checks; none overlap within a kind."""
    found = email_spans(text)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data, from patterns that miss little and overlap."""
    found = []
    if _DIGIT.search(text):
        found = [("number", *m.span()) for pattern in (_NUMBER, _GROUP) for m in pattern.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text or "AT)" in text or "AT]" in text:
        found += [("address", *m.span()) for m in _ADDRESS.finditer(text)]
    return list(dict.fromkeys(found))


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and of the characters around it."""
    span, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 2]
    groups = _NOT_DIGIT.sub(" ", span).split()
    return [
        kind == "address",
        len(span),
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        min(map(len, groups), default=0),
        span.lstrip("(")[0] == "0",
        span[-1].isdigit(),
        bool(_CUE.search(text[max(0, start - 24) : start])),
        *(span.count(sign) for sign in " -./(@"),
        span[0] == "+",
        before[-1:].isalnum(),
        before[-1:] in "#=:/$",
        before.count("\n") > 0,
        after[:1].isalnum(),
        after[:1] in "%:/",
        sum(map(str.isdigit, before)),
    ]


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    threshold: float

    def added(self, text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Candidates that the model selects, best first, without any overlap."""
        taken = [(s, e) for _, s, e in strict]
        spans = [c for c in candidates(text) if not any(c[1] < e and s < c[2] for s, e in taken)]
        if not spans:
            return []
        chance = self.trees.probability(np.array([span_features(text, *c) for c in spans], dtype=float))
        chosen = []
        for i in np.argsort(-chance, kind="stable"):
            kind, start, end = spans[i]
            if chance[i] >= self.threshold and not any(start < e and s < end for s, e in taken):
                taken.append((start, end))
                chosen.append(spans[i])
        return chosen


def fit_span_model(documents: DataFrame, max_documents: int = 4_000, n_examples: int = 12_000, precision: float = 0.99) -> SpanModel:
    """Fit the trees on invented examples in pieces of about ``max_documents`` documents.

    A candidate is positive if it is exactly an invented phone number or
    address; parts of these, and ordinary numbers, are negative.  What the
    corpus itself holds is not judged.  The threshold is the lowest at which a
    held-out third of the candidates reaches ``precision``; if none does,
    nothing is added.
    """
    total = documents.count()
    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, max_documents / max(1, total)))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - 80, F.lit(1))).cast("int") + 1
    pieces = sorted(r.piece for r in sample.select(F.substring("text", place, F.lit(80)).alias("piece")).dropna().limit(2 * max_documents).collect()) or [""]
    rng, rows = random.Random(7), []
    for _ in range(n_examples):
        before, _, after = rng.choice(pieces).partition(" ")
        personal, item = _invented(rng)
        cue = rng.choice(["call ", "Phone: ", "tel. ", "contact me: ", "mobile "]) if rng.random() < (0.3 if personal else 0.02) else ""
        start = len(before) + 1 + len(cue)
        text = f"{before} {cue}{item}{rng.choice(['', '', '.', ','])} {after}"
        for c in candidates(text):
            if c[1] < start + len(item) and start < c[2]:
                rows.append([float(personal and c[1:] == (start, start + len(item))), *map(float, span_features(text, *c))])
    table = np.array(rows)
    x, y = table[:, 1:], table[:, 0]
    held = np.arange(len(y)) % 3 == 0
    trees = fit_boosted_trees(x[~held], y[~held])
    chance = trees.probability(x[held])
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    last_of_tie = np.append(np.diff(chance[order]) != 0, True)[: len(order)]
    good = np.flatnonzero((right >= precision) & last_of_tie)
    return SpanModel(trees, float(chance[order][good[-1]]) if len(good) else 2.0)


def _spans_of(text: str | None, model: SpanModel) -> list[tuple[str, int, int]]:
    strict = strict_spans(text or "")
    return strict + model.added(text, strict) if text else strict


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id, spans`` of personal data in every row's whole text.

    A null or empty text has no spans.  Repeated rows are searched each; an
    empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [in_order(_spans_of(text.as_py(), shared.value), BASE_KINDS + ADDED_KINDS) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kinds)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {SPANS_TYPE}")


def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced; a null text stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and redact_text(text, _spans_of(text, shared.value)) for text in (t.as_py() for t in batch.column(place))]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(redact, documents.schema)


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the corpus holds addresses, card numbers or phone numbers."""
    documents = read_table(spark, data_dir, "documents")
    return span_digest(find_personal_data(documents, fit_span_model(documents)), BASE_KINDS)
