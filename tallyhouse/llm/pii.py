"""Personal data in texts: exact patterns, widened by a character-level tagger.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers; they are the base, and every base match is kept. The tagger
(:mod:`tallyhouse.llm.tagger`) learns from labelled spans to recognise the same
four kinds in forms that the patterns miss, such as ``name [at] host [dot] org``
or a card number grouped with slashes. Its spans are added where they overlap no
base match and still hold a valid value once their disguise is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that a long run of letters costs one pass."""
    free = 0  # where the next match may start
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find("@", free)


def _valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        # Leading zeros go first, as a run of thousands of digits is no number to int().
        return all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in value.split(".")))
    digits = "".join(_DIGITS.findall(value))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the patterns as (start, end, kind), by start, then kind as listed in KINDS."""
    found = [(start, end, 0) for start, end in emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if _valid(KINDS[kind], m[0])]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def plain(kind: str, value: str) -> str:
    """The value without brackets and spelled-out signs."""
    if kind in ("email", "ip"):
        value = re.sub(r"\s*[\[({]?\bat\b[\])}]?\s*", "@", value, flags=re.I) if kind == "email" else value
        value = re.sub(r"\s*[\[({](?:dot|\.)[\])}]\s*|\s+dot\s+", ".", value, flags=re.I)
        return re.sub(r"\s*([@.])\s*", r"\1", value)
    return value


def holds(kind: str, value: str) -> bool:
    """Whether a tagged span holds a value of its kind once its disguise is removed."""
    value = plain(kind, value)
    if kind in ("email", "ip"):
        return [(s, e, k) for s, e, k in base_spans(value) if k == kind and e - s == len(value)] != []
    return _valid(kind, value)


def added_spans(text: str, tags: np.ndarray, base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Runs of equal tags that overlap no base span and hold a valid value."""
    used = np.flatnonzero(tags)
    out = []
    for run in np.split(used, np.flatnonzero((np.diff(used) > 1) | (np.diff(tags[used]) != 0)) + 1) if len(used) else []:
        start, end, kind = int(run[0]), int(run[-1]) + 1, KINDS[tags[run[0]] - 1]
        start += end - start - len(text[start:end].lstrip(" .,;:\n"))
        end = start + len(text[start:end].rstrip(" .,;:\n"))
        if end - start >= 7 and all(end <= s or start >= e for s, e, _ in base) and holds(kind, text[start:end]):
            out.append((start, end, kind))
    return out


def example(rng: np.random.Generator, kind: str) -> str:
    """An invented value of a kind, well-formed or disguised."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghiklmnoprstuvwy"), rng.integers(2, 9)))
    pick = lambda *choices: choices[rng.integers(len(choices))]
    if kind == "email":
        at, dot = pick(("@", "."), ("@", "."), (" [at] ", " [dot] "), (" (at) ", "."), (" at ", " dot "), (" @ ", "."))
        return word() + pick("", "." + word(), number(2), "." + number(2)) + at + word() + dot + pick("com", "org", "net", "example.com")
    if kind == "ip":
        return pick(".", ".", "[.]", " . ").join(str(p) for p in rng.integers(0, 256, 4))
    if kind == "card":
        body = number(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return pick("", " ", "-", ".", "/", "  ").join(body[i:i + 4] for i in range(0, 16, 4))
    return pick("+" + number(1) + " ", "+" + number(2) + " ", "", "00") + pick("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}") \
        .format(number(3), number(3), number(4))


def training_windows(texts: list[str], windows: int, length: int = 96, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows: pieces of real text with invented values set into half of them."""
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t] or ["no text"]
    chars, tags = np.zeros((windows, length), np.uint8), np.zeros((windows, length), np.int8)
    for i in range(windows):
        text = texts[rng.integers(len(texts))]
        start = int(rng.integers(0, max(1, len(text) - length)))
        piece = text[start:start + length]
        labels = np.zeros(len(piece), np.int8)
        if i % 2:
            kind = int(rng.integers(len(KINDS)))
            value = example(rng, KINDS[kind])
            cut = max(0, piece.rfind(" ", 0, int(rng.integers(1, length))))
            piece = f"{piece[:cut]} {value} {piece[cut:].lstrip()}"
            labels = np.zeros(len(piece), np.int8)
            labels[cut + 1:cut + 1 + len(value)] = kind + 1
        else:
            for s, e, k in base_spans(piece):
                labels[s:e] = KINDS.index(k) + 1
        own = tagger.char_classes(piece)[:length]
        chars[i, :len(own)], tags[i, :len(own)] = own, labels[:length]
    return chars, tags


def training_pieces(docs: DataFrame, rows: int, pieces: int = 32, length: int = 96, id_col: str = "doc_id",
                    text_col: str = "text") -> list[str]:
    """``pieces`` short pieces of each text of at most ``rows`` documents, from hashed places anywhere in the text."""
    # Bounded by ``rows``, whatever the size of the table.
    chosen = docs.select(F.col(id_col).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(rows)
    places = F.greatest(F.char_length(text_col) - length, F.lit(0)) + 1
    cut = lambda k: F.substring(F.col(text_col), F.pmod(F.xxhash64("_id", k), places).cast("int") + 1, F.lit(length))
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")) \
        .select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(pieces)), cut))).collect()
    return sorted(t[0] or "" for t in found)


def train(docs: DataFrame, rows: int = 500, windows: int = 4000, id_col: str = "doc_id", text_col: str = "text",
          **options) -> tagger.Tagger:
    """Train the tagger on labelled windows from the whole texts of at most ``rows`` documents."""
    pieces = training_pieces(docs, rows, id_col=id_col, text_col=text_col)
    return tagger.train(*training_windows(pieces, windows), len(KINDS) + 1, **options)


def _each_batch(model: tagger.Tagger, text_col: str):
    """Per Arrow batch: its texts and the (start, end, kind, is base) spans of each."""
    def run(batch: pa.RecordBatch) -> tuple[list[str | None], list[list[tuple[int, int, str, bool]]]]:
        texts = batch.column(text_col).to_pylist()
        found = []
        for text, tags in zip(texts, model.tag_texts([t or "" for t in texts]), strict=True):
            base = base_spans(text or "")
            spans = [(*s, True) for s in base] + [(*s, False) for s in added_spans(text or "", tags, base)]
            found.append(sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))
        return texts, found

    return run


def find_spans(docs: DataFrame, model: tagger.Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``spans``: kind, start and end in code points, and whether a pattern found it.

    Null and empty texts have no spans; repeated rows have equal ones.
    """
    docs = docs.select(id_col, text_col)
    spans_of = _each_batch(model, text_col)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e, "base": b} for s, e, k, b in spans] for spans in spans_of(batch)[1]]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(found, kind)], names=[id_col, "spans"])

    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, spans {SPANS}")


def redact(docs: DataFrame, model: tagger.Tagger, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every span of the text replaced by its kind, such as ``<EMAIL>``."""
    spans_of = _each_batch(model, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = []
            for text, spans in zip(*spans_of(batch), strict=True):
                parts, done = [], 0
                for start, end, kind, _ in spans:
                    if end > done:  # spans of two kinds may overlap: what is left of the second goes with the first
                        parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
                        done = end
                clean.append(text if text is None else "".join(parts) + text[done:])
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, text_col, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
