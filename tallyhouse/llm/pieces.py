"""Encoding with a scored piece vocabulary (merge type) by backtracking, and decoding.

The merge procedure joins, again and again, the adjacent pair whose joined
piece has the best score, the leftmost of equal ones. Its outcome can be found
without running it on the whole text: a row of pieces is the outcome exactly
when each two neighbours, joined and merged anew, come apart into the same two
pieces. So the encoder walks through the text, takes the longest piece that
starts at its position (an Aho-Corasick automaton finds them all in one pass)
and fits the piece before it, tries shorter ones where it doesn't, and steps
back when none fits. A bit per position remembers where nothing fitted, so no
position is tried twice and the time grows with the text, however long it is.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.text import Remembered, fingerprint, map_texts, once_per_process

SPACE = "▁"  # stands for a space inside pieces
NEVER = float("-inf")

# An incomplete or impossible byte sequence decodes to one replacement character a byte.
codecs.register_error("replace_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, by id; ``bytes_at`` is the id of the piece for byte 0, the others follow it."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    joinable: tuple[bool, ...]  # pieces that merging may produce
    bytes_at: int
    unknown: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file; only merge-type models with byte pieces and unchanged text are accepted."""
    from sentencepiece import sentencepiece_model_pb2 as files

    model = files.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = model.SentencePiece
    how, text = model.trainer_spec, model.normalizer_spec
    plain = text.add_dummy_prefix and not text.remove_extra_whitespaces and not text.precompiled_charsmap
    own = any(p.type == kinds.USER_DEFINED for p in model.pieces)
    if how.model_type != how.BPE or not how.byte_fallback or not plain or own:
        raise ValueError(f"{path}: not a merge-type model with byte pieces that leaves texts unchanged")
    return Vocabulary(
        tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces),
        tuple(p.type in (kinds.NORMAL, kinds.UNUSED) for p in model.pieces),
        next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE),
        next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN))


class PieceCodec:
    """Encode texts to piece ids and decode ids to text."""

    def __init__(self, vocabulary: Vocabulary, remember: int = 1_000_000) -> None:
        """``remember``: how many short words keep their ids in memory; it only affects speed."""
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.joinable[i]}
        self._score = {p: vocabulary.scores[i] for p, i in self.ids.items()}
        self._bytes_at = vocabulary.bytes_at
        self._longer = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self._longer.add_word(piece, len(piece))
        self._longer.make_automaton()
        self.surfaces = [b"" if not ok else p.replace(SPACE, " ").encode()
                         for p, ok in zip(vocabulary.pieces, vocabulary.joinable, strict=True)]
        self.surfaces[vocabulary.unknown] = " ⁇ ".encode()
        self.surfaces[self._bytes_at:self._bytes_at + 256] = [bytes([b]) for b in range(256)]
        self.split = self._splitter([p for p in self.ids if len(p) > 1])
        self._fits: dict[tuple[str, str], bool] = {}
        self._known = Remembered(lambda part: array("I", self.encode_part(part)).tobytes(), remember)

    @staticmethod
    def _splitter(joined: list[str]):
        """A function that cuts a text where no piece can cross, so that words can be encoded on their own."""
        if any(SPACE in piece.lstrip(SPACE) for piece in joined):
            return lambda text: [text]
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in joined))
        if not alone:
            return re.compile(" *[^ ]+| +").findall
        return re.compile(f" *[^ {alone}]+| +|[{alone}]").findall

    def merge(self, text: str) -> list[str]:
        """The merge procedure itself, for the short texts of two pieces."""
        find = self._score.get
        parts = list(text)
        scores = [find(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores:
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = find(parts[at] + parts[at + 1], NEVER)
            if at:
                scores[at - 1] = find(parts[at - 1] + parts[at], NEVER)
        return parts

    def fits(self, last: str, piece: str) -> bool:
        """Whether ``piece`` stays apart from ``last`` when both are merged anew; at the start ``last`` is empty."""
        if len(self._fits) > 400_000:
            self._fits.clear()
        known = self._fits[last, piece] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in which every space is written as in the vocabulary."""
        size = len(text)
        longest = [1] * size
        for end, length in self._longer.iter(text):
            longest[end - length + 1] = length  # ends come in order, so the longest match comes last
        failed = bytearray(size // 8 + 1)
        parts: list[str] = []
        known, score, last = self._fits, self._score, ""
        at, length = 0, longest[0] if size else 0
        while at < size:
            while length:
                stop = at + length
                piece = text[at:stop]
                if (length == 1 or piece in score) and not failed[stop >> 3] >> (stop & 7) & 1:
                    fits = known.get((last, piece))
                    if fits or fits is None and self.fits(last, piece):
                        break
                length -= 1
            if length:
                parts.append(piece)
                last, at = piece, stop
                length = longest[at] if at < size else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                parts.pop()
                at -= len(last)
                length = len(last) - 1
                last = parts[-1] if parts else ""
        return parts

    def encode_part(self, text: str) -> list[int]:
        """Ids of a part that ``split`` cut out."""
        ids: list[int] = []
        for piece in self.pieces(text.replace(" ", SPACE)):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(self._bytes_at + b for b in piece.encode())
            else:
                ids.append(known)
        return ids

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; an empty one has none."""
        if not text:
            return b""
        self._known.trim()
        return b"".join(map(self._known.__getitem__, self.split(" " + text.replace(SPACE, " "))))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a row of ids, without the space that encoding put before it."""
        ids = list(ids)
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace_each_byte")
        # A space that is spelled as a byte belongs to the text.
        return text[1:] if ids and self.surfaces[ids[0]].startswith(b" ") and ids[0] != self._bytes_at + 32 else text


def codec_in_task(vocabulary: Vocabulary):
    """A function for tasks that returns their worker's codec."""
    key = ("pieces", fingerprint(vocabulary))
    return lambda: once_per_process(key, lambda: PieceCodec(vocabulary))


def encode_documents(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by the columns ``ids`` (array<int>) and ``n_tokens`` (long).

    A null or empty text has no tokens. Other columns pass through, but for
    those with the names of the new ones; repeated rows stay repeated.
    """
    codec = codec_in_task(vocabulary)

    def start():
        one = codec()

        def encode(text: str) -> tuple:
            ids = one.encode(text)
            return ids, len(ids)
        return encode

    return map_texts(df, text_col, "ids array<int>, n_tokens bigint", start)


def round_trip_digests(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and replace the text by digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (the decoded text in UTF-8). A null text counts as an
    empty one.
    """
    codec = codec_in_task(vocabulary)

    def start():
        one = codec()
        decimal = [str(i) for i in range(len(vocabulary.pieces))]

        def digest(text: str) -> tuple:
            ids = one.encode(text)
            listed = ",".join(map(decimal.__getitem__, ids))
            return (len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(one.decode(ids).encode()).hexdigest())
        return digest

    return map_texts(df, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)
