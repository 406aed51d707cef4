"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Text is split into pre-tokens by the vocabulary's pattern; each pre-token is
merged on its own. The merge loop keeps the parts of a pre-token in a linked
list and every mergeable pair in a bucket of its merge rank. A two-level bitmap
marks the ranks whose buckets hold something, so the next merge is found with
two find-first-set steps instead of a scan over all pairs: a pre-token of n
bytes costs O(n log n), however long it is. Merging a pair makes the entries of
its neighbours stale; they are recognised and skipped when their turn comes.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.text import Remembered, fingerprint, map_texts, once_per_process

# The public split pattern of the byte-level BPE rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec:
    """Encode texts to token ids and decode ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remember: int = 1_000_000) -> None:
        """``remember``: how many short pre-tokens keep their ids in memory; it only affects speed."""
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._known = Remembered(lambda piece: array("I", self.merge(piece.encode())).tobytes(), remember)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        find = ranks.get
        # Parts are known by their first byte; a part ends where the next one starts.
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = [find(piece[i:i + 2]) for i in range(size)]  # rank of merging the part here with the next
        pair[-1] = None
        # The queue: positions by rank; which ranks of each group of 64 have any; which groups have any.
        buckets: dict[int, list[int]] = {}
        queued: dict[int, int] = {}
        groups = 0
        fresh = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
        while True:
            for rank, position in fresh:
                if rank in buckets:
                    heappush(buckets[rank], position)
                else:
                    buckets[rank] = [position]
                    group = rank >> 6
                    if group in queued:
                        queued[group] |= 1 << (rank & 63)
                    else:
                        queued[group] = 1 << (rank & 63)
                        groups |= 1 << group
            if not groups:
                break
            group = (groups & -groups).bit_length() - 1
            ranks_here = queued[group]
            lowest = ranks_here & -ranks_here
            rank = (group << 6) + lowest.bit_length() - 1
            bucket = buckets[rank]
            left = heappop(bucket)
            if not bucket:
                del buckets[rank]
                if ranks_here == lowest:
                    del queued[group]
                    groups ^= 1 << group
                else:
                    queued[group] = ranks_here ^ lowest
            fresh = []
            if pair[left] != rank:
                continue  # stale: one of the two parts has been merged meanwhile
            right = end[left]
            stop = end[left] = end[right]
            pair[right] = pair[left] = None
            if stop < size:
                before[stop] = left
                pair[left] = new = find(piece[left:end[stop]])
                if new is not None:
                    fresh.append((new, left))
            if left:
                first = before[left]
                pair[first] = new = find(piece[first:stop])
                if new is not None:
                    fresh.append((new, first))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start:end[start]]])
            start = end[start]
        return ids

    def encode_packed(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        self._known.trim()
        return b"".join(map(self._known.__getitem__, self._split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def codec_in_task(ranks: dict[bytes, int]):
    """A function for tasks that returns their worker's codec, with the pre-tokens it knows by now."""
    key = ("bpe", fingerprint(ranks))
    return lambda: once_per_process(key, lambda: BytePairCodec(ranks))


def encode_documents(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by the columns ``ids`` (array<int>) and ``n_tokens`` (long).

    A null or empty text has no tokens. Other columns pass through; rows are
    independent, so repeated rows stay repeated.
    """
    codec = codec_in_task(ranks)

    def start():
        one = codec()

        def encode(text: str) -> tuple:
            ids = one.encode(text)
            return ids, len(ids)
        return encode

    return map_texts(df, text_col, "ids array<int>, n_tokens bigint", start)


def round_trip_digests(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and replace the text by digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded bytes, which equal the text's
    UTF-8 bytes). A null text counts as an empty one.
    """
    codec = codec_in_task(ranks)

    def start():
        one = codec()

        def digest(text: str) -> tuple:
            packed = one.encode_packed(text)
            ids = np.frombuffer(packed, "<u4").tolist()
            return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(one.decode(ids)).hexdigest()
        return digest

    return map_texts(df, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)
