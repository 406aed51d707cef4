"""Aligned tokens against plain loops over byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, pieces
from tallyhouse.llm.queries import BYTE_TOKENIZER_FILE, piece_file
from tallyhouse.llm.text import most_frequent


def ranges(lengths):
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends], ends))


@pytest.mark.parametrize("block", [1, 5, 1 << 19])
def test_links_and_groups_equal_loops_over_ranges(block):
    rng = random.Random(block)
    for _ in range(200):
        size = rng.randrange(1, 40)
        sides = []
        for _ in range(2):
            marks = sorted({size, *(rng.randrange(1, size + 1) for _ in range(rng.randrange(size)))})
            sides.append(np.diff([0, *marks]))
        found = alignment.align(*sides, block=block)
        a, b = map(ranges, sides)
        overlaps = [(i, j, min(e, f) - max(s, t)) for i, (s, e) in enumerate(a) for j, (t, f) in enumerate(b)
                    if min(e, f) > max(s, t)]
        assert found.links.tolist() == [list(link) for link in overlaps]
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        group = lambda end: sum(cut < end for cut in cuts)
        assert found.cuts.tolist() == cuts
        shared = [[i, j] for i, (_, e) in enumerate(a) for j, (_, f) in enumerate(b) if group(e) == group(f)]
        assert found.group_links().tolist() == shared and found.n_group_links() == len(shared)


def test_sides_of_different_length_are_refused():
    with pytest.raises(ValueError):
        alignment.align(np.array([2, 2]), np.array([3]))
    assert len(alignment.align(np.zeros(0, int), np.zeros(0, int)).links) == 0


# Invented texts: null, empty, repeated, long, with a character that one side doesn't restore, with special strings.
TEXTS = [None, "", "a▁b", "one two", "one two", "漢字 <|endoftext|> é\0", "ab " * 40, "Überraschung!\n\n  one", "two ones"]


@pytest.mark.parametrize("sent", [1_000_000, 6, 0])
def test_documents_equal_counting_by_hand(spark, sent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)
    byte_side, vocabulary = alignment.load_byte_vocabulary(path), pieces.load_vocabulary(piece_file())
    surfaces = pieces.PieceCodec(vocabulary).surfaces
    public_a, public_b = Tokenizer.from_file(path), sentencepiece.SentencePieceProcessor(model_file=piece_file())
    public_a.encode_special_tokens = True
    links, want = {}, {}
    for k, text in enumerate(TEXTS):
        links[k], want[k] = [], (0, 0, 0, 0, "")
        if not text or "▁" in text:
            continue
        a, b = public_a.encode(" " + text, add_special_tokens=False).ids, public_b.encode(text)
        a_ranges, b_ranges = ranges([len(byte_side.tokens[i]) for i in a]), ranges([len(surfaces[i]) for i in b])
        links[k] = [(i, j) for i, (s, e) in zip(a, a_ranges) for j, (t, f) in zip(b, b_ranges) if min(e, f) > max(s, t)]
        cuts, groups = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges}), []
        for start, stop in zip([0, *cuts], cuts):
            side = lambda ids, spans: ",".join(str(i) for i, (_, e) in zip(ids, spans) if start < e <= stop)
            groups.append(f"{side(a, a_ranges)}|{side(b, b_ranges)}")
        want[k] = (len(a), len(b), len(groups), len(links[k]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    usage = Counter(link for found in links.values() for link in set(found))
    highest = {i: max(n for (a, _), n in usage.items() if a == i) for i, _ in usage}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = alignment.align_documents(docs, byte_side, vocabulary, sent=sent).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        found = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == want[r.doc_id]
        assert r.n_best == sum(usage[link] == highest[link[0]] for link in found)
        assert r.count_sum == sum(usage[link] for link in found)


def test_most_frequent_rows_are_bounded(spark):
    counts = spark.range(5000).selectExpr("id", "cast(1 + 100000 div (1 + id) as bigint) as n")
    every = sorted((r.n for r in counts.collect()), reverse=True)
    for most in (0, 1, 700, 5000):
        chosen, least = most_frequent(counts, "n", most)
        found = sorted((r.n for r in chosen.collect()), reverse=True)
        assert len(found) <= most and found == [n for n in every if n >= least] and len(found) >= 0.9 * most - 1
