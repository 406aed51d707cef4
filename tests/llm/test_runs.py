"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from tallyhouse.llm.runs import collapse_runs, find_runs, summarize_runs, without_repeats


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            stretch = words[at:at + length]
            if end > at and length >= max(24, 3 * period) and not any(
                    stretch[:-p] == stretch[p:] for p in range(1, period)):
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(8))
def test_finds_every_run(seed):
    rng = random.Random(seed)
    for _ in range(100):
        letters, words = [str(i) for i in range(rng.choice([1, 2, 3, 5, 50]))], []
        for _ in range(rng.randrange(1, 7)):
            unit = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64]))]
            words += (unit * 40)[rng.randrange(len(unit)):][:rng.randrange(5 * len(unit) + 30)]
            words += [rng.choice(letters) for _ in range(rng.randrange(4))]
        assert find_runs(words) == every_run(words)


def test_long_texts_of_few_words():
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert find_runs([str(i % 7000) for i in range(50_000)]) == [(0, 50_000, 7000)]
    assert len(find_runs((["a"] * 500 + ["b"]) * 100)) == 101


def test_seeds_refuse_what_they_would_miss():
    with pytest.raises(ValueError):
        find_runs(["a"] * 50, repeats=2)


def test_documents(spark):
    """Null, empty, repeated and periodic texts, and a column that has the name of a new one."""
    rows = [(1, None, "x"), (2, "", "x"), (3, "x\t" + "a b " * 20, "x"), (3, "x\t" + "a b " * 20, "x"), (None, "one", "x"),
            (5, "p " * 24 + "q r s " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, RUNS string")
    found = collapse_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.collapsed) for r in found) == [
        (0, "one"), (1, ""), (2, ""), (3, "x a b"), (3, "x a b"), (5, "p q r s")]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarize_runs(docs).collect()}
    assert best[5] == (2, 0, 24, 1, 24000) and best[3] == (1, 1, 40, 2, 20000) and best[1] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_collapsing_keeps_the_first_period():
    words = list("xyz") + ["a", "b", "c"] * 10 + ["end"]
    assert without_repeats(words, find_runs(words)) == ["x", "y", "z", "a", "b", "c", "end"]
