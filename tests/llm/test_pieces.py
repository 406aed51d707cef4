"""The piece codec against the public encoder of the same vocabulary."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from tallyhouse.llm import pieces
from tallyhouse.llm.queries import piece_file


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(piece_file())


@pytest.fixture(scope="module")
def codec(vocabulary):
    return pieces.PieceCodec(vocabulary)


@pytest.fixture(scope="module")
def public():
    return sentencepiece.SentencePieceProcessor(model_file=piece_file())


@pytest.mark.parametrize("alphabet", ["a", "ab", " ", " a", " ▁", "the cat", " \n\t\r", "éß漢🙂 1", "'s.,!x", "aeiou nrst", "\0<s>"])
def test_encodes_and_decodes_like_the_public_encoder(codec, public, alphabet):
    rng = random.Random(alphabet)
    for size in (*range(30), 200, 3000):
        text = "".join(rng.choice(alphabet) for _ in range(size))
        want = public.encode(text)
        assert codec.encode(text) == want
        assert codec.decode(want) == public.decode(want)
        if text:  # the backtracking alone, on the whole text at once
            assert codec.encode_part(" " + text.replace("▁", " ")) == want


def test_decodes_any_ids_like_the_public_decoder(codec, public):
    rng = random.Random(4)
    for _ in range(1000):
        ids = [rng.randrange(3, 259 if rng.random() < 0.5 else 32000) for _ in range(rng.randrange(9))]
        assert codec.decode(ids) == public.decode(ids)


def test_forgetting_words_changes_nothing(vocabulary, codec):
    text = " ".join(f"word{i % 70}" for i in range(500))
    forgetful = pieces.PieceCodec(vocabulary, remember=10)
    assert [forgetful.encode(text) for _ in range(3)] == [codec.encode(text)] * 3


def test_documents_and_digests(spark, vocabulary, public):
    """Null, empty, long and repeated texts, and columns that have the names of the new ones."""
    rows = [(1, None, 7), (2, "", 7), (3, "a b " * 30_000, 7), (4, "x\ny", 7), (4, "x\ny", 7), (None, "▁", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_tokens int")
    encoded = pieces.encode_documents(docs, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.ids) for r in encoded) == sorted((i or 0, public.encode(t or "")) for i, t, _ in rows)
    digests = pieces.round_trip_digests(docs, vocabulary)
    assert digests.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [public.encode(t or "") for _, t, _ in rows]
    assert sorted(tuple(r)[1:] for r in digests.collect()) == sorted(
        (len(i), sha(",".join(map(str, i))), sha(public.decode(i))) for i in ids)
    assert pieces.round_trip_digests(docs.limit(0), vocabulary).count() == 0
