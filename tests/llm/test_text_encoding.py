"""Token counts and pieces against the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from basketry.llm import token_counts
from basketry.llm.piece_encoding import PieceCodec, codec, encode_texts
from basketry.llm.token_counts import byte_batches, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TRICKY = ["a  b", "a   ", "  a\n b \n\n c", "x\x1cy \x1c z\x85q", "\u3000a\u2003b \x00", "it's 'll <|endoftext|> x<|endoftext|>  y", "<s> </s> <0x0A> \u2581 x\u2581\u2581y", "x\u00b2. 12ab_c", "\U0001f600 e\u0301", "\t\tif x:\n\t\t\ty"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["the", "Ing", "é", "ß", " ", "  ", "\n", ".", "!!", "42", "一", "'s", "_", "\t"]
    return TRICKY + ["".join(rng.choices(parts, k=60)) for _ in range(300)]


def test_token_counts_equal_the_library(documents, odd_rows, texts):
    from tokenizers import Tokenizer

    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    got = count_tokens(documents(rows), f"{FOLDER}/byte_bpe_50k.json", limit=100).collect()
    want = []
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), n, n > 100))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_memory_goes_by_characters(monkeypatch):
    """Long texts without spaces are one stretch each, and few of them are remembered."""
    monkeypatch.setattr(token_counts, "REMEMBERED", 10_000)
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    tokenizer, known, _ = token_counts._tokenizer(definition)
    for i in range(30):
        text = f"{i}" + "\u4e00\u4e8c" * 1000
        assert token_counts.token_lengths([text, text], definition) == [len(tokenizer.encode(text).ids)] * 2
        assert sum(map(len, known)) <= 10_000


def test_batches_are_cut_by_bytes():
    assert list(byte_batches(["a", "bb", "cccc", "d"], [1, 2, 4, 1], 3)) == [["a", "bb"], ["cccc"], ["d"]]
    assert list(byte_batches([], [], 3)) == []


def test_pieces_equal_the_library(documents, odd_rows, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = encode_texts(documents(rows), f"{FOLDER}/piece_bpe_32k.model").collect()
    want = [(i, len(ids), ids, digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, t in rows for ids in [library.encode(t or "")]]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_whole_texts_are_merged_and_decoded_like_the_library(texts):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        pieces = codec(f.read())
    for text in [*texts, "ab" * 300]:
        ids = pieces.library.encode(text)
        assert pieces.encode(text) == ids
        assert pieces.decode(ids) == pieces.library.decode(ids)


@pytest.mark.parametrize("stretch", ["word", "...", " ", " word"])
def test_every_stretch_is_checked_against_the_library(stretch, monkeypatch):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    PieceCodec(model).learn({stretch})
    wrong = PieceCodec(model)
    right = wrong._stretch_ids
    monkeypatch.setattr(wrong, "_stretch_ids", lambda s: right(s) + right("q") * (s == stretch))
    with pytest.raises(AssertionError, match="is encoded as"):
        wrong.learn({stretch})
    wrong = PieceCodec(model)
    monkeypatch.setattr(wrong, "decode", lambda ids: "other")
    with pytest.raises(AssertionError, match="are decoded as"):
        wrong.learn({stretch})


def test_empty_tables_give_no_rows(documents):
    assert count_tokens(documents([]), f"{FOLDER}/byte_bpe_50k.json").count() == 0
    assert encode_texts(documents([]), f"{FOLDER}/piece_bpe_32k.model").count() == 0
