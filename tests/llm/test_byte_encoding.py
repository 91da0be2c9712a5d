"""Byte-level BPE against the tiktoken library on whole texts, and raw-byte decoding."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from basketry.llm import byte_encoding
from basketry.llm.byte_encoding import decode_bytes, encode_bytes, encoding, safe_parts

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        return encoding(f.read())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    parts = ["the", "Ing", "é", "ß", " ", "  ", "\n", ".", "!!", "42", "一二", "。", "'s", "'ll", "_", "\t", "　", "\x1c", "²", "é", "<|endoftext|>", "\U0001f600"]
    return ["".join(rng.choices(parts, k=80)) for _ in range(400)]


def test_parts_have_the_tokens_of_the_whole(library, texts):
    for text in texts:
        for size in (1, 7, 30):
            parts = list(safe_parts(text, size))
            assert "".join(parts) == text
            assert [i for p in parts for i in library.encode_ordinary(p)] == library.encode_ordinary(text)
    assert len(list(safe_parts("一二三。四五六、" * 50, 20))) > 10


def test_rows_equal_the_library(documents, odd_rows, texts, library):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)] + [(9, "一" * 100_000), (10, "x" + " " * 700_000 + "y")]
    digest = lambda b: hashlib.sha256(b).hexdigest()
    got = encode_bytes(documents(rows), RANKS).collect()
    want = [(i, len(ids), ids, digest(" ".join(map(str, ids)).encode()), digest((t or "").encode())) for i, t in rows for ids in [library.encode_ordinary(t or "")]]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    short = encode_bytes(documents(rows), RANKS, with_ids=False)
    assert short.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(repr, map(tuple, short.collect()))) == sorted(repr(w[:2] + w[3:]) for w in want)


def test_white_space_beyond_the_librarys_limit(library):
    for end in ("", "y", "\n\nend"):
        short, long = [byte_encoding.encode_part(library, "x" + "\n" * n + end) for n in (150_000, 2_000_000)]
        assert short == library.encode_ordinary("x" + "\n" * 150_000 + end)
        assert library.decode_bytes(long) == ("x" + "\n" * 2_000_000 + end).encode()


def test_ids_decode_to_raw_bytes(spark, library):
    ids = library.encode_ordinary("naïve 一")
    rows = [(1, ids), (2, ids[:-1]), (3, []), (4, None), (5, [None, ids[0]])]
    got = {r.doc_id: bytes(r.bytes) for r in decode_bytes(spark.createDataFrame(rows, "doc_id long, ids array<int>"), RANKS).collect()}
    assert got[1] == "naïve 一".encode()
    assert got[2] == b"".join(library.decode_single_token_bytes(i) for i in ids[:-1])  # ends within a character
    assert (got[3], got[4], got[5]) == (b"", b"", library.decode_single_token_bytes(ids[0]))


def test_an_empty_table_gives_no_rows(documents):
    assert encode_bytes(documents([]), RANKS).count() == 0
    assert byte_encoding.decode_bytes(encode_bytes(documents([]), RANKS), RANKS).count() == 0
