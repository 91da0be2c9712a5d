"""Byte-level BPE encoding and decoding with the tiktoken library and a rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.token_counts import SPACE

#: How a text is split into the words that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places that no word reaches over: before white space that follows something else, and before a
#: sentence mark that follows a letter (for scripts without spaces).
SAFE = re.compile(f"[^{SPACE}](?=[{SPACE}])|[A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[.,;:!?、。！，？])")
#: Runs of white space that the library's split pattern may be unable to take.
LONG_SPACE = re.compile(f"[{SPACE}]{{100000,}}")
#: Texts of more characters are encoded in parts of about this size.
PART = 1 << 18


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The library's encoding for the contents of a rank file (token in base64, space, rank), without special tokens."""
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={})


def safe_parts(text: str, size: int = PART) -> Iterator[str]:
    """Cut a text at the first safe place after every `size` characters; the parts' tokens are those of the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size - 1)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_part(library, text: str) -> list[int]:
    """Ids of a text; very long runs of white space go round the split pattern, which stops at a million.

    The pattern takes such a run as one word, but leaves its last character to a word that follows.
    """
    ids: list[int] = []
    while len(text) >= 100_000 and (run := LONG_SPACE.search(text)):
        end = run.end() - (run.end() < len(text))
        ids += library.encode_ordinary(text[: run.start()]) + library._encode_single_piece(text[run.start() : end])
        text = text[end:]
    return ids + library.encode_ordinary(text)


def encode_bytes(docs: DataFrame, rank_file: str, with_ids: bool = True, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text and decode it again.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, n_tokens, ids (array of int; left out if `with_ids` is
    false), ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256
    (of the decoded bytes).  A null text counts as empty: no ids.  Strings that
    look like special tokens are ordinary text.  `rank_file` is read here and sent to the executors.

    Long texts are encoded in parts and their digests grow part by part, so
    without ids memory doesn't depend on how long a text is, unless it has no safe place to cut.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()
    names = ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoding(ranks, pattern)
        digits = [str(i) for i in range(library.n_vocab)]
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                counts, lists, digests, decoded = [], [], [], []
                for text in part.column(1):
                    n, ids, joined, raw = 0, [], hashlib.sha256(), hashlib.sha256()
                    for piece in safe_parts(text.as_py() or ""):
                        found = encode_part(library, piece)
                        joined.update((" " * (n > 0 and len(found) > 0) + " ".join([digits[i] for i in found])).encode())
                        raw.update(library.decode_bytes(found))
                        n += len(found)
                        if with_ids:
                            ids += found
                    counts.append(n)
                    lists.append(ids)
                    digests.append(joined.hexdigest())
                    decoded.append(raw.hexdigest())
                columns = [part.column(0), pa.array(counts, pa.int64()), *[pa.array(lists, pa.list_(pa.int32()))] * with_ids, pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = "ids array<int>, " if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string")


def decode_bytes(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The raw bytes of every list of ids.

    `encoded` needs doc_id and ids (array of int); other columns are ignored.
    Returns doc_id and bytes, which are UTF-8 only where the ids end with whole
    characters.  Null lists and null ids stand for nothing; an unknown id is an error.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoding(ranks, pattern)
        for batch in batches:
            raw = [library.decode_bytes([i for i in ids.as_py() or [] if i is not None]) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, bytes binary")
