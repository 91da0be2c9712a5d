"""Token counts of whole texts, as a byte-level BPE tokenizer gives them."""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: White space as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that begin where white space follows something else.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Texts of about so many bytes are counted together.
BATCH_BYTES = 4_000_000
#: Each Python worker remembers stretches of so many characters together, an entry itself counting as ten.
REMEMBERED = 12_000_000


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}, [0]


def _room(stretches: list[str]) -> int:
    return sum(map(len, stretches)) + 10 * len(stretches)


def byte_batches(texts: list[str], sizes: list[int], limit: int) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about `limit` bytes; a longer text stands alone."""
    run: list[str] = []
    held = 0
    for text, size in zip(texts, sizes):
        if run and held + size > limit:
            yield run
            run, held = [], 0
        run.append(text)
        held += size
    if run:
        yield run


def token_lengths(texts: list[str], definition: str) -> list[int]:
    """Number of tokens of each text.

    No token reaches over a place where white space follows another character,
    because the split pattern allows white space only at the start of a token's
    word.  Texts are therefore cut there, and a stretch that occurs again,
    in this or a later batch, is encoded once.
    """
    tokenizer, known, held = _tokenizer(definition)
    cut = [Counter(STRETCH.findall(t)) for t in texts]
    new = list({s for c in cut for s in c if s not in known})
    if held[0] + _room(new) > REMEMBERED:
        known.clear()
        held[0], new = 0, list({s for c in cut for s in c})
    held[0] += _room(new)
    for start in range(0, len(new), 10_000):
        part = new[start : start + 10_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    return [sum(known[s] * n for s, n in c.items()) for c in cut]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than
    `limit` tokens).  No begin, end or added tokens are counted; the strings of
    special tokens inside a text count as the tokenizer's default has it.  A
    null text counts as empty: 0 bytes and 0 tokens.  `tokenizer_file` is a byte-level BPE
    definition (.json), read here and sent to the executors.

    Python workers return lengths, never token ids, and take texts in batches
    of about equal bytes, so memory doesn't depend on how long texts are.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            sizes = pc.cast(pc.binary_length(text), pa.int64())
            counts: list[int] = []
            for part in byte_batches(text.to_pylist(), sizes.to_pylist(), BATCH_BYTES):
                counts += token_lengths(part, definition)
            n = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
