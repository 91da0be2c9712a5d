"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Letters; superscript digits count as signs.
LETTER = "[^\\W\\d_\xb9\xb2\xb3]"
#: Stretches that begin where a space follows something else, or where letters and other signs meet.
STRETCH = re.compile(f" *{LETTER}+| *(?:(?!{LETTER})[^ ])+| +")
#: After stretches of so many characters, a Python worker forgets those that it hasn't met since as many before.
REMEMBERED = 4_000_000
#: Up to so many symbols, looking through the whole agenda is quicker than keeping it as a heap.
SHORT = 40
NO_PIECE = float("-inf")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file.

    The model must be of the merge type, with byte fallback, a leading space
    added to each text, and no other change of the text; anything else is refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, n = self.library, self.library.get_piece_size()
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in range(n) if sp.is_byte(i)}
        self.texts = {i: piece.replace(SPACE, " ") for piece, i in self.ids.items()}
        self.byte_values = {i: b for b, i in self.bytes.items()}
        #: Where every piece lies within one stretch, merges never leave it either.
        self.splits = all(len(STRETCH.findall(text)) == 1 for text in self.texts.values())
        self.known: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}
        self.held = 0
        probe = "A  béﬁ \n一"
        if len(self.bytes) != 256 or sp.decode(sp.encode(probe)) != probe or self.encode(probe) != sp.encode(probe):
            raise ValueError("the model isn't a merge-type vocabulary with byte fallback and unchanged text")

    def merge(self, text: str) -> list[str]:
        """Join adjacent symbols, the best-scored pair first and the leftmost of equals, until no pair is a piece."""
        symbols, score, n = list(text), self.scores.get, len(text)
        if n <= SHORT:
            waiting = [score(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]
            while waiting and (best := max(waiting)) != NO_PIECE:
                i = waiting.index(best)
                symbols[i] += symbols.pop(i + 1)
                del waiting[i]
                if i < len(waiting):
                    waiting[i] = score(symbols[i] + symbols[i + 1], NO_PIECE)
                if i:
                    waiting[i - 1] = score(symbols[i - 1] + symbols[i], NO_PIECE)
            return symbols
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(-s, i, i + 1, pair) for i in range(n - 1) if (s := score(pair := symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            _, i, j, pair = heappop(agenda)
            if not symbols[i] or after[i] != j or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been joined with another symbol since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (s := score(joined := pair + symbols[k])) is not None:
                    heappush(agenda, (-s, i, k, joined))
            if (h := before[i]) >= 0 and (s := score(joined := symbols[h] + pair)) is not None:
                heappush(agenda, (-s, h, i, joined))
        return [s for s in symbols if s]

    def _stretch_ids(self, stretch: str) -> list[int]:
        ids: list[int] = []
        for piece in self.merge(stretch.replace(" ", SPACE)):
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
        return ids

    def stretches(self, text: str) -> list[str]:
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        return STRETCH.findall(text) if self.splits else [text]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids; an empty text has none."""
        return [i for s in self.stretches(text) for i in self._stretch_ids(s)]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD each."""
        try:
            return "".join([self.texts[i] for i in ids]).removeprefix(" ")
        except KeyError:  # bytes or special ids
            pass
        text, held = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_values:
                held.append(self.byte_values[i])
                continue
            text.append(_characters(bytes(held)))
            held.clear()
            if i is not None and not self.library.is_control(i):
                text.append(self.texts.get(i, " ⁇ "))
        first = next((i for i in ids if not self.library.is_control(i)), None)
        return "".join(text).removeprefix(" " if first in self.texts else "")

    def learn(self, stretches: set[str]) -> None:
        """Encode stretches and check them against the library; their ids, as text, and decoded form are remembered.

        The library adds a leading space itself.  A stretch that begins without
        one, or is a lone space, is checked behind a sign or letter that it doesn't merge with.
        """
        if self.held > REMEMBERED:
            self.older, self.known, self.held = self.known, {}, 0
        missing = stretches - self.known.keys()
        self.held += sum(map(len, missing))
        self.known.update((s, self.older[s]) for s in missing if s in self.older)
        new = [s for s in missing if s not in self.known]
        heads = ["" if s[0] == " " != s else "." if re.match(LETTER, s) else "a" for s in new]
        before = {h: self._stretch_ids(" " + h) if h else [] for h in set(heads)}
        found = [self._stretch_ids(s) for s in new]
        theirs = self.library.encode([h + s if h else s[1:] for h, s in zip(heads, new)], num_threads=1)
        for s, h, ids, their_ids, their_text in zip(new, heads, found, theirs, self.library.decode(found, num_threads=1)):
            text = self.decode(ids)
            if before[h] + ids != their_ids:
                raise AssertionError(f"{h + s!r} is encoded as {before[h] + ids}, by the library as {their_ids}")
            if text != their_text:
                raise AssertionError(f"{ids} are decoded as {text!r}, by the library as {their_text!r}")
            self.known[s] = len(ids), ",".join(map(str, ids)), " " * (s[0] == " ") + text


def _characters(held: bytes) -> str:
    """Decode UTF-8, each byte that belongs to no character as one U+FFFD."""
    out, at = [], 0
    while at < len(held):
        try:
            out.append(held[at:].decode())
            break
        except UnicodeDecodeError as e:
            out.append(held[at : at + e.start].decode() + "�")
            at += e.start + 1
    return "".join(out)


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_tokens, ids (array of int; left out if `with_ids`
    is false), ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8).  A null text counts as
    empty: no ids.  `model_file` is read here and sent to the executors.

    Texts are cut where a space follows another character, which no merge
    crosses; each distinct stretch is merged once a worker, checked against
    the sentencepiece library, and then looked up.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    names = ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                cut = [pieces.stretches(t or "") for t in part.column(1).to_pylist()]
                pieces.learn({s for c in cut for s in c})
                found = [[pieces.known[s] for s in c] for c in cut]
                joined = [",".join([x[1] for x in f]) for f in found]
                decoded = ["".join([x[2] for x in f])[1:] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([sum([x[0] for x in f]) for f in found], pa.int64()),
                        *[pa.array([[int(i) for i in j.split(",")] if j else [] for j in joined], pa.list_(pa.int32()))] * with_ids,
                        pa.array([hashlib.sha256(j.encode()).hexdigest() for j in joined]),
                        pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded]),
                    ],
                    names,
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = "ids array<int>, " if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string")
