"""Benchmark passages against plain edit distance."""

from __future__ import annotations

import random
import time

from basketry.llm.decontamination import PassageIndex, find_passages


def distance(passage: str, text: str) -> int:
    """Fewest edits that turn the passage into some part of the text."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def changed(text: str, edits: int, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], ["q"], [chars[at], "z"]])
    return "".join(chars)


def prose(n: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(n))


def test_places_are_those_within_the_edit_budget():
    rng = random.Random(11)
    items = [(i, prose(rng.randint(12, 40), rng)) for i in range(20)]
    index = PassageIndex.of(items, 0.1)
    for _ in range(80):
        item, passage = rng.choice(items)
        before = prose(rng.randint(0, 60), rng)
        text = before + changed(passage, rng.randint(0, len(passage) // 7), rng) + prose(20, rng)
        true, budget = distance(passage, text), int(index.edits[item])
        found = [f for f in index.find(text.upper()) if f[0] == item]
        assert (true <= budget) == bool(found)
        if found:
            assert min(f[3] for f in found) == true
        assert all(distance(passage, text[a:b]) == cost for _, a, b, cost in found)


def test_short_passages_have_their_edits():
    """One edit for each ten characters, down to passages of a single one."""
    rng = random.Random(13)
    for size in [*range(1, 45), 55, 70, 79]:
        passage = "".join(rng.choices("abcdefgh ij", k=size))
        index = PassageIndex.of([(0, passage)], 0.1)
        for edits in range(size // 10 + 2):
            text = prose(12, rng) + changed(passage, edits, rng) + prose(3, rng)
            true, found = distance(passage, text), index.find(text)
            assert bool(found) == (true <= size // 10)
            if found:
                assert min(f[3] for f in found) == true
                assert all(distance(passage, text[a:b]) == cost for _, a, b, cost in found)


def test_every_exact_place_is_given():
    assert [f[1:3] for f in PassageIndex.of([(0, "aa")], 0.1).find("aaab aa")] == [(0, 2), (1, 3), (5, 7)]


def test_repetitive_texts_take_seconds():
    """Code-like passages share their indentation everywhere with a long indented text."""
    rng = random.Random(14)
    code = lambda n: "\n".join(" " * rng.choice([8, 12, 16]) + prose(2, rng) for _ in range(n))
    items = [(i, code(10)) for i in range(150)]
    index = PassageIndex.of(items, 0.1)
    text = code(2000) + "\n" + changed(items[7][1], 5, rng) + "\n" + code(2500)
    assert len(text) > 100_000
    began = time.process_time()
    found = index.find(text)
    assert time.process_time() - began < 60
    assert {f[0] for f in found} == {7}


def test_documents_of_all_kinds_and_several_blocks(spark, documents, odd_rows):
    rng = random.Random(12)
    items = [(i, prose(25, rng)) for i in range(6)] + [(50, None), (51, ""), (52, "short")]
    benchmark = spark.createDataFrame([(i, t, i) for i, t in items], "item_id long, text string, doc_id long")
    rows = odd_rows + [(100, f"{items[0][1]} x {items[3][1]}"), (101, prose(500, rng)), (102, items[5][1].replace(" ", "\n"))]
    got = {(r.doc_id, r.item_id, r.edits) for r in find_passages(documents(rows), benchmark, block_characters=300).collect()}
    assert got == {(100, 0, 0), (100, 3, 0), (102, 5, 0)}
    assert find_passages(documents(rows), benchmark.limit(0)).count() == 0
    assert find_passages(documents([]), benchmark).count() == 0
