"""Benchmark passages planted in invented texts, against a brute-force search."""

from __future__ import annotations

import random

from vitals.llm.decontamination import contamination_report, without_benchmark_passages

DOCS = "doc_id long, text string, item_id string, n_words int"
ITEMS = "item_id long, text string, doc_id long"


def shingles(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def held(text: str | None, items: list[tuple]) -> set[int]:
    """Items whose length in words, laid anywhere over the text, is similar enough."""
    words, found = (text or "").lower().split(), set()
    for i, item, _ in items:
        short = (item or "").lower().split()
        if 0 < len(short) < 5 and any(words[at : at + len(short)] == short for at in range(len(words))):
            found.add(i)
        b = shingles((item or "").lower().split())
        n = len((item or "").split())
        for at in range(max(0, len(words) - 4)) if b else ():
            a = shingles(words[at : at + n])
            if a & b and sum(map(len, a & b)) >= 0.75 * sum(map(len, a | b)):
                found.add(i)
    return found


def test_planted_passages_match_brute_force(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(rnd.randint(12, 60))), None) for i in range(30)]
    items += [(90, None, 1), (91, "", 1), (92, "too short here", 1), (93, "Short HERE", 1)]
    rows = []
    for i in range(150):
        passage = rnd.choice(items[:30])[1].split()
        for _ in range(i % 4):
            passage[rnd.randrange(len(passage))] = word()
        if i % 5 == 0:
            passage = passage[: len(passage) // 2]
        text = [word() for _ in range(rnd.randint(0, 80))] + passage * (i % 7 > 0) + [word() for _ in range(rnd.randint(0, 80))]
        rows.append((i, (" " if i % 2 else "\n").join(text).upper() if i % 3 == 0 else " ".join(text), "x", 1))
    rows += [(200, None, None, None), (201, "", "", 0), (202, "too short here", "", 0), (204, "a text too\nSHORT here, not short", "", 0), (205, "short  here", "", 0), (206, "here", "", 0), (203, rows[1][1], "", 0), (203, rows[1][1], "", 0), (None, rows[1][1], "", 0)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    found = contamination_report(docs, benchmark).collect()
    expected = [(d, i) for d, t, *_ in rows for i in held(t, items)]
    assert len(expected) > 40
    assert sorted(map(str, ((r.doc_id, r.item_id) for r in found))) == sorted(map(str, expected))
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(d) for d, t, *_ in rows if not held(t, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", "", 1)], DOCS)
    items = spark.createDataFrame([(1, "a b c d e f g", None)], ITEMS)
    assert contamination_report(docs.limit(0), items).collect() == []
    assert without_benchmark_passages(docs, items.limit(0)).count() == 1
    assert without_benchmark_passages(docs, items).count() == 0
