"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vitals.llm.components import connected_components
from vitals.llm.near_duplicates import BANDS, MOST_DIFFERENT, ROWS, _signer, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts() -> list[tuple]:
    """Random words made up for the test: chains of ever more edited copies, exact copies and odd texts."""
    rnd = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    rows = []
    for group in range(12):
        text = [rnd.choice(words) for _ in range(rnd.choice([6, 40, 120, 300]))]
        for copy in range(8):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60) if copy % 3 else 0):
                text[rnd.randrange(len(text))] = rnd.choice(words)
    rows += [None, "", " \n\t", "one", "ONE", "one two", "one  two", "One\ntwo three four", "a b c d e", "A B C D E", "a b c", "long " * 5000]
    rnd.shuffle(rows)
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(rows)]


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_signatures_of_short_similar_texts_are_alike():
    """Texts of 8 and 7 random words share 3 of 4 shingles, which is exactly 75 %."""
    rnd, n = random.Random(7), 5000
    texts = [" ".join(words[:k]) for words in ([f"w{rnd.randrange(10**6)}" for _ in range(8)] for _ in range(n)) for k in (8, 7)]
    signed = next(_signer(5, BANDS, ROWS)(iter([pa.RecordBatch.from_arrays([pa.array(range(2 * n)), pa.array(texts)], ["doc_id", "text"])])))
    signatures = np.array(signed.column("signature").values).reshape(2 * n, -1)
    differing = np.bitwise_count((signatures[::2] ^ signatures[1::2]).view(np.uint64)).sum(axis=1)
    assert (differing > int(BANDS * ROWS * MOST_DIFFERENT)).sum() <= n // 1000


def test_one_document_of_each_group_stays(spark):
    rows = made_up_texts()
    repeated = [rows[0], (None, "no id", "x"), (None, "no id", "x")]
    left = without_near_duplicates(spark.createDataFrame(rows + repeated, SCHEMA))
    assert left.columns == ["doc_id", "text", "component_id"]
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c in expected(rows).values()})
    assert ids.count(None) == 2


def test_id_that_repeats_with_other_texts_links_their_groups(spark):
    one, two = "a b c d e f g h", "q r s t u v w x"
    rows = [(1, one, ""), (2, one, ""), (2, two, ""), (3, two, ""), (4, "z z z", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    assert without_near_duplicates(empty).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
