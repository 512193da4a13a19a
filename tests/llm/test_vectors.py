"""Hard negatives and exact search against a brute-force comparison of all pairs with Python's integers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitals.llm import cover_tree, hard_negatives, top_scores

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def table(n: int, seed: int, spread: float = 1.0, n_parts: int = 6) -> list[tuple]:
    """Vectors in clusters, with copies, ties and rows that can't take part."""
    random = np.random.default_rng(seed)
    middle = random.normal(size=(5, n_parts))
    rows = [(i, [float(x) * spread for x in middle[i % 5] + random.normal(scale=0.3, size=n_parts)], i % 3, "x") for i in range(n)]
    rows += [(n + i, [0.5 * spread] * n_parts, 1, "copy") for i in range(40)] + [(n + 100, [0.0] * n_parts, 2, "zeros")]
    odd = [(n + 200, None, 1, ""), (n + 250, [1.0, None], 1, ""), (n + 300, [math.nan] * n_parts, 1, ""), (n + 350, [math.inf] * n_parts, 1, ""), (None, [9.0] * n_parts, 1, ""), (n + 400, [0.25] * (n_parts - 2), 1, "short"), (n + 450, [], 0, "none"), (0, rows[0][1], 0, "repeated")]
    return rows + odd


def usable(rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int]]:
    found = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            found[vec_id] = ([math.floor(x * scale) for x in vector], label)
    return found


def score(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def all_top(rows: list[tuple], every: int, k: int, scale: int) -> list[tuple]:
    found, held = [], usable(rows, scale)
    for q in (i for i in held if i % every == 0):
        best = sorted((-score(held[q][0], v), i) for i, (v, _) in held.items() if i != q)[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


def all_hard(rows: list[tuple], every: int, scale: int) -> list[tuple]:
    found, held = [], usable(rows, scale)
    for a in (i for i in held if i % every == 0):
        ranked = sorted((-score(held[a][0], v), i) for i, (v, _) in held.items() if i != a)
        for p_score, p in [x for x in ranked if held[x[1]][1] == held[a][1]][:5]:
            fit = [(s, i) for s, i in ranked if held[i][1] != held[a][1] and -50 * p_score <= -100 * s <= -95 * p_score]
            found += [(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fit[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize(("n", "spread"), [(700, 1.0), (150, 1e6)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, n, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "SLICE", 16)
    rows = [r if r[0] != 5 else (5, r[1], None, "no label") for r in table(n, 1, spread)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_hard(rows, 10, 256)
    assert len(expected) > n / 5 and sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("seed", range(3))
def test_packed_products_are_exact(seed):
    random = np.random.default_rng(seed)
    a, b = (random.integers(-(10 ** (seed * 4 + 2)), 10 ** (seed * 4 + 2), (n, 9)) for n in (20, 101))
    most = int((np.abs(np.concatenate((a, b))).astype(object) ** 2).sum(axis=1).max())
    packed = hard_negatives.PackedCandidates(b, most)
    clip = lambda x: max(-(2**63) + 1, min(2**63 - 1, x))
    assert packed.scores(a).tolist() == [[clip(score(x, y)) for y in b.tolist()] for x in a.tolist()]


@pytest.mark.parametrize(("n", "spread"), [(1500, 1.0), (300, 1e5)])
def test_top_scores_equal_all_pairs(spark, monkeypatch, n, spread):
    monkeypatch.setattr(top_scores, "BLOCK", 100)
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    monkeypatch.setattr(cover_tree, "FAN_OUT", 4)
    rows = table(n, 2, spread)
    found = top_scores.top_scores(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == all_top(rows, 10, 10, 1024)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)], i % 2, "") for i in range(4)], SCHEMA)
    assert sorted(map(tuple, top_scores.top_scores(few, F.col("vec_id") == 0).collect())) == [(0, i, i, 1 << 20) for i in (1, 2, 3)]
    assert top_scores.top_scores(few.limit(0), F.lit(True)).count() == 0
    assert top_scores.top_scores(few, F.col("vec_id") > 9).count() == 0
    assert hard_negatives.hard_negatives(few.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(few, F.col("vec_id") > 9).count() == 0


def test_search_skips_nodes_out_of_reach(monkeypatch):
    random = np.random.default_rng(7)
    centres = random.normal(size=(20, 8)) * 1000
    data = (centres[np.arange(20_000) % 20] + random.normal(size=(20_000, 8)) * 20).astype(np.int64)
    compared = []
    monkeypatch.setattr(cover_tree, "inner_products", lambda a, b, most: compared.append(len(a) * len(b)) or a @ b.T)
    ids = np.arange(20_000)
    asked = ids[::100]
    row, found, scores = cover_tree.search(cover_tree.build(asked, data[asked]), np.full(200, cover_tree.LOWEST), cover_tree.build(ids, data), 10, 1 << 40)
    tops = defaultdict(list)
    for r, s in zip(row.tolist(), scores.tolist()):
        tops[r].append(s)
    every = data[asked] @ data.T
    every[np.arange(200), asked] = cover_tree.LOWEST + 1
    assert sorted(map(tuple, tops.values())) == sorted(map(tuple, (-np.sort(-every, axis=1))[:, :10].tolist()))
    assert sum(compared) < 0.25 * every.size
