"""Packed rows against an exact round trip, and the fit against a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from vitals.llm.packed_matrices import best_fit, packed_rows, position_ids
from vitals.llm.token_ids import token_encoder, vocabulary_path


def test_best_fit_matches_a_plain_search():
    rnd = random.Random(1)
    for _ in range(60):
        lengths = [rnd.randint(1, 64) for _ in range(rnd.randint(0, 80))]
        rows = best_fit(lengths, 64)
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 64) - n)
        assert sorted(64 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))


def test_documents_round_trip(spark):
    texts = [None, "", "one", "words and more words " * 900, "é 中文", *(f"text {i} " * (i % 50) for i in range(200))]
    rows = [(i if i != 2 else None, t, 0) for i, t in enumerate(texts)]
    parts, filled = defaultdict(list), 0
    found = packed_rows(spark.createDataFrame(rows, "doc_id int, text string, n_tokens int"), capacity=256).collect()
    for r in found:
        ids = np.frombuffer(bytes(r.token_ids), "<u2")
        assert len(ids) == 256 and r.segment_bounds[-1] == r.n_tokens and set(ids[r.n_tokens :]) <= {50256}
        assert np.flatnonzero(position_ids(r.segment_bounds) == 0).tolist() == r.position_resets
        for d, s, a, b in zip(r.doc_ids, r.starts, r.segment_bounds, r.segment_bounds[1:]):
            parts[d].append((s, ids[a:b].tolist()))
        filled += r.n_tokens
    encoder = token_encoder(vocabulary_path())
    assert {d: [i for _, p in sorted(ps) for i in p] for d, ps in parts.items()} == {d: [*encoder.encode(t or "").tolist(), 50256] for d, t, _ in rows}
    assert filled > 0.95 * 256 * len(found)


def test_empty_table(spark):
    assert packed_rows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
