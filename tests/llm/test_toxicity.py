"""The random field against plain enumeration, and held-out accuracy on invented texts with mild invented insults."""

from __future__ import annotations

import itertools
import random

import numpy as np

from vitals.llm.toxicity import marginals, toxicity_scored, trained

INSULTS = ["blorfhead", "snarkwit", "dunderplonk", "grumblenit"]


def test_marginals_match_enumeration():
    rnd = np.random.default_rng(1)
    moves, lengths = rnd.normal(size=(2, 2)), [1, 5, 3, 7]
    emission = rnd.normal(size=sum(lengths)) * 2
    starts = np.cumsum([0, *lengths[:-1]])
    found, joint = marginals(emission, moves, starts, pairs=True)
    for start, n in zip(starts, lengths):
        total, one, both = 0.0, np.zeros(n), np.zeros((2, 2, n))
        for states in itertools.product((0, 1), repeat=n):
            weight = np.exp(sum(emission[start + i] * s for i, s in enumerate(states)) + sum(moves[a, b] for a, b in zip(states, states[1:])))
            total += weight
            one += weight * np.array(states)
            for i in range(1, n):
                both[states[i - 1], states[i], i] += weight
        np.testing.assert_allclose(found[start : start + n], one / total)
        np.testing.assert_allclose(joint[:, :, start : start + n], both / total, atol=1e-12)


def test_held_out_accuracy_and_places(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdeilmnorstu") for _ in range(rnd.randint(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rnd.randint(10, 120))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS) + rnd.choice(["", ".", "s"]))
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = trained(docs, labels)
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (None, "é blorfhead, ok", None), (1002, "calm " * 50_000, None)], docs.schema)
    found = {r.doc_id: r for r in toxicity_scored(docs.union(odd), model).collect()}
    assert len(found) == 604
    right = [(found[i].score >= 0.5) == toxic for i, _, toxic in rows if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert found[None].spans == "2:12"
    assert all(0 <= found[i].score < 0.5 and found[i].spans == "" for i in (1000, 1001, 1002))


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = trained(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in toxicity_scored(docs, model).collect()] == [True]
    assert toxicity_scored(docs.limit(0), model).collect() == []
