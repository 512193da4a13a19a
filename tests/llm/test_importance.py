"""Importance weights against a plain count of n-grams, and the exact size of the sample."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from vitals.llm.importance import importance_sampled


def grams(text: str | None) -> list[tuple[str, ...]]:
    words = (text or "").split()
    return [(w,) for w in words] + list(zip(words, words[1:]))


def test_weights_and_sample(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choice("abcdef" if i % 3 else "uvwxyz") for _ in range(rnd.randint(5, 60))), 1) for i in range(300)]
    rows += [(900, None, None), (901, "", None)]
    wanted = {i for i in range(0, 300, 2) if i % 3}
    docs = spark.createDataFrame(rows, "doc_id int, text string, selected int")
    # So many buckets keep the few n-grams here apart.
    found = {r.doc_id: r for r in importance_sampled(docs, spark.createDataFrame([(i,) for i in wanted] + [(None,)], "doc_id long"), share=0.5, buckets=1 << 20).collect()}
    raw, target = Counter(), Counter()
    for i, text, _ in rows:
        raw.update(grams(text))
        target.update(grams(text) if i in wanted else [])
    ratio = lambda g: math.log((target[g] + 1) / (target.total() + (1 << 20))) - math.log((raw[g] + 1) / (raw.total() + (1 << 20)))
    for i, text, _ in rows:
        assert found[i].log_weight == pytest.approx(sum(map(ratio, grams(text))), abs=1e-6)
    assert sum(r.selected for r in found.values()) == 151
    likely = sum(found[i].selected for i in range(300) if i % 3)
    assert likely > 0.9 * sum(found[i].selected for i in range(300))


def test_all_wanted_texts_teach_the_target_model(spark):
    docs = spark.range(20_500).selectExpr("id AS doc_id", "'a b' AS text")
    assert importance_sampled(docs, docs.select("doc_id")).where("abs(log_weight) > 1e-9").count() == 0


def test_ties_empty_tables_and_no_wanted_texts(spark):
    docs = spark.createDataFrame([(1, "a b")] * 5 + [(None, "c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long")
    assert importance_sampled(docs, nothing, share=1.0).where("selected").count() == 6
    assert importance_sampled(docs.limit(0), nothing).collect() == []
