"""Fill-in-middle examples against plain string slicing."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from vitals.llm.fill_in_middle import CodePoints, fill_in_middle, restored_text

TEXTS = [None, "", "a", "é", "\U0001f600", "two words", "中文 und Grüße \U0001f600!" * 9, "x" * 17, "holds <S> a mark", "almost <", "<P <S", "\n\t " * 40, " " * 300_000, "añ\U0001f600" * 400_000]


def example(doc_id, text, seed=1):
    """The same draws, cut with Python's own strings."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    one, two = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if h[3] % 100 < 20:
        return len(text), "spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_sliced_strings_and_round_trip(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS * 8)] + [(None, "no id", "x"), (3, "é", "repeated"), (3, "é", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    expected = sorted(((i, *example(i, t), t or "") for i, t, _ in rows), key=key)
    assert [tuple(r) for r in sorted(found, key=key)] == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_offset_of_mixed_widths():
    text = "".join(np.random.default_rng(5).choice(list("aé中\U0001f600 "), 500))
    points = CodePoints(np.frombuffer(text.encode(), np.uint8))
    offsets = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert points.offset(np.arange(len(text) + 1)).tolist() == offsets.tolist()
    assert points.count(offsets).tolist() == list(range(len(text) + 1))
