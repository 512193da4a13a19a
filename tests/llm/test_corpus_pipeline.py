"""The whole pipeline on a few invented documents."""

from __future__ import annotations

import random

import numpy as np

from vitals.llm.token_ids import token_encoder, vocabulary_path


def test_pipeline_keeps_clean_documents_only(spark, scratch):
    import corpus_pipeline

    rnd = random.Random(3)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 7))) + ("." if i % 9 == 8 else "") for i in range(n))
    item, clean = prose(30), [prose(60) for _ in range(40)]
    near = clean[0].replace(clean[0].split()[30], "changed", 1)
    rows = [(i, t) for i, t in enumerate(clean)] + [(100, clean[0]), (101, near), (102, f"{prose(40)} {item} {prose(40)}"), (104, "too short")]
    rows += [(200 + i, "### ".join(prose(60).split())) for i in range(6)]
    rows += [(105, f"{prose(40)} mail a.b@c.example {prose(20)}"), (106, None)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == {*range(40), 105}
    parts = sorted((r.start, bytes(r.token_ids)) for r in found if r.doc_id == 105)
    ids = np.frombuffer(b"".join(p for _, p in parts), "<u4")
    assert "[email]" in token_encoder(vocabulary_path()).fast.decode(ids[:-1].tolist()) and ids[-1] == 0
