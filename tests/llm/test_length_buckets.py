"""Token ids against the tokenizer library, and sequences against an exact round trip."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitals.llm.length_buckets import length_bucketed, piece_lengths, write_length_buckets
from vitals.llm.token_ids import token_encoder, vocabulary_path

TEXTS = [None, "", " ", "a", "It's  odd \t\n text.\r\n\r\n", "".join(map(chr, range(1, 256))), "x<|endoftext|>y", "\xa0\x85 　 mixed 中文 \U0001f600", "ab" * 3000, "many words " * 2500]


def test_ids_match_the_tokenizer_library():
    path = vocabulary_path()
    plain = Tokenizer.from_file(path)
    for text in [t or "" for t in TEXTS] + [f"a{chr(c)} {chr(c)}{chr(c)}1{chr(c)}b" for c in range(256)]:
        assert token_encoder(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    rows = [(i if t != "a" else None, t, i) for i, t in enumerate(TEXTS)]
    found = length_bucketed(spark.createDataFrame(rows, "doc_id int, text string, length long")).collect()
    parts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        ids = np.frombuffer(bytes(r.token_ids), "<u4").tolist()
        assert r.start == len(parts[r.doc_id]) and r.length == len(ids) <= 1024 and r.length.bit_count() == 1 and r.offset == 0
        parts[r.doc_id] += ids
    plain = Tokenizer.from_file(vocabulary_path())
    assert dict(parts) == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    assert len({r.sequence_id for r in found}) == len(found)
    assert all(r.doc_tokens == len(parts[r.doc_id]) for r in found)


def test_buckets_are_folders(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    write_length_buckets(length_bucketed(docs), f"{scratch}/buckets")
    assert {(r.bucket, r.length) for r in spark.read.parquet(f"{scratch}/buckets").collect()} == {(4, 4)}


def test_piece_lengths():
    assert piece_lengths(2055, 1024) == [1024, 1024, 4, 2, 1]
    assert piece_lengths(1024, 1024) == [1024]


def test_empty_table_and_wrong_length(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert length_bucketed(empty).collect() == []
    with pytest.raises(ValueError):
        length_bucketed(empty, longest=1000)
