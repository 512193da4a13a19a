"""Secrets of fixed form against the plain patterns, and random strings. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from vitals.llm.secret_scan import secrets_found

PLAIN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def expected(text: str | None) -> str:
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (p, ok)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(s for *_, s in sorted(found))


def test_fixed_forms_match_the_plain_patterns(spark):
    rnd = random.Random(6)
    pieces = ["password", "PassWD", "secret", "Token", "api_key", "APIKEY", "ſecret", "=", ": ", " ", '"', "'", "abcdef123456", "x.y", "AKIA", "ABCDEFGH1234567", "deadbeef", "0123456789abcdef", "\n", "é😀", "word"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12))) for _ in range(1500)] + [None, "", "f" * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "deadbeef" * 3, None)]
    found = {r.doc_id: r for r in secrets_found(spark.createDataFrame(rows, "doc_id int, text string, spans string")).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert found[i].base_spans == expected(text), text
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(expected(text).count(k) for k in PLAIN)
        assert set(found[i].base_spans.split(",")) <= {*found[i].spans.split(","), ""}


def test_random_strings_but_no_names_or_digests(spark):
    key = "q7Zx9LkV2mRt5WbY8nPc"
    clean = ["see internationalization_of_documents/overview", "id 123E4567-E89B-12D3-A456-426614174000", "sum 9E107D9D372BB6826BD81D3542A419D6", "call 1234567890123456-1234"]
    rows = [(0, f"sent {key} today"), *enumerate(clean, 1)]
    found = {r.doc_id: r.spans for r in secrets_found(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[0] == f"random:5:{5 + len(key)}"
    assert "random" not in "".join(found[i] for i in range(1, 5))


def test_strings_of_letters_are_held_to_a_stricter_ratio(spark):
    words = "Donaudampfschifffahrtsgesellschaft verantwoordelijkheid jarjestelmallisyys PNEUMONOULTRAMICROSCOPIC see_the_other_document"
    rows = [(0, "login qzkxvwpjmtrbnhgdqx now"), (1, words), (2, "XQZJKVWPGTBHXNRD and deadbeefdeadbeef")]
    found = {r.doc_id: r.spans for r in secrets_found(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {0: "random:6:24", 1: "", 2: "random:0:16,hex:21:37"}


def test_empty_table(spark):
    assert secrets_found(spark.createDataFrame([], "doc_id long, text string")).collect() == []
