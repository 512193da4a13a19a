"""Personal data against plain Python patterns, and revealing words on a small corpus. All values are made up for the test."""

from __future__ import annotations

import random
import re

from vitals.llm.disclosure import disclosure_report, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string, value int"


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str | None) -> str:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def odd_texts() -> list[str | None]:
    rnd = random.Random(4)
    pieces = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "@", "+", ".", "-", " ", "  ", "\n", "é😀", "4111 1111 1111 1111", "4111-1111-1111-1111", "41111111111111112222", "5", "12", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "001.02.3.4", "+1 (555) 010-7788", "+12345", "+4 ", "(", "0" * 18, "6011000990139424", "word", "%", "_"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 14))) for _ in range(400)]
    return texts + [None, "", "1" * 20_000, "a" * 20_000, "a.b@c.de " * 700, "1.2.3.4 " * 50]


def test_base_spans_match_plain_patterns(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(odd_texts())]
    found = {r.doc_id: r for r in disclosure_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        assert found[i].base_spans == expected(text), text
        assert found[i].n_email == expected(text).count("email")
        assert found[i].spans.startswith(found[i].base_spans)


def revealing_corpus() -> list[tuple]:
    """Five lines about one address share a rare name; common words occur everywhere."""
    rows = [f"the sailor Quimby wrote from q.imby@mail.example on day {d}\nthe rest is calm" for d in "abcde"]
    rows += [f"the sea was calm on day {i} and the sailor wrote home from port" for i in range(300)]
    return [(i, t, None, None) for i, t in enumerate(rows)]


def test_words_that_reveal_an_entity(spark):
    docs = spark.createDataFrame(revealing_corpus(), SCHEMA)
    report = {r.doc_id: r.spans for r in disclosure_report(docs).collect()}
    assert report[0].startswith("email:29:48,") and "removed:11:17" in report[0]
    assert ":0:3" not in report[0] and ":4:10" not in report[0]
    assert all(not report[i] for i in range(5, 305))
    clean = {r.doc_id: r for r in sanitised(docs).collect()}
    assert clean[0].text.startswith("the sailor  ") and "Quimby" not in clean[0].text and "[email] on day a\nthe rest is calm" in clean[0].text
    assert all(clean[i].text == t for i, t, *_ in revealing_corpus() if i >= 5)


def test_copies_of_a_text_do_not_hide_a_revealing_word(spark):
    rows = [f"on day {d} the sailor Quimby wrote from q.imby@mail.example" for d in "abcde" for _ in range(40)]
    rows += [f"the sea was calm on day {i} and the sailor wrote home from port" for i in range(300)]
    report = {r.doc_id: r.spans for r in disclosure_report(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(rows)], SCHEMA)).collect()}
    assert all("removed:20:26" in report[i] for i in range(200)) and not any(report[i] for i in range(200, 500))


def test_words_that_reveal_an_entity_seen_once(spark):
    rows = ["the sailor Quimby wrote from q.imby@mail.example and +1 555 010 7788"]
    rows += [f"the sea was calm on day {i} and the sailor wrote home from port" for i in range(300)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(rows)], SCHEMA)
    report = {r.doc_id: r.spans for r in disclosure_report(docs).collect()}
    assert report[0] == "email:29:48,phone:53:68,general:11:17" and not any(report[i] for i in range(1, 301))


def test_sanitised_rows_keep_their_shape(spark):
    rows = [(1, "call +1 555 010 7788 or a@b.cd", "s", 2), (None, None, None, None), (3, "", "t", 3), (3, "", "t", 3)]
    found = sanitised(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "spans", "value"]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [(1, "call [phone] or [email]", "s", 2), *rows[1:]]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert disclosure_report(empty).collect() == [] and sanitised(empty).collect() == []
