"""Text measures against a plain Python count, and votes against texts of known quality."""

from __future__ import annotations

import random
import re
from collections import Counter

from vitals.llm.quality_votes import fit_votes, good_documents, quality_report

SCHEMA = "doc_id long, text string, n_words string, _good int"


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def made_up_texts() -> list[tuple]:
    """Invented prose, and the same with symbols, shouting or repetition."""
    rnd = random.Random(2)
    prose = lambda n: " ".join("".join(rnd.choice("aeioubdlmnrst") for _ in range(rnd.randint(2, 8))) + ("." if rnd.random() < 0.12 else "") for _ in range(n))
    texts = [prose(rnd.randint(30, 200)) for _ in range(80)]
    texts += ["### ".join(prose(60).split()) for _ in range(8)] + [prose(60).upper().replace(" ", "!! ") for _ in range(8)]
    repeated = prose(9)
    texts += [f"{prose(25)}\n{repeated}\n{prose(25)}\n{repeated}\n \n \n{repeated}"] + ["same " * 50, "a b c d e f g h a b c d e f g h i", "a b c d e f g h b c d e f g h"]
    texts += [None, "", " \n\n\t", "\x0b\x0cword\r\n", "é😀 " * 12, "x" * 100_000, "no end " * 10_000]
    return [(i, t, "clash", 1) for i, t in enumerate(texts)]


def test_measures_match_a_plain_count(spark):
    rows = made_up_texts()
    found = {r.doc_id: r for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        n_words, *rest = expected = measures(text)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 20 or 100 * rest[-1] > 30 * n_words)
        assert not (r.base_failed and r.kept)


def test_votes_tell_good_from_bad(spark):
    rows = made_up_texts()
    kept = {r.doc_id for r in quality_report(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept >= set(range(80)) and not kept & set(range(80, 96))


def test_good_documents_keep_rows_and_columns(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows + [rows[0], (None, rows[1][1], None, None)], SCHEMA)
    left = good_documents(docs)
    kept = quality_report(docs).where("kept")
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r.doc_id) for r in kept.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_report(empty).collect() == [] and good_documents(empty).collect() == []


def test_accurate_rules_weigh_more():
    # Two rules agree on a tenth of the texts. A third votes at random.
    patterns = [((-1, -1, -1), 50), ((-1, -1, 0), 50), ((0, 0, -1), 450), ((0, 0, 0), 450)]
    _, weights = fit_votes(patterns)
    assert weights[0][-1] < -3 and weights[1][-1] < -3 and weights[2][-1] > -0.5
