"""Secrets in texts: known forms, and strings that a tokenizer finds random.

A vocabulary learnt from language covers ordinary text with few tokens. A random
string needs many, so few characters per token expose keys and passwords of any
form. Digests of the usual lengths, UUIDs, addresses and plain numbers are just
as random but no secrets, and are left out of this test.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.token_ids import token_encoder, vocabulary_path

#: Kinds with a fixed form, in the order in which they are reported.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Any text that ASSIGN matches contains one of these, in lower case.
ASSIGN_WORDS = ("passw", "secret", "token", "api")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Hexadecimal digests, UUIDs and numbers.
KNOWN = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=+/-]+")
#: Letters as words have them: in one case but for the first, perhaps joined by signs.
LETTERS = re.compile(r"[A-Za-z]?[a-z]+(?:[_/-][A-Za-z]?[a-z]+)*|[A-Z]+(?:[_/-][A-Z]+)*")
CHARS_PER_TOKEN = 2.0
#: The same for strings of letters. Long words of languages that the vocabulary knows little reach about 1.7.
LETTERS_PER_TOKEN = 1.6

_FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"


def fixed_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets with a fixed form, by start and then kind."""
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=_order)


def _order(span: tuple[int, int, str]) -> tuple[int, int]:
    """By start; of spans that start together, those with a fixed form come first."""
    return span[0], (*KINDS, "random").index(span[2])


def random_strings(text: str, n_tokens: Callable[[str], int], ratio: float = CHARS_PER_TOKEN, letters_ratio: float = LETTERS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """Strings with at most ``ratio`` characters per token, known digests and identifiers aside.

    Strings that look like words count only up to ``letters_ratio``.
    """
    candidates = (m for m in CANDIDATE.finditer(text) if not KNOWN.fullmatch(m[0]))
    most = lambda string: letters_ratio if LETTERS.fullmatch(string) else ratio
    return [(m.start(), m.end(), "random") for m in candidates if len(m[0]) <= most(m[0]) * n_tokens(m[0])]


def secrets_found(docs: DataFrame, tokenizer_dir: str | None = None, ratio: float = CHARS_PER_TOKEN) -> DataFrame:
    """Where each text holds secrets.

    Returns one row per row of ``docs``: ``doc_id``, the number of spans of each
    fixed form, ``base_spans`` and ``spans`` (random strings too) as
    ``kind:start:end`` in code points, joined by commas. A null text counts as
    empty. Repeated rows count each time, a null ``doc_id`` stays null, other
    columns are left out, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scanner(vocabulary_path(tokenizer_dir), ratio), _FOUND)


def _scanner(path: str, ratio: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(path)
        written = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        for batch in batches:
            counts, base, every = [[] for _ in KINDS], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                fixed = fixed_forms(text)
                other = [s for s in random_strings(text, lambda x: len(encoder.encode(x)), ratio) if not any(a < s[1] and b > s[0] for a, b, _ in fixed)]
                for kind, n in zip(KINDS, counts):
                    n.append(sum(k == kind for _, _, k in fixed))
                base.append(written(fixed))
                every.append(written(sorted([*fixed, *other], key=_order)))
            arrays = [batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(base, pa.string()), pa.array(every, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    return scan
