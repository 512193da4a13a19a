"""Training sequences of power-of-two lengths, none of which crosses documents.

A document of n tokens is cut into full-length sequences and then into one piece
for each set bit of what remains, the longest first. Every piece is a sequence
of its own and needs no padding, and pieces of equal length form a bucket from
which a trainer draws whole batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.token_ids import token_encoder, vocabulary_path

_PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def length_bucketed(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths up to ``longest``.

    Returns one row per sequence: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` (the document's ids in all),
    ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``, always 0. A document is its text's ids and then ``end_id``, so a
    null or empty text gives one sequence of one id. Repeated rows are cut like
    any others, a null ``doc_id`` stays null, other columns are left out, and an
    empty table gives no rows. Documents need no shuffle and no memory beyond a
    batch of texts, whatever their number.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(_cutter(vocabulary_path(tokenizer_dir), longest, end_id), _PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with a folder per length, from which equal-length batches are read."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full lengths and then its remaining powers of two, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _cutter(path: str, longest: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(path)
        for batch in batches:
            rows, lengths, starts, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoder.encode(text.as_py() or "")
                own = piece_lengths(len(tokens) + 1, longest)
                ids += (tokens, np.array([end_id], np.uint32))
                rows += [row] * len(own)
                lengths += own
                starts += np.concatenate(([0], np.cumsum(own)[:-1])).tolist()
                totals += [len(tokens) + 1] * len(own)
                if len(rows) >= 20_000:
                    yield _pieces(batch, rows, starts, lengths, totals, ids)
                    rows, lengths, starts, totals, ids = [], [], [], [], []
            if rows:
                yield _pieces(batch, rows, starts, lengths, totals, ids)

    return cut


def _pieces(batch: pa.RecordBatch, rows: list, starts: list, lengths: list, totals: list, ids: list) -> pa.RecordBatch:
    ends = np.concatenate(([0], np.cumsum(np.array(lengths, np.int64) * 4))).astype(np.int32)
    data = pa.py_buffer(np.concatenate(ids).astype("<u4").tobytes())
    pieces = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.tobytes()), data])
    columns = [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pieces]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"])
