"""Selecting training texts by importance resampling.

Two generative models of hashed word n-grams are counted, one over the whole raw
corpus and one over texts of the kind wanted. The ratio of the probabilities
that they give a text is its importance weight. Adding Gumbel noise to the
weights' logarithms and keeping the largest draws a sample without replacement
in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.tables import stored
from vitals.llm.word_hashes import mixed, text_blocks, word_hashes

BUCKETS = 1 << 14
#: Texts that teach the target model. Their ids are small enough to send to every executor, so no text has to move.
TEACHERS = 100_000


def importance_sampled(docs: DataFrame, wanted: DataFrame, share: float = 0.85, seed: int = 1, buckets: int = BUCKETS, teachers: int = TEACHERS) -> DataFrame:
    """Every document with its weight and whether the sample holds it.

    ``wanted`` lists the ``doc_id`` of texts of the kind sought. At most
    ``teachers`` of them, chosen by hash, teach the target model. Returns one row per row of ``docs``: ``doc_id``, ``log_weight`` and ``selected``.
    ``share`` of the rows is selected, and rows that tie with the last one too.
    A null or empty text has weight 1. A null ``doc_id`` stays null. Without
    wanted texts all weights are near 1. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = wanted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    ids = stored(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(teachers), "wanted")
    target = _bucket_counts(texts.join(F.broadcast(ids), "doc_id", "left_semi"), buckets)
    raw = _bucket_counts(texts, buckets)
    ratio = np.log((target + 1) / (target.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets))
    scored = texts.mapInArrow(_scorer(ratio), "doc_id long, log_weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    scored = stored(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    return scored.select("doc_id", "log_weight", (F.col("key") >= _nth_largest(scored, share)).alias("selected"))


def _nth_largest(scored: DataFrame, share: float, bins: int = 1000) -> float:
    """The key of the last row within the largest ``share``, by counting ever narrower ranges of keys."""
    n, low, high = scored.agg(F.count("*"), F.min("key"), F.max("key")).first()
    rank = math.ceil(n * share)
    while n and low < high:
        width = (high - low) / bins
        if low + width == low:
            break
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1)).alias("bin")
        inside = scored.where(F.col("key").between(low, high)).groupBy(place).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for part in sorted(inside.collect(), key=lambda r: -r.bin):
            if part.n >= rank:
                low, high = part.low, part.high
                break
            rank -= part.n
    return low if n else 0.0


def _ngram_buckets(data: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and every pair of words, and the text that each is in."""
    words, starts = word_hashes(data, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[text[:-1] == text[1:]]
    grams = np.concatenate((words, pairs)) % np.uint64(buckets)
    return grams.astype(np.int64), np.concatenate((text, text[:-1][text[:-1] == text[1:]]))


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often the n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                total += np.bincount(_ngram_buckets(data, bounds, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = np.zeros(buckets)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def _scorer(ratio: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.zeros(0)]
            for first, last, data, bounds in text_blocks(batch.column(1)):
                grams, text = _ngram_buckets(data, bounds, len(ratio))
                weights.append(np.bincount(text, ratio[grams], last - first))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(weights))], ["doc_id", "log_weight"])

    return score
