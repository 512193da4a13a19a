"""Benchmark passages in training texts.

A stretch of text as long as a benchmark item gets a SimHash fingerprint of its
words. Fingerprints are cut into one block more than the bits that may differ,
so two of them within that radius agree in at least one block, and a join on
blocks finds every such pair. The weighted similarity of the five-word shingles
then decides. Stretches are laid where a text shares five words in a row with an
item, since without that the similarity is zero. An item of fewer words is a
single shingle, so only its exact words match it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.llm.columns import as_row, let, words_of
from vitals.llm.tables import stored

#: Fingerprints of passages at 75 % similarity differ in about 10 of 64 bits, unrelated ones in about 32.
RADIUS = 20
SHINGLE = 5


def _words(text: Column) -> Column:
    return words_of(F.lower(F.coalesce(text.cast("string"), F.lit(""))))


def _runs(words: Column) -> Column:
    """A hash of the five words from each word on. Runs cut off by the end of the text equal no full run."""
    pairs = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    fives = lambda w, p: F.transform(p, lambda x, i: F.xxhash64(x, F.get(p, i + 2), F.get(w, i + 4)))
    return let(words, lambda w: let(pairs(w), lambda p: fives(w, p)))


def _full_runs(words: Column) -> Column:
    return let(words, lambda w: F.slice(_runs(w), 1, F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0))))


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of that bit over the words' hashes."""
    places = F.array(*(F.lit(b) for b in range(64)))
    powers = F.array(*(F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)))
    count = lambda hashes, b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
    bits = lambda hashes: F.transform(places, lambda b: count(hashes, b) * 2 > F.size(hashes))
    chosen = F.zip_with(let(F.transform(words, lambda w: F.xxhash64(w)), bits), powers, lambda bit, power: F.when(bit, power).otherwise(F.lit(0).cast("long")))
    return F.aggregate(chosen, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint in ``radius + 1`` blocks, each a struct of its number and its bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftright(fingerprint, low).bitwiseAND((1 << (high - low)) - 1).alias("bits")) for k, (low, high) in enumerate(zip(edges, edges[1:]))))


def _shingles(words: Column) -> Column:
    """The distinct five-word shingles as text."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)), lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingles: Column) -> Column:
    """Shingles weigh by their letters, so a run of short common words counts less."""
    return F.aggregate(shingles, F.lit(0), lambda a, x: a + F.char_length(x))


def _short_passages(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Where texts hold the exact words of an item too short for a shingle. None if there is no such item."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words").between(1, SHINGLE - 1))
    lengths = sorted(n for n, in items.select(F.size("words")).distinct().collect())
    if not lengths:
        return None
    stretch = lambda words, n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.slice(words, i, n))
    runs = lambda words: F.flatten(F.array(*(F.when(F.size(words) >= n, F.transform(stretch(words, n), lambda w, at: F.struct(at.alias("start_word"), w.alias("words")))).otherwise(F.array()) for n in lengths)))
    held = texts.select("text_key", F.inline(let(_words(F.col("text")), runs))).groupBy("text_key", "words").agg(F.min("start_word").alias("start_word"))
    return held.join(items, "words").select("text_key", "item_id", "start_word", F.size("words").alias("n_words"), F.lit(1.0).alias("similarity"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 75, radius: int = RADIUS) -> DataFrame:
    """Texts that hold a benchmark item: ``text_key``, ``item_id``, ``start_word``, ``n_words`` and ``similarity``.

    One row per text and item, the most similar stretch. ``text_key`` is the
    text's ``xxhash64``. Words are lower-cased. Items of fewer than five words
    match where their words stand in a row. Null and empty texts match nothing.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = stored(items.select("item_id", "words", F.size("words").alias("n_words"), simhash(F.col("words")).alias("item_print")), "items")
    seeds = items.select("n_words", F.posexplode(_full_runs(F.col("words"))).alias("place", "run")).distinct()
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    shared = texts.select("text_key", F.posexplode(_runs(_words(F.col("text")))).alias("at", "run")).join(stored(seeds, "item-runs"), "run")
    laid = shared.select("text_key", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start_word"), "n_words").distinct()
    laid = stored(laid.groupBy("text_key").agg(F.collect_list(F.struct("start_word", "n_words")).alias("laid")), "stretches")

    held = texts.join(laid, "text_key").dropDuplicates(["text_key"]).select("text_key", "laid", _words(F.col("text")).alias("all_words"))
    cut = F.transform("laid", lambda s: F.struct(s.start_word.alias("start_word"), s.n_words.alias("n_words"), F.slice("all_words", s.start_word + 1, s.n_words).alias("words")))
    stretches = stored(held.select("text_key", F.inline(cut)).withColumn("words_key", F.xxhash64("words")), "stretches")
    prints = stretches.dropDuplicates(["words_key", "n_words"]).select("words_key", "n_words", "words", simhash(F.col("words")).alias("print"))
    blocks = prints.select("*", F.inline(_blocks(F.col("print"), radius)))
    item_blocks = items.select("item_id", "n_words", "item_print", F.col("words").alias("item_words"), F.inline(_blocks(F.col("item_print"), radius)))
    near = blocks.join(item_blocks, ["n_words", "block", "bits"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = near.dropDuplicates(["words_key", "n_words", "item_id"]).where(F.size("words") >= SHINGLE)
    similarity = let(F.struct(_shingles(F.col("words")).alias("a"), _shingles(F.col("item_words")).alias("b")), lambda s: _weight(F.array_intersect(s.a, s.b)) / _weight(F.array_union(s.a, s.b)))
    alike = near.select("words_key", "n_words", "item_id", similarity.alias("similarity")).where(F.col("similarity") * 100 >= percent)
    found = stretches.drop("words").join(alike, ["words_key", "n_words"])
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words")).alias("best")
    best = found.groupBy("text_key", "item_id").agg(best)
    best = best.select("text_key", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity")
    short = _short_passages(texts, benchmark)
    return best if short is None else best.unionByName(short.dropDuplicates(["text_key", "item_id"]))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and the benchmark item in it, for every document that holds one.

    Clean documents have no row. Copies and repeated rows each have their own,
    and a null ``doc_id`` stays null. Other columns of either table are left
    out. If either table is empty, so is the result.
    """
    found = stored(benchmark_passages(docs, benchmark), "passages")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").drop("text_key")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark item, with their columns unchanged."""
    found = stored(benchmark_passages(docs, benchmark).select(F.col("text_key").alias("_text_key")).distinct(), "passages")
    return docs.select(as_row(docs), F.xxhash64("text").alias("_text_key")).join(found, "_text_key", "left_anti").select("row.*")
