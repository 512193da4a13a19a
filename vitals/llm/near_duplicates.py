"""Near-duplicate documents by MinHash.

Each text becomes its set of five-word shingles. Many universal hash functions
each keep the set's smallest value; rows of these minima form bands, and texts
that agree in a whole band are candidates. A bit of every minimum gives a short
signature that rejects most false candidates, the full shingle sets confirm the
rest, and the confirmed links are joined into connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.llm.columns import as_row
from vitals.llm.components import connected_components
from vitals.llm.tables import stored
from vitals.llm.word_hashes import mixed, shingle_hashes, text_blocks

#: Two texts at 75 % similarity share a band with probability 1 - (1 - 0.75^5)^40 = 0.99998.
BANDS, ROWS = 40, 5
#: Share of signature bits that may differ. At 75 % similarity an eighth differs on average, and this is over four deviations more.
MOST_DIFFERENT = 0.225
#: Sizes of sets are compared in classes, each this many times as wide as the one before.
CLASS_WIDTH = 1.03
#: Bits that mark ids to look up. With more ids than bits, more rows are looked up in vain.
SLOTS = 1 << 26

_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature array<long>"


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by ``100 * |A & B| >= percent * |A | B|`` over their shingle sets.

    Returns one row per row of ``docs``, whatever other columns it has:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, its own included) and ``kept`` (whether the document is that one).
    A null, empty or blank text has no shingles and no links. A row without a
    ``doc_id`` can't be linked to; it has a null ``component_id`` and is kept.
    Rows that repeat an id count as one document with all their texts. An empty
    table gives an empty result.

    Equal sets are first reduced to one representative, however many copies
    there are. A representative is compared with the first and the closest hub of
    the bands it shares; only documents that then still lie in different
    components, and share one of their rarest shingles, are compared with each
    other. So a large group of copies costs two links each, not a pair for any
    two, and yet no link that would join two components is left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signer(shingle, bands, rows), _SIGNED), "signatures")
    able = signed.where("n_shingles > 0 and doc_id is not null")
    # Stored, so that the joins with it can split the rows of a text that has very many copies.
    copies = stored(able.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-sets")
    firsts = stored(able.select("doc_id", "set_key").join(copies, "set_key").where("doc_id <> first_id").select("doc_id", "first_id"), "copies")
    alone = able.join(copies, "set_key", "left").where("first_id is null or first_id = doc_id")
    alone = stored(alone.select("doc_id", "n_shingles", "signature", "bands"), "representatives")
    signatures = alone.select("doc_id", "n_shingles", "signature")
    alike = _sizes_fit("n_shingles", "n_shingles_2", percent) & (_differing("signature", "signature_2", bands * rows) <= int(bands * rows * MOST_DIFFERENT))

    banded = alone.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")).where("hub < top")
    shared = stored(banded.join(hubs.select("band", "hub"), "band"), "bands")
    texts = stored(texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")
    near = shared.where("doc_id <> hub").select("doc_id", "hub").distinct().join(signatures, "doc_id").join(_second(signatures).withColumnRenamed("doc_id_2", "hub"), "hub").where(alike)
    differing = _differing("signature", "signature_2", bands * rows)
    stars = near.groupBy("doc_id").agg(F.min("hub").alias("first"), F.min(F.struct(differing.alias("bits"), "hub")).alias("closest"))
    stars = stars.select(F.explode(F.array_distinct(F.array("first", "closest.hub"))).alias("a"), F.col("doc_id").alias("b"))
    links = stored(_confirmed(stars, texts, shingle, percent), "links")
    found = stored(connected_components(links), "components")

    placed = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    rest = stored(placed.join(open_bands, "band", "left_semi").select("doc_id", "component").distinct().join(signatures, "doc_id"), "undecided")
    rare = stored(_rarest(texts.join(rest.select("doc_id").distinct(), "doc_id", "left_semi"), shingle, percent).join(rest, "doc_id"), "rarest")
    meet = (F.col("rare") == F.col("rare_2")) & (F.col("size_class") == F.col("partner_class_2")) & (F.col("partner_class") == F.col("size_class_2"))
    common = F.ceil(percent * (F.col("n_shingles") + F.col("n_shingles_2")) / (100 + percent))
    early = (F.col("rank") <= F.col("n_shingles") - common + 1) & (F.col("rank_2") <= F.col("n_shingles_2") - common + 1)
    across = rare.join(_second(rare), meet & (F.col("component") < F.col("component_2")) & early & alike)
    across = stored(across.select(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).distinct(), "pairs")
    more = _confirmed(across, texts, shingle, percent)

    # Copies of a text are already linked to its representative. An id that repeats with other texts links their groups.
    several = firsts.select("doc_id").union(alone.select("doc_id")).groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = firsts.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more).union(repeated))
    groups = stored(groups, "components")
    first_of = firsts.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    named = first_of.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    named = named.union(groups.join(first_of, groups.node == first_of.doc_id, "left_anti").select("node", "component"))
    placed = signed.select("doc_id", "n_shingles").join(named, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows without an id stay. Of rows that repeat an id, one stays.
    A bitmap of fixed size tells most rows that stay at once, and only the others
    are joined to the list of those to drop.
    """
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
    doubtful = stored(groups.where("n > 1 or not kept"), "doubtful")
    rows = docs.select(as_row(docs), F.col("doc_id").cast("long").alias("id"))
    marked = _marked(doubtful, F.col("id"))
    joined = stored(rows.where(marked).join(doubtful, F.col("id") == F.col("doc_id"), "left").where("kept or kept is null").drop("kept", "doc_id"), "doubtful-rows")
    once = joined.where("n > 1").dropDuplicates(["id"])
    return rows.where(~marked).select("row").union(joined.where("n = 1 or n is null").select("row")).union(once.select("row")).select("row.*")


def _marked(ids: DataFrame, doc_id: Column, slots: int = SLOTS) -> Column:
    """Whether ``doc_id`` may be in ``ids``: false for most ids that aren't, and for null."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(slots))
    words = ids.select(slot(F.col("doc_id")).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(slots // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def marked(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy()
        return pd.Series(bitmap[at >> 6] >> (at & 63) & 1 == 1)

    return doc_id.isNotNull() & marked(slot(doc_id))


def _second(rows: DataFrame) -> DataFrame:
    """``rows`` as the other side of a pair."""
    return rows.select(*(F.col(c).alias(f"{c}_2") for c in rows.columns))


def _rarest(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``rare`` shingles that a text shares with any similar text of a size class.

    Similar sets of ``n`` and ``m`` shingles have at least ``percent * (n + m) /
    (100 + percent)`` in common. So with all shingles in one order, the rarest
    first, there is a common one among the first ``n`` less that many plus one of
    the one set, and likewise of the other. Texts that only share a widespread
    passage, or that each changed too much of one original, don't meet. Returns
    ``doc_id``, ``rare``, its ``rank`` in that order, the text's ``size_class``
    and the ``partner_class``.
    """
    own = stored(texts.select("doc_id", "text").mapInArrow(_lister(shingle), "doc_id long, set long, n int, rare long"), "shingles")
    often = own.groupBy("rare").agg(F.count("*").alias("often")).where("often > 1")
    same_set = Window.partitionBy("doc_id", "set")
    alone = F.col("n") - F.count("*").over(same_set)
    ranked = own.join(often, "rare").withColumn("rank", alone + F.row_number().over(same_set.orderBy("often", "rare")))
    size_class = lambda n: F.floor(F.log(n) / math.log(CLASS_WIDTH)).cast("int")
    common = lambda c: F.ceil(percent * (F.col("n") + F.floor(F.pow(F.lit(CLASS_WIDTH), c))) / (100 + percent))
    classes = F.sequence(size_class(F.greatest(F.floor(F.col("n") * percent / 100), F.lit(1))), size_class(F.ceil(F.col("n") * 100 / percent)))
    partners = F.filter(classes, lambda c: F.col("rank") <= F.col("n") - common(c) + 1)
    return ranked.select("doc_id", "rare", "rank", size_class(F.col("n")).alias("size_class"), F.explode(partners).alias("partner_class")).distinct()


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Whether two sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _differing(a: str, b: str, bits: int) -> Column:
    """In how many places two bit signatures differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range((bits + 63) // 64)), F.lit(0))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(_comparer(shingle, percent), "a long, b long").distinct()


def _signer(shingle: int, bands: int, rows: int) -> Callable:
    """A function over Arrow batches that gives each text's set size, set key, band keys and signature."""
    n = bands * rows
    random = np.random.default_rng(3)
    factor = (random.integers(1, 2**32, n, np.uint32) | np.uint32(1))[:, None]
    shift = random.integers(0, 2**32, n, np.uint32)[:, None]
    place = random.integers(1, 2**63, (bands, rows), np.uint64) | np.uint64(1)
    pad = -n % 64

    def minima(shingles: np.ndarray) -> np.ndarray:
        values, least = shingles.astype(np.uint32), np.full(n, 2**32 - 1, np.uint32)
        for i in range(0, len(values), 2048):
            np.minimum(least, (factor * values[i : i + 2048] + shift).min(axis=1), out=least)
        return least

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, least = [], [], []
            for _, _, data, bounds in text_blocks(batch.column(1)):
                hashes, starts = shingle_hashes(data, bounds, shingle)
                for i, j in zip(starts[:-1], starts[1:]):
                    shingles = np.unique(hashes[i:j])
                    sizes.append(len(shingles))
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    least.append(minima(shingles))
            if not sizes:
                continue
            table = np.array(least)
            keyed = (table.reshape(-1, bands, rows).astype(np.uint64) * place).sum(axis=2, dtype=np.uint64)
            # The lowest bit of a minimum is only the parity of its shingle, so each minimum is mixed before a bit is taken.
            bits = mixed(table + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
            keyed = mixed(keyed + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            signature = np.packbits(np.pad(bits.astype(np.uint8), ((0, 0), (0, pad))), axis=1).view(np.int64)
            lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in (keyed, signature)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *lists], ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return sign


def _lister(shingle: int) -> Callable:
    """A function over Arrow batches ``(doc_id, text)`` that gives each distinct shingle of each text, with a key and the size of its set."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_blocks(batch.column(1)):
                hashes, starts = shingle_hashes(data, bounds, shingle)
                for row, (i, j) in enumerate(zip(starts[:-1], starts[1:]), first):
                    found = np.unique(hashes[i:j])
                    n, key = len(found), found.sum(dtype=np.uint64).view(np.int64)
                    columns = [np.full(n, batch.column(0)[row].as_py(), np.int64), np.full(n, key), np.full(n, n, np.int32), found.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "set", "n", "rare"])

    return listed


def _comparer(shingle: int, percent: int) -> Callable:
    """A function over Arrow batches ``(a, b, text_b, text_a)`` that keeps the similar pairs."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, bounds in text_blocks(column):
            hashes, starts = shingle_hashes(data, bounds, shingle)
            yield from (np.unique(hashes[i:j]) for i, j in zip(starts[:-1], starts[1:]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return compare
