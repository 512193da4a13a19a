"""The exact highest inner products of many queries, by searching with a tree of the queries in trees of all vectors.

Vectors near each other are stored together, in blocks with a cover tree each,
and so are the queries. A first search of the nearest block gives every query a
score that its results must reach. Only blocks that can reach it for some query
of a group are then read and searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.llm.cover_tree import LOWEST, CoverTree, build, search
from vitals.llm.tables import stored
from vitals.llm.vectors import extent, integer_vectors, matrix

#: Vectors in a block, on average.
BLOCK = 8192
#: The most cells that the vectors are dealt to, and how many vectors the cells' centres are chosen from.
CELLS, SAMPLE = 256, 2048
#: Shares of the query groups, so that a tree's meetings with all groups can run in as many tasks.
SHARES = 64

_TREE = "cell int, part int, worst long, ids array<long>, least array<long>, values array<long>, start array<long>, end array<long>, after array<long>, radius array<double>, centre array<double>"
_NODES = ("start", "end", "after", "radius", "centre")


def top_scores(vectors: DataFrame, query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products with other rows.

    ``vectors`` has ``vec_id`` and ``embedding``, and ``query`` is a condition on
    ``vec_id``. Components are multiplied by ``scale`` and rounded down. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the
    smaller id; a query with fewer other rows has them all.

    Rows without an id, a vector or finite components take no part, and of rows
    that repeat an id only one does. Shorter vectors count as if they ended in
    zeros. Other columns are left out, and an empty table gives no rows. A cell
    that holds many rows, such as copies of one vector, is split into blocks.
    """
    rows = stored(integer_vectors(vectors, scale), "vectors")
    n_parts, most = extent(rows)
    placed = stored(rows.mapInArrow(_placer(_centres(rows, n_parts), n_parts), "vec_id long, values array<long>, cell int"), "cells")
    trees = _trees(placed.withColumn("least", F.lit(LOWEST)), n_parts)
    asked = placed.where(query)

    searcher = _searcher(n_parts, k, most)
    found = "query_id long, vec_id long, score long"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = _second(_trees(asked.withColumn("least", F.lit(LOWEST)), n_parts)).join(trees.where("part = 0"), F.col("cell") == F.col("cell_2"))
    near = near.mapInArrow(searcher, found).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    known = asked.join(stored(near.select(F.col("query_id").alias("vec_id"), "least"), "first-scores"), "vec_id", "left")
    groups = _trees(known.withColumn("least", F.coalesce("least", F.lit(LOWEST))), n_parts).withColumn("number", F.monotonically_increasing_id())
    groups = stored(groups, "query-trees")

    chosen = _second(groups).join(_reachable(groups, trees, n_parts), "number_2").join(trees, ["cell", "part"])
    best = chosen.mapInArrow(searcher, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _second(trees: DataFrame) -> DataFrame:
    """``trees`` as the side that asks."""
    return trees.select(*(F.col(c).alias(f"{c}_2") for c in trees.columns))


def _centres(rows: DataFrame, n_parts: int) -> np.ndarray:
    """Centres for the cells, far apart from each other, chosen from a bounded sample."""
    n_cells = min(CELLS, -(-rows.count() // BLOCK))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("values").toArrow()
    points = matrix(sample["values"].combine_chunks(), n_parts).astype(np.float64) if len(sample) else np.zeros((1, n_parts))
    chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < n_cells and distance.max() > 0:
        chosen.append(distance.argmax())
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _placer(centres: np.ndarray, n_parts: int) -> Callable:
    """A function over Arrow batches ``(vec_id, values)`` that adds the cell with the nearest centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["values"], n_parts).astype(np.float64)
            cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1) if len(points) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["vec_id", "values", "cell"])

    return place


def _trees(rows: DataFrame, n_parts: int) -> DataFrame:
    """A tree for each block of about ``BLOCK`` rows of a cell."""
    parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = rows.join(stored(parts, "cell-sizes"), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    blocks = blocks.groupBy("cell", "part").agg(F.min("least").alias("worst"), F.collect_list(F.struct("vec_id", "least", "values")).alias("rows"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held = batch["rows"][i].values
                ids, least = held.field("vec_id").to_numpy(), held.field("least").to_numpy()
                tree = build(np.arange(len(ids)), matrix(held.field("values"), n_parts))
                arrays = [ids[tree.ids], least[tree.ids], tree.values.ravel(), *(getattr(tree, name).ravel() for name in _NODES)]
                lists = [pa.ListArray.from_arrays([0, len(a)], pa.array(a)) for a in arrays]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(i, 1) for c in ("cell", "part", "worst")), *lists], ["cell", "part", "worst", "ids", "least", "values", *_NODES])

    return stored(blocks.mapInArrow(grow, _TREE), "trees")


def _tree(batch: pa.RecordBatch, i: int, n_parts: int, side: str = "") -> CoverTree:
    ids, values, *nodes = (batch[name + side][i].values.to_numpy() for name in ("ids", "values", *_NODES))
    return CoverTree(ids, values.reshape(-1, n_parts), *nodes[:4], nodes[4].reshape(-1, n_parts))


def _reachable(groups: DataFrame, trees: DataFrame, n_parts: int) -> DataFrame:
    """``number_2`` of each group of queries with the ``cell`` and ``part`` of each tree that may hold results for it.

    Only the outermost ball of each tree is read here. Each tree meets the groups in ``SHARES`` shares.
    """
    outer = lambda t, *keys: t.select(*keys, F.slice("centre", 1, n_parts).alias("centre"), F.get("radius", F.lit(0)).alias("radius"))
    length = lambda x: F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v))
    asked = _second(outer(groups, "number", "worst")).withColumn("share", F.pmod(F.xxhash64("number_2"), F.lit(SHARES)))
    held = outer(trees, "cell", "part").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    pairs = held.join(asked, "share").withColumn("a", length(F.col("centre"))).withColumn("b", length(F.col("centre_2")))
    inner = F.aggregate(F.zip_with("centre", "centre_2", lambda x, y: x * y), F.lit(0.0), lambda a, v: a + v)
    whole = (F.col("a") + F.col("radius")) * (F.col("b") + F.col("radius_2"))
    bound = inner + whole * (1 + 1e-9) - F.col("a") * F.col("b") + 1
    return pairs.where(bound >= F.col("worst_2")).select("number_2", "cell", "part")


def _searcher(n_parts: int, k: int, most: int) -> Callable:
    """A function over Arrow batches of pairs of trees that gives the best rows of the one for the queries of the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = _tree(batch, i, n_parts, "_2")
                row, ids, scores = search(asked, batch["least_2"][i].values.to_numpy(), _tree(batch, i, n_parts), k, most)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (asked.ids[row], ids, scores)], ["query_id", "vec_id", "score"])

    return run
