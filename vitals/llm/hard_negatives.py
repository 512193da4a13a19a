"""Hard negatives for training an embedding model.

For an anchor and a positive of its label, a hard negative is a row of another
label that scores nearly as high as the positive. Scores are inner products of
whole-number vectors. Components of several candidates are packed into separate
fields of one wide integer, so that one multiplication per anchor component
serves all of them, and a bias on each field keeps a negative score from
borrowing from the next one. The fields of the sum are then the exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.llm.tables import stored
from vitals.llm.vectors import extent, integer_vectors, matrix

#: Anchors that meet a block of candidates together.
ANCHORS = 2048
#: Anchors scored at once, which bounds the memory for their scores.
SLICE = 256
#: A double holds whole numbers up to this size exactly, and its products are the fastest.
EXACT = 1 << 53

_LOWEST = np.iinfo(np.int64).min
_CANDIDATES = "ids array<long>, labels array<long>, values array<long>"
_SCORES = "anchor_id long, vec_id long, score long"


class PackedCandidates:
    """Candidates' vectors, the rows of ``values``, with several packed into each column."""

    def __init__(self, values: np.ndarray, most: int):
        """``most`` bounds the absolute score with any anchor."""
        self.most, self.n = most, len(values)
        self.width = (2 * most).bit_length()
        fields = 0
        while most * sum(1 << (self.width * i) for i in range(fields + 1)) < EXACT:
            fields += 1
        self.kind = np.float64 if fields else object
        self.fields = fields or 8
        each = -(-self.n // self.fields)
        padded = np.zeros((each * self.fields, values.shape[1]), np.int64)
        padded[: self.n] = values
        parts = padded.astype(self.kind).reshape(self.fields, each, -1)
        self.packed = sum(part.T * (1 << (self.width * i)) for i, part in enumerate(parts))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor (row) with each candidate (column)."""
        total = anchors.astype(self.kind) @ self.packed
        whole = np.int64 if self.kind is np.float64 else object
        total = total.astype(whole) + sum(self.most << (self.width * i) for i in range(self.fields))
        fields = [((total >> (self.width * i)) & ((1 << self.width) - 1)) - self.most for i in range(self.fields)]
        found = np.concatenate(fields, axis=1)[:, : self.n]
        return found if whole is np.int64 else np.clip(found, _LOWEST + 1, -_LOWEST - 1).astype(np.int64)


def hard_negatives(vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hardest allowed negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` is a
    condition on ``vec_id`` or ``label``. An anchor's positives are the
    ``positives`` highest-scoring other rows of its label. For each, the
    ``negatives`` highest-scoring rows of other labels are returned whose score
    is from ``low`` to ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id.

    Rows without an id, label, vector or finite components take no part, and of
    rows that repeat an id only one does. Shorter vectors count as if they ended
    in zeros. Other columns are left out. An anchor without positives or without
    allowed negatives has no row, and an empty table gives none. Every anchor
    meets every row, in blocks; only the best of each block are kept, so neither
    the scores nor the anchors are ever gathered in one place.
    """
    rows = stored(integer_vectors(vectors.withColumn("label", F.col("label").cast("long")), scale, "label"), "vectors")
    n_parts, most = extent(rows)
    blocks = stored(rows.mapInArrow(_blocks(n_parts), _CANDIDATES), "candidates")
    anchors = stored(rows.where(anchor), "anchors")
    n_blocks = max(1, -(-anchors.count() // ANCHORS))

    def scored(asked: DataFrame, choose: Callable) -> DataFrame:
        """The rows that ``choose`` takes for each anchor, from each block of candidates."""
        numbered = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
        groups = stored(numbered.groupBy("block").agg(F.collect_list(F.struct(*asked.columns)).alias("anchors")), "anchor-blocks")
        pairs = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(groups, "block")
        return pairs.select("anchors", "ids", "labels", "values").mapInArrow(_scorer(n_parts, most, choose), f"{_SCORES}, positive_score long")

    order = [F.desc("score"), "vec_id"]
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    near = scored(anchors, _best_positives(positives)).withColumn("place", best).where(F.col("place") <= positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(*order))
    hard = scored(anchors.join(wanted, "vec_id"), _best_negatives(negatives, low, high)).withColumn("rank", rank).where(F.col("rank") <= negatives)
    found = near.join(stored(hard, "negatives"), ["anchor_id", "positive_score"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _blocks(n_parts: int) -> Callable:
    """A function over Arrow batches ``(vec_id, label, values)`` that makes each one row, sorted by id."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                batch = batch.sort_by("vec_id")
                columns = (batch["vec_id"], batch["label"], pa.array(matrix(batch["values"], n_parts).ravel()))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns], ["ids", "labels", "values"])

    return block


def _scorer(n_parts: int, most: int, choose: Callable) -> Callable:
    """A function over Arrow batches of anchor and candidate blocks that gives the rows chosen from their scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, values = (batch[name][i].values.to_numpy() for name in ("ids", "labels", "values"))
                candidates = PackedCandidates(values.reshape(len(ids), n_parts), most)
                block = batch["anchors"][i].values
                for first in range(0, len(block), SLICE):
                    part = block.slice(first, SLICE)
                    own = [part.field(name).to_numpy() for name in ("vec_id", "label")]
                    limits = part.field("limits") if part.type.get_field_index("limits") >= 0 else None
                    scores = candidates.scores(matrix(part.field("values"), n_parts))
                    row, column, limit = choose(scores, own[1][:, None] == labels, own[0][:, None] == ids, limits)
                    columns = [own[0][row], ids[column], scores[row, column], limit]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "vec_id", "score", "positive_score"])

    return score


def _best_positives(n: int) -> Callable:
    def choose(scores: np.ndarray, same_label: np.ndarray, itself: np.ndarray, _) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left = np.where(same_label & ~itself, scores, _LOWEST)
        rows, found = np.arange(len(scores)), []
        for _ in range(min(n, scores.shape[1])):
            # Of equal scores the first is taken, which has the smallest id.
            column = left.argmax(axis=1)
            some = left[rows, column] > _LOWEST
            found.append((rows[some], column[some]))
            left[rows, column] = _LOWEST
        row, column = (np.concatenate(x) for x in zip(*found))
        return row, column, np.zeros(len(row), np.int64)

    return choose


def _best_negatives(n: int, low: int, high: int) -> Callable:
    def choose(scores: np.ndarray, same_label: np.ndarray, _, limits: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        wanted = [np.array(x, np.int64) for x in limits.to_pylist()]
        least = np.array([_share(x.min(), low, up=True) for x in wanted])
        highest = np.array([_share(x.max(), high) for x in wanted])
        row, column = np.nonzero(~same_label & (scores >= least[:, None]) & (scores <= highest[:, None]))
        order = np.lexsort((column, -scores[row, column], row))
        row, column = row[order], column[order]
        starts = np.searchsorted(row, np.arange(len(scores) + 1))
        found = [(np.zeros(0, np.int64),) * 3]
        for i, positive_scores in enumerate(wanted):
            own = column[starts[i] : starts[i + 1]]
            falling = -scores[i, own]
            for limit in positive_scores:
                first = np.searchsorted(falling, -_share(limit, high))
                last = min(first + n, np.searchsorted(falling, -_share(limit, low, up=True), "right"))
                taken = own[first:last]
                found.append((np.full(len(taken), i), taken, np.full(len(taken), limit)))
        return tuple(np.concatenate(x) for x in zip(*found))

    return choose


def _share(score: int, percent: int, up: bool = False) -> int:
    """``percent`` of a score, rounded down, or up."""
    part = int(score) * percent
    return -(-part // 100) if up else part // 100
