"""Fixed-length rows of token ids, packed best-fit-decreasing, for direct use in training.

Documents are taken in batches. In each, the longest piece goes first into the
row with the least room that still holds it; a segment tree over the possible
amounts of room finds that row. Documents longer than a row are cut without
loss. A row stores its ids as one binary value, with the segment bounds that
attention needs and the places where positions start again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.token_ids import token_encoder, vocabulary_path

#: Tokens packed together. More would fill rows little better and take more memory.
BATCH_TOKENS = 1 << 21

_ROWS = "token_ids binary, n_tokens int, segment_bounds array<int>, doc_ids array<long>, starts array<long>, position_resets array<int>"


class RoomTree:
    """Which amounts of room some row still has, as a segment tree over 1 to ``most``."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node //= 2

    def least(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that a row has."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.size


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, each row's lengths adding up to ``capacity`` at most."""
    rooms, rows, with_room = RoomTree(capacity), [], [[] for _ in range(capacity + 1)]
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = rooms.least(lengths[piece])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = with_room[room].pop()
            rooms.change(room, -1)
        rows[row].append(piece)
        left = room - lengths[piece]
        if left:
            with_room[left].append(row)
            rooms.change(left, 1)
    return rows


def packed_rows(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 50256, pad_id: int = 50256) -> DataFrame:
    """All documents as rows of ``capacity`` token ids.

    ``token_ids`` holds little-endian unsigned 16-bit ids, padded with ``pad_id``
    after ``n_tokens``. Segment k of a row spans ``segment_bounds[k]`` to
    ``segment_bounds[k + 1]`` (cumulative lengths from 0) and is the part of
    document ``doc_ids[k]`` from its token ``starts[k]`` on. Positions count from
    0 at each of ``position_resets``. A document is its text's ids and then
    ``end_id``; a null text counts as empty. Repeated rows are packed each time,
    a null ``doc_id`` stays null, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_packer(vocabulary_path(tokenizer_dir), capacity, end_id, pad_id), _ROWS)


def write_matrices(docs: DataFrame, path: str, **options) -> None:
    """Write the packed rows as Parquet, a file per task."""
    packed_rows(docs, **options).write.parquet(path)


def position_ids(segment_bounds: list[int]) -> np.ndarray:
    """The position of each token within its segment."""
    bounds = np.asarray(segment_bounds)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _packer(path: str, capacity: int, end_id: int, pad_id: int) -> Callable:
    def packed(pieces: list[tuple[int | None, int, np.ndarray]]) -> pa.RecordBatch:
        matrix, columns = [], [[] for _ in range(5)]
        for row in best_fit([len(ids) for _, _, ids in pieces], capacity):
            own = [pieces[i] for i in row]
            bounds = np.concatenate(([0], np.cumsum([len(ids) for _, _, ids in own]))).tolist()
            padding = np.full(capacity - bounds[-1], pad_id)
            matrix.append(np.concatenate([*(ids for _, _, ids in own), padding]).astype("<u2").tobytes())
            for column, value in zip(columns, (bounds[-1], bounds, [d for d, _, _ in own], [s for _, s, _ in own], bounds[:-1])):
                column.append(value)
        ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
        arrays = [pa.array(matrix, pa.binary()), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), ints, longs, longs, ints)))]
        return pa.RecordBatch.from_arrays(arrays, ["token_ids", "n_tokens", "segment_bounds", "doc_ids", "starts", "position_resets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held = token_encoder(path), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    pieces.append((doc_id.as_py(), start, ids[start : start + capacity].astype(np.uint16)))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    return pack
