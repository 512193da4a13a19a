"""Toxic spans by a linear-chain conditional random field.

Documents labelled toxic or not show which word beginnings go with toxicity, and
so label the words of the training texts. A two-state random field learns from
them how strongly each word and its neighbours speak for a toxic span. For any
text, forward-backward gives each word's probability of being toxic; their sum
and density give the document's score, and likely words its offending spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.tables import stored
from vitals.llm.word_hashes import SpanHashes, text_blocks, word_places

#: A word's features are its first so many bytes with whether more follow, and the whole word.
BEGINNINGS = (4, 5, 6, 7, 1 << 30)
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".,;:!?\"')"]] = True
BUCKETS = 1 << 18


@dataclass
class SpanModel:
    """``features``: weight of each hashed word beginning. ``moves``: scores of going from state to state. ``document``: weights of a text's summary."""

    features: np.ndarray
    moves: np.ndarray
    document: np.ndarray


def _word_features(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = SpanHashes(data)
    for _ in range(2):
        end = end - (_MARK[data[end - 1]] & (end - 1 > begin))
    longer = lambda n: (end - begin > n).astype(np.uint64)
    return np.stack([((hashes.of(begin, np.minimum(end, begin + n)) + longer(n)) % np.uint64(BUCKETS)).astype(np.int32) for n in BEGINNINGS])


def _carried(m: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The vectors ``start @ m[0] @ ... @ m[t]`` for each t, each scaled to sum 1.

    ``m`` has the shape (2, 2, n). It is cut into about sqrt(n) chunks. Their
    products are built side by side, carried from chunk to chunk, and then the
    vectors inside all chunks are computed side by side.
    """
    n = m.shape[2]
    length = max(1, int(np.sqrt(n)))
    chunks = -(-n // length)
    padded = np.zeros((2, 2, chunks * length))
    padded[:, :, :n] = m
    padded[0, 0, n:] = padded[1, 1, n:] = 1
    steps = np.ascontiguousarray(padded.reshape(2, 2, chunks, length).transpose(3, 0, 1, 2))
    whole = steps[0]
    for step in steps[1:]:
        whole = whole[:, :1] * step[0] + whole[:, 1:] * step[1]
        whole *= 1 / (whole[0, 0] + whole[0, 1] + whole[1, 0] + whole[1, 1])
    at = np.empty((2, chunks))
    for k in range(chunks):
        at[:, k] = start
        start = start @ whole[:, :, k]
        start = start / start.sum()
    found = np.empty((length, 2, chunks))
    for i, step in enumerate(steps):
        at = at[0] * step[0] + at[1] * step[1]
        at *= 1 / (at[0] + at[1])
        found[i] = at
    return found.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(emission: np.ndarray, moves: np.ndarray, starts: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probability of state 1 and, if asked for, the joint ones of each word and the one before (2, 2, n), 0 where a text starts.

    ``starts`` marks the first word of each text. Texts lie end to end; at a
    start the previous state has no influence, so they don't affect each other.
    """
    n = len(emission)
    if not n:
        return np.zeros(0), np.zeros((2, 2, 0)) if pairs else None
    weight = np.exp(np.clip(emission, -30, 30))
    m = np.exp(moves)[:, :, None] * np.stack([np.ones(n), weight])[None]
    m[:, 0, starts], m[:, 1, starts] = 1, weight[starts]
    ahead = _carried(m, np.array([0.5, 0.5]))
    back = np.full((2, n), 0.5)
    if n > 1:
        back[:, :-1] = _carried(m[:, :, :0:-1].transpose(1, 0, 2), np.array([0.5, 0.5]))[:, ::-1]
    both = ahead * back
    if not pairs:
        return both[1] / both.sum(axis=0), None
    joint = np.zeros((2, 2, n))
    joint[:, :, 1:] = ahead[:, None, :-1] * m[:, :, 1:] * back[None, :, 1:]
    joint /= np.maximum(joint.sum(axis=(0, 1)), 1e-300)
    joint[:, :, starts] = 0
    return both[1] / both.sum(axis=0), joint


def _summary(toxic: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text: 1, the logarithm of its expected toxic words, and the root of their share.

    Words under a probability of 0.2 don't count, or they would add up in long texts.
    """
    toxic = np.where(toxic >= 0.2, toxic, 0)
    expected, words = np.bincount(text, toxic, n_texts), np.bincount(text, minlength=n_texts)
    return np.stack([np.ones(n_texts), np.log(expected + 0.05), np.sqrt(expected / np.maximum(words, 1))])


def fit_spans(texts: list[str], labels: np.ndarray, toxic_share: float | None = None, rounds: int = 20, ratio: float = 3.0, support: float = 0.01) -> SpanModel:
    """Learn from whole texts labelled 0 or 1.

    A word of a toxic text is labelled toxic if one of its beginnings occurs in
    at least ``support`` of the toxic texts and, two standard errors aside,
    ``ratio`` times as often there as in the others. ``toxic_share`` is the share of toxic texts where the model
    will be used, if the training texts have another.
    """
    parts, owners, first, seen = [], [], [], 0
    for i, j, data, bounds in text_blocks(pa.array(texts, pa.large_string())):
        begin, end, starts = word_places(data, bounds)
        parts.append(_word_features(data, begin, end))
        owners.append(np.repeat(np.arange(i, j), np.diff(starts)))
        first.append(np.unique(starts[:-1][np.diff(starts) > 0]) + seen)
        seen += len(begin)
    model = SpanModel(np.zeros(BUCKETS), np.zeros((2, 2)), np.array([-3.0, 0.0, 0.0]))
    if not seen or labels.min() == labels.max():
        return model
    features, owner, starts = np.concatenate(parts, axis=1), np.concatenate(owners), np.concatenate(first)
    n_toxic, n_other = labels.sum(), len(labels) - labels.sum()
    telling = np.zeros(len(owner), bool)
    for row in features:
        found = np.unique(row.astype(np.int64) * len(labels) + owner)
        bad = np.bincount(found // len(labels), labels[found % len(labels)], BUCKETS)
        other = np.bincount(found // len(labels), minlength=BUCKETS) - bad
        odds = np.log((bad + 0.5) / n_toxic) - np.log((other + 0.5) / n_other)
        telling |= ((bad >= support * n_toxic) & (odds - 2 * np.sqrt(1 / (bad + 0.5) + 1 / (other + 0.5)) >= np.log(ratio)))[row]
    wanted = telling & (labels[owner] == 1)
    pair = np.zeros((2, 2))
    inner = np.setdiff1d(np.arange(1, len(owner)), starts)
    np.add.at(pair, (wanted[inner - 1].astype(int), wanted[inner].astype(int)), 1)
    model.features[:] = np.log(wanted.mean() + 1e-4) / len(BEGINNINGS)
    squares, move_squares = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        toxic, joint = marginals(model.features[features].sum(axis=0), model.moves, starts, pairs=True)
        gradient = sum(np.bincount(row, wanted - toxic, BUCKETS) for row in features)
        squares += gradient**2
        model.features += 0.5 * gradient / np.sqrt(squares)
        change = pair - joint.sum(axis=2)
        move_squares += change**2
        model.moves += 0.2 * change / np.sqrt(move_squares)
    toxic, _ = marginals(model.features[features].sum(axis=0), model.moves, starts)
    share, own = toxic_share or labels.mean(), labels.mean()
    weights = np.where(labels == 1, share / own, (1 - share) / (1 - own))
    model.document = _logistic(_summary(toxic, owner, len(labels)), labels, weights)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 0.02, rounds: int = 50) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with steps halved until the loss falls."""
    loss = lambda w: weights @ np.logaddexp(0, np.where(y == 1, -1, 1) * (w @ x)) + ridge / 2 * (w @ w)
    w = np.zeros(len(x))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))) @ x.T + ridge * np.eye(len(x)), x @ (weights * (y - p)) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
    return w


def trained(docs: DataFrame, labelled: DataFrame, most: int = 1000, longest: int = 50_000) -> SpanModel:
    """A model from at most ``most`` texts of each label, chosen by a hash, of up to ``longest`` characters.

    ``labelled`` has ``doc_id`` and ``toxic``; rows with a null in either teach nothing.
    """
    ids = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = ids.where("toxic = 1").orderBy(*order).limit(most).union(ids.where("toxic = 0").orderBy(*order).limit(most))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(F.char_length("text") <= longest)
    rows = texts.join(stored(chosen, "labelled"), "doc_id").select("text", "toxic").limit(4 * most).collect()
    rows.sort()
    share = ids.where("toxic is not null").agg(F.avg("toxic")).first()[0]
    return fit_spans([r.text for r in rows], np.array([r.toxic for r in rows], float), share)


def toxicity_scored(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Every document's probability of being toxic, and where.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and
    ``spans``, the toxic stretches as ``start:end`` in code points, joined by
    commas. A null or empty text gets the score of a text without toxic words.
    Repeated rows count each time, a null ``doc_id`` stays null, other columns
    are left out, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scorer(model), "doc_id long, score double, spans string")


def _scorer(model: SpanModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for first, last, data, bounds in text_blocks(batch.column(1)):
                begin, end, starts = word_places(data, bounds)
                text = np.repeat(np.arange(last - first), np.diff(starts))
                opening = np.unique(starts[:-1][np.diff(starts) > 0])
                toxic, _ = marginals(model.features[_word_features(data, begin, end)].sum(axis=0), model.moves, opening)
                scores.append(1 / (1 + np.exp(-np.clip(model.document @ _summary(toxic, text, last - first), -30, 30))))
                spans += _spans(data, bounds, begin, end, text, toxic >= 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(spans, pa.string())], ["doc_id", "score", "spans"])

    return score


def _spans(data: np.ndarray, bounds: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> list[str]:
    """Per text its runs of toxic words, in code points from the text's start."""
    found: list[list[str]] = [[] for _ in range(len(bounds) - 1)]
    hits = np.flatnonzero(toxic)
    if len(hits):
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        runs = np.split(hits, np.flatnonzero((np.diff(hits) > 1) | (np.diff(text[hits]) > 0)) + 1)
        for run in runs:
            t = text[run[0]]
            found[t].append(f"{points[begin[run[0]]] - points[bounds[t]]}:{points[end[run[-1]]] - points[bounds[t]]}")
    return [",".join(s) for s in found]
