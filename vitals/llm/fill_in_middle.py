"""Fill-in-middle examples: a text cut in three, with the middle moved to the end.

The cuts are counted in code points, but texts are held as UTF-8 bytes. To find
a code point's bytes without decoding, the bytes are read as 64-bit words. A few
arithmetic operations mark every byte that ends a code point, a bit count gives
the number in each word, a search in their running sum finds the word, and a
multiplication finds the byte inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.llm.word_hashes import text_blocks

#: The marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = "<[PSM]>"

_LOW = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CodePoints:
    """Which bytes of valid UTF-8 end a code point, eight bytes to a word."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) + 15) // 8 * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # A byte begins a code point unless its two highest bits are 10, and the byte before it ends one.
        begins = (~(words >> np.uint64(7)) | (words >> np.uint64(6))) & _LOW
        self.ends = begins >> np.uint64(8)
        self.ends[:-1] |= begins[1:] << np.uint64(56)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)))

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, inside = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        lower = (np.uint64(1) << inside) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & lower)

    def offset(self, n: np.ndarray) -> np.ndarray:
        """The byte offset behind the first ``n`` code points."""
        word = np.maximum(np.searchsorted(self.before, n) - 1, 0)
        nth = (n - self.before[word]).astype(np.uint64)
        running = self.ends[word] * _LOW
        reached = np.bitwise_count(((running | _HIGH) - nth * _LOW) & _HIGH)
        return np.where(n > 0, word * 8 + 9 - reached, 0)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every document as one training example.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (code points of the
    text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Form
    ``psm`` is prefix, suffix, middle, each behind its mark; ``spm`` is suffix,
    prefix, middle, for ``suffix_first`` in a hundred of the cut texts; ``plain``
    is the text itself, for ``plain`` in a hundred texts. Cuts and forms are
    drawn from a hash of ``seed`` and ``doc_id``, so a rerun repeats them, and
    every cut is equally likely.

    A null text counts as empty. Empty texts and those that hold a mark stay
    plain, and plain texts have null sizes. Repeated rows give equal rows, a null
    ``doc_id`` stays null and is drawn for as an empty one, other columns are
    left out, and an empty table gives no rows.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")))
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.sha2(name, 256).alias("hash"))
    parts = [F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = pc.match_substring_regex(batch.column(1), MARK).to_numpy(zero_copy_only=False)
            draws = np.stack([batch.column(i).to_numpy() for i in range(2, 6)])
            for first, last, data, bounds in text_blocks(batch.column(1)):
                whole = marked[first:last] | (draws[2, first:last] % 100 >= 100 - plain)
                yield _examples(batch.column(0)[first:last], data, bounds, draws[:, first:last], whole, suffix_first)

    return drawn.select("doc_id", "text", *parts).mapInArrow(cut, _EXAMPLES)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    part = lambda i: F.get(F.split(output, MARK, -1), i)
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def _examples(doc_ids: pa.Array, data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, whole: np.ndarray, suffix_first: int) -> pa.RecordBatch:
    """The examples of consecutive texts, which lie in ``data`` between ``bounds``."""
    points = CodePoints(data)
    before = points.count(bounds)
    n = np.diff(before)
    plain = whole | (n == 0)
    cuts = np.sort(draws[:2] % (n + 1), axis=0)
    one, two = points.offset(before[:-1] + cuts[0]), points.offset(before[:-1] + cuts[1])
    spm = draws[3] % 100 < suffix_first
    view, written, lengths = memoryview(data.tobytes()), [], []
    for i in range(len(n)):
        begin, end = bounds[i], bounds[i + 1]
        if plain[i]:
            parts = (view[begin:end],)
        elif spm[i]:
            parts = (SUFFIX, view[two[i] : end], PREFIX, view[begin : one[i]], MIDDLE, view[one[i] : two[i]])
        else:
            parts = (PREFIX, view[begin : one[i]], SUFFIX, view[two[i] : end], MIDDLE, view[one[i] : two[i]])
        written += parts
        lengths.append(end - begin + (0 if plain[i] else 9))
    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32)
    output = pa.Array.from_buffers(pa.string(), len(n), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(b"".join(written))])
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    sizes = [pa.array(x, pa.int64(), mask=plain) for x in (cuts[0], cuts[1] - cuts[0])]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(n), pa.array(form.astype(object), pa.string()), *sizes, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
