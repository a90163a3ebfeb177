"""Fill-in-the-middle training texts.

A text is cut at two random places, and its parts are put in an order that
shows a model both ends before the middle. The places are numbers of units
(code points or words); a Fenwick tree over blocks of the text finds the block
that holds a unit, so that only this block is searched for it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import WHITE_SPACE, text_blocks

BLOCK = 4096
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CutIndex:
    """Units and code points in the blocks of one text, as Fenwick trees.

    `units` and `points` mark the bytes at which each unit or code point begins.
    """

    def __init__(self, units: np.ndarray, points: np.ndarray):
        self.units, self.points = units, points
        edges = np.arange(0, len(units), BLOCK)
        sums = np.zeros((2, len(edges) + 1), np.int64)
        for row, marks in zip(sums, (units, points), strict=True):
            np.cumsum(np.add.reduceat(marks, edges, dtype=np.int64), out=row[1:])
        at = np.arange(len(edges) + 1)
        self.unit_tree, self.point_tree = (sums - sums[:, at - (at & -at)]).tolist()
        self.total = int(sums[0, -1])

    def find(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before the unit of this number, counted from 0."""
        block, left, points = 0, unit, 0
        step = 1 << (len(self.unit_tree) - 1).bit_length()
        while step:
            after = block + step
            if after < len(self.unit_tree) and self.unit_tree[after] <= left:
                block = after
                left -= self.unit_tree[after]
                points += self.point_tree[after]
            step >>= 1
        low = block * BLOCK
        if low >= len(self.units):
            return len(self.units), points
        place = low + int(np.flatnonzero(self.units[low : low + BLOCK])[left])
        return place, points + int(np.count_nonzero(self.points[low:place]))


def unit_starts(data: np.ndarray, offsets: np.ndarray, points: np.ndarray, unit: str) -> np.ndarray:
    """Marks the first byte of every unit of a run of texts.

    A word has the white space after it; the first one also what stands before it.
    """
    if unit == "character":
        return points
    space = np.isin(data, np.frombuffer(WHITE_SPACE, np.uint8))
    starts = np.zeros(len(data), bool)
    starts[1:] = space[:-1] & ~space[1:]
    begins = offsets[:-1][np.diff(offsets) > 0]
    words = np.flatnonzero(~space)
    first = np.searchsorted(words, begins)
    starts[words[first[first < len(words)]]] = False  # of each text, or of a later one if it has none
    starts[begins] = True
    return starts


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four random numbers that depend on the seed and the document only."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Cut and reorder the text of every row of `docs` (doc_id, text).

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    (code points) and output. `unit` is "character" (a code point) or "word".
    Form psm puts the suffix before the middle, spm puts it first. A tenth of
    the texts, empty ones and those that contain a marker stay plain: unchanged
    and without lengths. A null text counts as empty. The cuts depend on seed
    and doc_id, so repeated rows have equal results; rows without doc_id share
    one draw.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unknown unit: {unit}")
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def cut(doc_id: int | None, text: bytes, index: CutIndex | None) -> tuple:
        one, two, plain, order = draws(seed, doc_id)
        n = index.total if index else 0
        if not n or plain % 100 >= 100 - PLAIN_PERCENT or before_prefix in text or before_suffix in text or before_middle in text:
            return n, "plain", None, None, text
        (low, prefix_chars), (high, chars) = map(index.find, sorted((one % (n + 1), two % (n + 1))))
        prefix, suffix = before_prefix + text[:low], before_suffix + text[high:]
        form, parts = ("spm", (suffix, prefix)) if order % 100 < SUFFIX_FIRST_PERCENT else ("psm", (prefix, suffix))
        return n, form, prefix_chars, chars - prefix_chars, b"".join((*parts, before_middle, text[low:high]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for row, data, offsets in text_blocks(batch.column("text")):
                whole, points = data.tobytes(), (data & 0xC0) != 0x80
                units = unit_starts(data, offsets, points, unit)
                own = ids.slice(row, len(offsets) - 1)
                rows = [
                    cut(i, whole[a:b], CutIndex(units[a:b], points[a:b]) if b > a else None)
                    for i, a, b in zip(own.to_pylist(), offsets.tolist(), offsets[1:].tolist(), strict=False)
                ]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([own, *columns[:-1], columns[-1].cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(apply, _SCHEMA)


def restored_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> F.Column:
    """The original text, from the two columns that `fill_in_middle` returns."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    join = lambda *order: F.concat(*(F.get(parts, i) for i in order))
    return F.when(F.col(form) == "psm", join(1, 3, 2)).when(F.col(form) == "spm", join(2, 3, 1)).otherwise(F.col(output))
