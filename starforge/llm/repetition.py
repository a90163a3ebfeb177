"""Quality rules on repeated content within a text.

Word sequences of several lengths are compared by rolling hashes. The rules
measure which share of a text's characters lies inside sequences, and inside
lines, that repeat an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.words import WHITE_SPACE, byte_table, find_words, spans, text_blocks

#: Largest share of word characters inside repeated sequences, by words in a sequence.
REPEATED_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters inside lines equal to an earlier line.
REPEATED_LINES_SHARE = 0.20
SYMBOLS = b"#*$%&|<>"
_WORDS = byte_table(WHITE_SPACE, fold_case=False)
_LINES = byte_table(b"\n", fold_case=False)
_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a value that occurs more than once, and which an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    later = np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    either = later.copy()
    either[order[:-1][same]] = True
    return either, later


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of `count` words lie in a sequence of `length` that begins at `starts`."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_lines(hashes: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier one."""
    out = np.ones(len(hashes), bool)
    out[np.unique(hashes, return_index=True)[1]] = False
    return out


def measure(data: np.ndarray, offsets: np.ndarray, shares: dict[int, float]) -> Iterator[tuple]:
    """One row of figures for each text that `offsets` delimit in `data`."""
    words, lines = find_words(data, offsets, _WORDS), find_words(data, offsets, _LINES)
    sums = words.prefix_sums()
    points = np.zeros(len(data) + 1, np.int64)  # code points, without the later bytes of each
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.ends] - points[words.starts]
    symbols = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), out=symbols[1:])
    n_symbols = np.diff(symbols[offsets])
    line_word = np.searchsorted(words.starts, np.stack([lines.starts, lines.ends]))
    for i in range(len(offsets) - 1):
        a, b = words.first[i], words.first[i + 1]
        n, size = int(b - a), chars[a:b]
        total = int(size.sum())
        low, high = line_word[:, lines.first[i] : lines.first[i + 1]]
        filled = high > low
        low, high = low[filled], high[filled]
        again = repeated_lines(lines.hashes[lines.first[i] : lines.first[i + 1]][filled])
        line_chars = sum(int(chars[x:y].sum()) for x, y in zip(low[again], high[again], strict=True))
        n_repeat, worst, over = 0, 0.0, False
        at = np.arange(max(0, n - 2))
        at = at[repeated(spans(sums, a + at, 3))[0]]
        if len(at):
            n_repeat = int(covered(at, 3, n).sum())
        for length in sorted(shares):  # a longer sequence repeats only where a shorter one does
            at = at[at + length <= n]
            either, later = repeated(spans(sums, a + at, length))
            if not later.any():
                break
            share = float(size[covered(at[later], length, n)].sum()) / total
            at = at[either]
            worst, over = max(worst, share), over or share > shares[length]
        line_share = line_chars / total if total else 0.0
        failed = n < 50 or 100 * n_repeat > 50 * n
        kept = not failed and not over and line_share <= REPEATED_LINES_SHARE
        yield n, total, int(n_symbols[i]), int(again.sum()), n_repeat, worst, line_share, failed, kept


def repetition_rules(docs: DataFrame, shares: dict[int, float] | None = None) -> DataFrame:
    """Repetition figures and a verdict for every row of `docs` (doc_id, text).

    Words stand between ASCII white space. `n_dup_lines` counts lines with a
    word that equal an earlier line, `n_repeat_words` the words inside
    three-word sequences that occur twice or more. `base_failed` holds for
    texts of under 50 words, or with over half of their words in such
    sequences; `kept` also needs every share within its limit. A null or empty
    text has no words and fails. Each of several equal rows gets its own.
    """
    limits = dict(REPEATED_SHARE if shares is None else shares)
    names = [c.split()[0] for c in _SCHEMA.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            rows = [row for _, data, offsets in text_blocks(batch.column("text")) for row in measure(data, offsets, limits)]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows, strict=True))], names) if rows else pa.RecordBatch.from_pylist([], schema=_arrow_schema())

    return docs.select("doc_id", "text").mapInArrow(apply, _SCHEMA)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _SCHEMA.split(", "))])
