"""Token counts of texts without shuffling or encoding every word anew.

A text is looked up piece by piece, where a piece is what stands between
single spaces. The lengths of the pieces that are tokens of the vocabulary,
the frequent words of any text, are broadcast; all others are encoded once by
the tokenizer and kept in a cache of the worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CACHE_PIECES = 1_000_000
_IRREGULAR = -(1 << 50)
_BREAK = re.compile(r"(?<=\S)(?= \S)")
_WORKER: dict[str, PieceLengths] = {}


class PieceLengths(dict):
    """Token count of ' ' + piece for each piece met so far.

    Splitting at a space is safe only between two characters that aren't
    white space. Other pieces get a large negative length, which shows in the
    sum of a text.
    """

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int = CACHE_PIECES):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = tokenizer, frequent, limit

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, piece: str) -> int:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return _IRREGULAR
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        self[piece] = length = self.encoded(" " + piece)
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        first, *rest = text.split(" ")
        total = sum(map(self.__getitem__, rest))
        if total >= 0 and first and not first[-1].isspace():
            return total + self.encoded(first)
        first, *rest = _BREAK.split(text)
        total = self.encoded(first)
        for piece in rest:
            length = self[piece[1:]]
            total += length if length >= 0 else self.encoded(piece)
        return total


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Lengths of the vocabulary's own words, at most one entry for each token."""
    words = {tokenizer.decode([i]) for i in tokenizer.get_vocab().values()}
    words = sorted(w[1:] for w in words if w[:1] == " " and len(w) > 1 and not any(c.isspace() for c in w[1:]))
    found = tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)
    return {w: len(e) for w, e in zip(words, found, strict=True)}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of `docs` (doc_id, text).

    The tokenizer must be a byte-level BPE of the tokenizers library that
    keeps white space, with its usual split pattern. Counts equal those of
    the library without added special tokens; special strings inside a text
    are single tokens. A null text counts as empty; repeated rows are counted
    each.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    tier = context.broadcast((model, frequent_lengths(Tokenizer.from_str(model))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _WORKER:
            text, frequent = tier.value
            _WORKER[tokenizer_path] = PieceLengths(Tokenizer.from_str(text), frequent)
        lengths = _WORKER[tokenizer_path]
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([lengths.count(t) for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
