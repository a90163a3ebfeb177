"""Benchmark passages inside training documents.

An item is cut into windows of consecutive words. A window can occur in a
document only where its rarest word does, so that word is its prefix token:
words are ranked by their count in all documents, documents are searched for
prefix tokens, and a match fixes where the window would begin. Windows that
would leave the document are dropped, the others are compared in full.

The benchmark is broadcast in blocks of a fixed number of words, so that it
may have any size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace
from starforge.llm.words import Words, byte_table, find_words, spans, text_blocks

WINDOW = 13
BLOCK_WORDS = 2_000_000
_WORD_BYTES = frozenset([*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
WORDS = byte_table(bytes(set(range(256)) - _WORD_BYTES))
_FILTER_BITS = np.uint64((1 << 22) - 1)
_STATE = "doc_id long, text string, n_words long, hits array<struct<start:int,length:int>>, items array<string>"


@dataclass
class Windows:
    """Distinct windows of a block of items; entries of one prefix token are adjacent."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray  # of the prefix token within the window
    tokens: np.ndarray  # sorted distinct prefix tokens
    first: np.ndarray  # windows of token i: first[i] to first[i + 1]
    item_first: np.ndarray  # items of window i: items[item_first[i]:item_first[i + 1]]
    items: np.ndarray
    names: list[str]


def item_blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[str], Words]]:
    """(item ids, words) of runs of items with about `limit` words; one run at least."""
    names, texts, size, sent = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 2 + 1
        if size >= limit:
            yield names, _words_of(texts)
            names, texts, size, sent = [], [], 0, True
    if names or not sent:
        yield names, _words_of(texts)


def _words_of(texts: list[str]) -> Words:
    data = [t.encode() for t in texts]
    return find_words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), WORDS)


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of these word hashes occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        total, maybe = np.zeros(len(words), np.int64), _filter(words)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                hashes = find_words(data, offsets, WORDS).hashes
                total += np.bincount(_positions(hashes, words, maybe)[1], minlength=len(words))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        out[sums["word"].to_numpy()] = sums["n"].to_numpy()
    return out


def _filter(words: np.ndarray) -> np.ndarray:
    maybe = np.zeros(int(_FILTER_BITS) + 1, bool)
    maybe[words & _FILTER_BITS] = True
    return maybe


def _positions(hashes: np.ndarray, words: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the known words stand in `hashes`, and which they are."""
    at = np.flatnonzero(maybe[hashes & _FILTER_BITS])
    which = np.searchsorted(words, hashes[at])
    same = words[np.minimum(which, len(words) - 1)] == hashes[at] if len(words) else np.zeros(0, bool)
    return at[same], which[same]


def build_windows(names: list[str], words: Words, window: int, vocabulary: np.ndarray, counts: np.ndarray) -> Windows:
    """Index the windows of a block of items by their rarest words."""
    sizes = np.diff(words.first)
    per_item = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
    item = np.repeat(np.arange(len(names)), per_item)
    step = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    at, length = words.first[:-1][item] + step, np.minimum(sizes, window)[item]
    hashes = spans(words.prefix_sums(), at, length)
    rarity = counts[np.searchsorted(vocabulary, words.hashes)]
    best, offset = np.full(len(at), np.iinfo(np.int64).max), np.zeros(len(at), np.int64)
    for j in range(window):
        inside = length > j
        now = np.where(inside, rarity[np.where(inside, at + j, 0)] if len(rarity) else 0, best)
        offset[now < best] = j
        best = np.minimum(best, now)
    order = np.lexsort([item, hashes])
    order = order[best[order] > 0]  # a window with a word that no document has can't occur
    item, at, length, hashes, offset = (x[order] for x in (item, at, length, hashes, offset))
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    ends = np.append(new[1:], len(hashes)) if len(new) else new
    token = words.hashes[at[new] + offset[new]]
    by_token = np.argsort(token, kind="stable")
    new, ends = new[by_token], ends[by_token]
    tokens, first = np.unique(token[by_token], return_index=True)
    counted = ends - new
    member = np.repeat(new - (np.cumsum(counted) - counted), counted) + np.arange(counted.sum())
    return Windows(
        hashes[new], length[new], offset[new], tokens, np.append(first, len(new)), np.append(0, np.cumsum(counted)), item[member], names
    )


def find_windows(words: Words, index: Windows, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence in a run of texts."""
    at, token = _positions(words.hashes, index.tokens, maybe)
    each = index.first[token + 1] - index.first[token]
    window = np.repeat(index.first[token] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    begin = np.repeat(at, each) - index.offsets[window]
    text = np.repeat(np.searchsorted(words.first, at, "right") - 1, each)
    inside = (begin >= words.first[text]) & (begin + index.lengths[window] <= words.first[text + 1])
    begin, window = begin[inside], window[inside]
    same = spans(words.prefix_sums(), begin, index.lengths[window]) == index.hashes[window]
    return begin[same], window[same]


def _search(frame: DataFrame, index: Windows, keep_texts: bool) -> DataFrame:
    """Add the occurrences of a block's windows; texts return only if another block needs them."""
    shared = frame.sparkSession.sparkContext.broadcast(index)
    hit = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        maybe = _filter(index.tokens)
        for batch in batches:
            counts, hits, items = [], batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for row, data, offsets in text_blocks(batch.column("text")):
                words = find_words(data, offsets, WORDS)
                counts.append(np.diff(words.first))
                begin, window = find_windows(words, index, maybe)
                text = np.searchsorted(words.first, begin, "right") - 1
                for i in np.unique(text):
                    own = text == i
                    found = np.unique(window[own])
                    hits[row + i] += [{"start": int(b - words.first[i]), "length": int(n)} for b, n in zip(begin[own], index.lengths[window[own]], strict=True)]
                    names = {index.names[k] for w in found for k in index.items[index.item_first[w] : index.item_first[w + 1]]}
                    items[row + i] = sorted(names.union(items[row + i]))
            texts = batch.column("text") if keep_texts else pa.nulls(len(batch), pa.string())
            total = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, total, pa.array(hits, hit), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"],
            )

    return frame.mapInArrow(search, _STATE)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in every row of `docs` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. An item of `benchmark` (item_id, text) with fewer words than the
    window is one window. Returns doc_id, n_words, n_hit (words inside any
    occurrence), hits (start and length of each) and items (sorted ids).
    Null or empty texts have no words; repeated rows each get their result;
    items without id or text are left out.
    """
    space = Workspace(docs.sparkSession)
    nothing = "CAST(doc_id AS LONG) doc_id", "text", "0L n_words", "CAST(ARRAY() AS ARRAY<STRUCT<start: INT, length: INT>>) hits", "CAST(ARRAY() AS ARRAY<STRING>) items"
    frame = docs.selectExpr(*nothing)
    blocks = item_blocks(benchmark, block_words)
    block, number = next(blocks), 0
    while block:
        (names, words), block = block, next(blocks, None)
        vocabulary = np.unique(words.hashes)
        index = build_windows(names, words, window, vocabulary, corpus_counts(docs, vocabulary))
        frame = _search(frame, index, keep_texts=block is not None)
        if block:
            number += 1
            frame = space.store(frame, f"block-{number}")
    inside = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    return frame.select("doc_id", "n_words", F.size(inside).cast("long").alias("n_hit"), "hits", "items")
