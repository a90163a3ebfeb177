"""Ranked search for the documents that share the most telling words with an item.

`build_index` turns runs of documents into blocks of postings: for each term,
the documents that hold it and its impact on their scores. Every block also
has the largest impact of each term and, for its most frequent terms, the
largest joint impact of each pair on a document that holds both.

`search` adds up impacts term by term, the weightiest first. The largest
impacts bound what the remaining terms can still add. Pairs tighten that
bound, as two terms rarely have their largest impacts on one document. Once
no new document can reach an item's best ones, only those found are completed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.decontamination import BLOCK_WORDS, WORDS, item_blocks
from starforge.llm.storage import Workspace
from starforge.llm.words import Words, find_words, text_blocks

TOP = 20
TEXT_BYTES = 4 << 20
FREQUENT_TERMS = 64
_POSTINGS = {"doc_ids": "<i8", "sizes": "<i8", "terms": "<u8", "first": "<i8", "docs": "<i4", "counts": "<i4"}
_BLOCK = {"doc_ids": "<i8", "terms": "<u8", "first": "<i8", "docs": "<i4", "impacts": "<i4", "peaks": "<i8", "frequent": "<i8", "joint": "<i8"}


@dataclass
class Index:
    """Stored blocks of postings, and the number of documents with a term."""

    blocks: DataFrame
    documents: int


@dataclass
class Block:
    """Postings of term i: docs[first[i]:first[i + 1]], with their impacts.

    `frequent` lists the terms whose joint impacts stand in the square `joint`.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    peaks: np.ndarray
    frequent: np.ndarray
    joint: np.ndarray


def _schema(columns: dict[str, str], more: str = "") -> str:
    return ", ".join(f"{name} binary" for name in columns) + more


def _rows(batch: pa.RecordBatch, kinds: dict[str, str]) -> Iterator[dict[str, np.ndarray]]:
    for row in range(batch.num_rows):
        yield {name: np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in kinds.items() if name in batch.schema.names}


def _packed(arrays: dict[str, np.ndarray], kinds: dict[str, str], **numbers: int) -> pa.RecordBatch:
    columns = [pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([n], pa.int64()) for n in numbers.values())], [*kinds, *numbers])


def invert(words: Words) -> dict[str, np.ndarray]:
    """Terms of a run of texts, each with its documents and its count in them."""
    sizes = np.diff(words.first)
    count = len(sizes)
    terms, code = np.unique(words.hashes, return_inverse=True)
    pairs, counts = np.unique(code * count + np.repeat(np.arange(count), sizes), return_counts=True)
    first = np.searchsorted(pairs, np.arange(len(terms) + 1) * count)
    return {"sizes": sizes, "terms": terms, "first": first, "docs": pairs % max(count, 1), "counts": counts}


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What an occurrence count adds to a score, per unit of the term's weight.

    `sizes` are the lengths of the documents, `documents` and `terms` the totals
    of the corpus. All numbers are whole, so that scores are exact.
    """
    length = 75 + 25 * sizes.astype(np.int64) * documents // terms
    return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 12 * length)


def joint_impacts(first: np.ndarray, docs: np.ndarray, impact: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
    """Largest sum of impacts of each pair of terms on one document; 0 where none has both."""
    table = np.zeros((len(chosen), count), np.int64)
    for row, term in zip(table, chosen, strict=True):
        row[docs[first[term] : first[term + 1]]] = impact[first[term] : first[term + 1]]
    joint = np.zeros((len(chosen), len(chosen)), np.int64)
    for i, term in enumerate(chosen):
        shared = table[:, docs[first[term] : first[term + 1]]]
        joint[i] = np.where(shared > 0, shared + shared[i], 0).max(axis=1)
    return joint


def build_index(docs: DataFrame, text_bytes: int = TEXT_BYTES) -> Index:
    """Index every row of `docs` (doc_id, text) for `search`.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; a null text has none. Rows without doc_id are left out. Repeated rows
    are documents of their own.
    """
    space = Workspace(docs.sparkSession)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_blocks(batch.column("text"), text_bytes):
                found = invert(find_words(data, offsets, WORDS))
                sizes = found["sizes"]
                if len(found["terms"]):
                    yield _packed(found | {"doc_ids": ids[row : row + len(sizes)]}, _POSTINGS, documents=np.count_nonzero(sizes), words=sizes.sum())

    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    postings = space.store(named.mapInArrow(collect, _schema(_POSTINGS, ", documents long, words long")), "postings", large_rows=True)
    documents, words = postings.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.sum("words")).first()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch, _POSTINGS):
                first, held = row["first"], row["docs"]
                impact = impacts(row["counts"], row["sizes"][held], documents, words)
                chosen = np.sort(np.argsort(-np.diff(first), kind="stable")[:FREQUENT_TERMS])
                joint = joint_impacts(first, held, impact, chosen, len(row["sizes"]))
                yield _packed(row | {"impacts": impact, "peaks": np.maximum.reduceat(impact, first[:-1]), "frequent": chosen, "joint": joint}, _BLOCK)

    return Index(space.store(postings.select(*_POSTINGS).mapInArrow(weigh, _schema(_BLOCK)), "index", large_rows=True), documents)


def remaining_bounds(peaks: list[int], weights: list[int], heights: list[int], slots: list[int], joint: np.ndarray | None) -> list[int]:
    """Most that the terms from each one on can add to a single document.

    `peaks` are the products of `weights` and largest impacts `heights`. Two
    neighbours with a slot in `joint` add their joint impact at most, or the
    larger peak on documents that hold one of them.
    """
    rest = [0] * (len(peaks) + 2)
    for i in range(len(peaks) - 1, -1, -1):
        rest[i] = peaks[i] + rest[i + 1]
        if joint is not None and i + 1 < len(peaks) and slots[i] >= 0 and slots[i + 1] >= 0:
            heavy, light = (i, i + 1) if weights[i] > weights[i + 1] else (i + 1, i)
            both = int(joint[slots[i], slots[i + 1]])
            both = weights[light] * both + (weights[heavy] - weights[light]) * heights[heavy] if both else 0
            rest[i] = min(rest[i], max(peaks[i], peaks[i + 1], both) + rest[i + 2])
    return rest[:-1]


def best_documents(block: Block, places: np.ndarray, weights: np.ndarray, top: int, floor: int, pairs: bool = True) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents of a block that may be among the best `top` of an item.

    `places` are the item's terms in the block. Returns positions and exact
    scores, all of at least `floor` (1 or more), and the number of postings read.
    """
    peaks = weights * block.peaks[places]
    order = np.argsort(-peaks, kind="stable")
    places, weights = places[order], weights[order]
    slot = np.searchsorted(block.frequent, places)
    slot[block.frequent[np.minimum(slot, len(block.frequent) - 1)] != places] = -1
    rest = remaining_bounds(peaks[order].tolist(), weights.tolist(), block.peaks[places].tolist(), slot.tolist(), block.joint if pairs else None)
    scores, read, k = np.zeros(len(block.doc_ids), np.int64), 0, 0
    while k < len(places) and rest[k] >= floor:
        low, high = block.first[places[k]], block.first[places[k] + 1]
        scores[block.docs[low:high]] += weights[k] * block.impacts[low:high].astype(np.int64)
        read += high - low
        k += 1
        if len(scores) >= top:
            floor = max(floor, int(np.partition(scores, -top)[-top]))
    found = np.flatnonzero((scores > 0) & (scores + rest[k] >= floor))
    for k in range(k, len(places)):
        if not len(found):
            break
        low, high = block.first[places[k]], block.first[places[k] + 1]
        at = low + np.searchsorted(block.docs[low:high], found)
        holds = block.docs[np.minimum(at, high - 1)] == found
        scores[found[holds]] += weights[k] * block.impacts[at[holds]].astype(np.int64)
        read += len(found)
        found = found[scores[found] + rest[k + 1] >= floor]
    return found, scores[found], read


def _document_counts(index: Index, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each of these terms occurs."""
    known = index.blocks.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for row in _rows(batch, _BLOCK):
                place, held = _places(row["terms"], known.value)
                total[held] += np.diff(row["first"])[place[held]]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        sums = index.blocks.select("terms", "first").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted term stands in a block, and whether it does."""
    place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return place, terms[place] == wanted


def _search_block(index: Index, names: list[str], words: Words, top: int) -> DataFrame:
    vocabulary, code = np.unique(words.hashes, return_inverse=True)
    counts = _document_counts(index, vocabulary).tolist()
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in counts], np.int64)
    items = []
    for a, b in zip(words.first, words.first[1:], strict=False):
        terms, repeats = np.unique(code[a:b], return_counts=True)
        items.append((terms, repeats * weight[terms]))
    shared = index.blocks.sparkSession.sparkContext.broadcast((names, vocabulary, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vocabulary, items = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        for batch in batches:
            for row in _rows(batch, _BLOCK):
                block = Block(**row | {"joint": row["joint"].reshape(len(row["frequent"]), -1)})
                place, held = _places(block.terms, vocabulary)
                for i, (terms, weights) in enumerate(items):
                    inside = held[terms] & (weights > 0)
                    if not inside.any():
                        continue
                    scores, ids = best[i]
                    floor = int(scores[-1]) if len(scores) == top else 1
                    found, reached, _ = best_documents(block, place[terms[inside]], weights[inside], top, floor)
                    if len(found):
                        scores, ids = np.concatenate([scores, reached]), np.concatenate([ids, block.doc_ids[found]])
                        order = np.lexsort([ids, -scores])[:top]
                        best[i] = scores[order], ids[order]
        sizes = [len(scores) for scores, _ in best]
        number = np.repeat(np.arange(len(items)), sizes)
        columns = [pa.array(number), pa.array([names[i] for i in number], pa.string())]
        columns += [pa.array(np.concatenate([none, *(pair[j] for pair in best)])) for j in (1, 0)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "item_id", "doc_id", "score"])

    found = index.blocks.mapInArrow(search, "number long, item_id string, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", place.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def search(index: Index, items: DataFrame, top: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The `top` best documents for every distinct row of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, without documents that
    score 0; equal scores stand by ascending doc_id. A term weighs more the
    fewer documents hold it, and counts as often as the item repeats it. Items
    without id or term have no result. Items are broadcast in blocks of about
    `block_words` words, so there may be any number of them.
    """
    kind = items.schema["item_id"].dataType
    found = None
    for names, words in item_blocks(items.select("item_id", "text").distinct(), block_words):
        part = _search_block(index, names, words, top)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("item_id", F.col("item_id").cast(kind))
