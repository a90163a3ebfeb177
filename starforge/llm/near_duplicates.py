"""Near-duplicate documents by min-max hashing, confirmed on whole sets.

A document is its set of word shingles. Under each random permutation both the
smallest and the largest value are kept, which gives two signature entries for
one hash evaluation. Bands of six entries are the keys under which similar
documents meet; at a similarity of 0.8 all 40 bands fail with a probability of
5 in a million.

Equal sets are merged first. Sets that share a band key, directly or through
others, form a family, and every pair within a family is compared on its
complete shingles. Large families are split into blocks, and each task
compares two of them, so no task holds a whole family and none writes more
links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace
from starforge.llm.words import WHITE_SPACE, Words, byte_table, find_words, mix, spans, text_blocks
from starforge.operators.graph import component_roots

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
PERMUTATIONS, BAND_ENTRIES = 120, 6
BLOCK_ROWS, BLOCK_BYTES = 1000, 8 << 20
_WORDS = byte_table(WHITE_SPACE)
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_SET = ["set_a", "set_b", "n_shingles"]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    counts = np.diff(words.first)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(each)
    at = np.arange(each.sum()) + np.repeat(words.first[:-1] - (ends - each), each)
    hashes = spans(words.prefix_sums(), at, np.repeat(np.minimum(counts, size), each))
    return [np.unique(hashes[e - n : e]) for n, e in zip(each, ends, strict=True)]


def min_max_bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of sets that aren't empty, one row for each set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    entries = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for i, factor in enumerate(_FACTORS):
        permuted = values * factor
        entries[i] = np.minimum.reduceat(permuted, first)
        entries[PERMUTATIONS + i] = np.maximum.reduceat(permuted, first)
    bands = np.arange(2 * PERMUTATIONS // BAND_ENTRIES, dtype=np.uint64)[:, None] * np.ones(len(sets), np.uint64)
    for i in range(BAND_ENTRIES):
        bands = mix(bands * np.uint64(31) + mix(entries[i::BAND_ENTRIES]))
    return bands.T


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set fingerprint and band keys of every row of (doc_id, text)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands = [], [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(find_words(data, offsets, _WORDS), shingle_words)
                sizes += map(len, sets)
                prints += [(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets]
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys = [[]] * len(sets)
                if filled:
                    for i, row in zip(filled, min_max_bands([sets[i] for i in filled]).view(np.int64), strict=True):
                        keys[i] = row
                bands += keys
            pair = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(apply, _SKETCH)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    sides = [np.bincount(column[row < len(left)], minlength=len(values)), np.bincount(column[row >= len(left)], minlength=len(values))]
    shared = np.flatnonzero((sides[0] > 0) & (sides[1] > 0))  # others add nothing to any intersection
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(shared), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((len(left) + len(right), 2048), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part[: len(left)] @ part[len(left) :].T
    common = common.astype(np.int64)  # so that a hundred times it stays exact
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - common
    return 100 * common >= percent * union


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the rows and columns of a matrix as all its pairs do."""
    rows, links = similar.shape[0], []
    unseen_rows, unseen = np.ones(rows, bool), np.ones(similar.shape[1], bool)
    for root in range(rows):
        waiting = [root] if unseen_rows[root] else []
        unseen_rows[root] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(similar[row] & unseen):
                unseen[column] = False
                links.append((row, int(column)))
                for other in np.flatnonzero(similar[:, column] & unseen_rows):
                    unseen_rows[other] = False
                    links.append((int(other), int(column)))
                    waiting.append(int(other))
    return links


def _confirmed_links(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (src, dst) within families; members: set_id, text, family, block, blocks."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.select("*", other.alias("other")).select(
        "set_id", "text", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def sets_of(texts: pd.Series) -> list[np.ndarray]:
        blocks = text_blocks(pa.array(texts, pa.large_string()))
        return [s for _, data, offsets in blocks for s in shingle_sets(find_words(data, offsets, _WORDS), shingle_words)]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one, two = group[group.block == group.low], group[group.block == group.high]
        left = sets_of(one.text)
        right = left if group.low.iat[0] == group.high.iat[0] else sets_of(two.text)  # few long texts leave blocks empty
        links = spanning_links(similar_pairs(left, right, percent)) if left and right else []
        a, b = one.set_id.to_numpy(), two.set_id.to_numpy()
        return pd.DataFrame([(a[i], b[j]) for i, j in links if a[i] != b[j]], columns=["src", "dst"], dtype="int64")

    return placed.groupBy("family", "low", "high").applyInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of near-duplicates over all rows of `docs` (doc_id, text).

    Returns doc_id, n_shingles, component_id and kept for every row. Rows are
    linked if 100 * intersection >= percent * union of their shingle sets;
    component_id is the smallest doc_id that links reach, and `kept` marks the
    row that has it. Words stand between ASCII white space, A-Z in lower case;
    a text of fewer words than a shingle is one shingle. Texts without words
    are linked with nothing, nor are rows without doc_id: their component_id
    is their own doc_id. Repeated rows have equal results.
    """
    space = Workspace(docs.sparkSession)
    rows = space.store(sketch(docs, shingle_words), "sketches")
    usable = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = space.store(usable.groupBy(*_SET).agg(F.min("doc_id").alias("set_id"), F.any_value("bands").alias("bands")), "sets")

    keys = sets.select("set_id", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    roots = component_roots(keys.join(met, "key").select(F.col("set_id").alias("src"), F.col("hub").alias("dst")))
    families = roots.withColumnRenamed("node", "set_id").unionByName(roots.select(F.col("root").alias("set_id"), "root").distinct())

    texts = docs.select(F.col("doc_id").cast("long").alias("set_id"), "text")
    members = space.store(texts.where("text IS NOT NULL").join(families, "set_id"), "members")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "root").select("set_id", "text", F.col("root").alias("family"), "blocks", block.alias("block"))
    links = space.store(_confirmed_links(placed, shingle_words, percent), "links")

    found = component_roots(links).withColumnRenamed("node", "set_id")
    named = sets.select(*_SET, "set_id").join(found, "set_id", "left").select(*_SET, F.coalesce("root", "set_id").alias("component"))
    own = F.coalesce("component", "doc_id")
    return rows.select("doc_id", *_SET).join(named, _SET, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")
    )
