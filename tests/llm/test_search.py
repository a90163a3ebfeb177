"""Ranked search against scores computed document by document."""

import collections
import math
import random
import re

import numpy as np
from pyarrow.parquet import ParquetFile
import pytest

from starforge.llm import search as S
from starforge.llm.storage import file_system

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    held = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    total, size = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * total // size
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts
            )
            if score and item is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def skewed_texts(seed, count, words=300):
    """Made-up texts in which few words are very frequent."""
    pick = random.Random(seed)
    names = [f"{'Wé'[i % 2]}{i}" for i in range(words)]
    weights = [1 / (i + 1) for i in range(words)]
    return [" ".join(pick.choices(names, weights, k=pick.randint(1, 60))) for _ in range(count)]


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_ranks_equal_plain_scores(spark, block_words):
    texts = skewed_texts(1, 600)
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += [(700, texts[5]), (701, texts[5]), docs[5], (702, None), (703, ""), (704, "?! -"), (None, texts[6]), (705, "w1 " * 40_000)]
    items = [(i, t) for i, t in enumerate(skewed_texts(2, 25))]
    items += [(50, texts[5]), (50, texts[5]), (50, "w3 w3 W3"), (51, ""), (52, None), (None, texts[1]), (53, "unknown")]
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    index = S.build_index(rows, text_bytes=4000)
    got = S.search(index, spark.createDataFrame(items, "item_id long, text string"), 10, block_words)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)


def test_pairs_tighten_the_bound():
    """Two terms that have their largest impacts on different documents."""
    joint = np.array([[20, 11], [11, 20]])
    args = [30, 20], [3, 2], [10, 10], [0, 1]
    assert S.remaining_bounds(*args, None) == [50, 20, 0]
    assert S.remaining_bounds(*args, joint) == [2 * 11 + 10, 20, 0]
    assert S.remaining_bounds(*args, np.zeros((2, 2), int)) == [30, 20, 0]


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in S.search(S.build_index(docs), items).collect()] == [("x", 1, 1)]
    assert S.search(S.build_index(docs.limit(0)), items).collect() == []
    assert S.search(S.build_index(docs), items.limit(0)).collect() == []


def test_tasks_hold_few_blocks_of_the_index_at_once(spark):
    words = " ".join(f"w{i}" for i in range(300_000))
    docs = spark.createDataFrame([(i, words) for i in range(4)], "doc_id long, text string").coalesce(1)
    files = S.build_index(docs, text_bytes=1 << 20).blocks.inputFiles()
    stored = [ParquetFile(file_system(path)[1]).metadata for path in files]
    groups = [stats.row_group(i) for stats in stored for i in range(stats.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 4 and max(group.num_rows for group in groups) <= 2
    assert not any(group.column(i).is_stats_set for group in groups for i in range(group.num_columns))
