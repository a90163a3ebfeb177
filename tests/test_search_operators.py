"""Key search and name join against trying every set and every pair."""

import random
from itertools import combinations

from starforge.operators.keys import minimal_keys
from starforge.operators.spelling import close_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_keys_equal_a_search_of_all_sets(spark):
    pick = random.Random(1)
    rows = {(pick.choice([None, "", "a", "b"]), pick.randrange(5), pick.choice("xyz"), i // 2, i % 40) for i in range(60)}
    names = ["text", "number", "odd name", "half", "rest"]
    table = spark.createDataFrame(list(rows), "text string, number int, `odd name` string, half int, rest int")
    keys = []
    for size in range(1, 6):
        for s in combinations(range(5), size):
            if len({tuple(r[i] for i in s) for r in rows}) == len(rows) and not any(set(k) <= set(s) for k in keys):
                keys.append(s)
    assert sorted(minimal_keys(table)) == sorted(tuple(names[i] for i in k) for k in keys)
    assert len(keys) > 1
    assert minimal_keys(table.limit(0)) == [(n,) for n in names]


def test_a_wide_key_is_found_without_trying_its_parts(spark):
    names = [f"c{i}" for i in range(20)]
    rows = [tuple(int(i == j) for i in range(20)) for j in range(21)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    assert minimal_keys(table) == [tuple(names)]


def test_close_names_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    names = {"", "A", "É", "AB", "BA", "X", "LONG NAME", "LONG MANE", "LONGNAME", "\U0001f600B"}
    names |= {"".join(pick.choices("ABÉ ", k=pick.randint(1, 7))) for _ in range(120)}
    expected = sorted((a, b, edits(a, b)) for a in names for b in names if a < b and edits(a, b) <= 2)
    got = close_names(spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, got.collect())) == expected
