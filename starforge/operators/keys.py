"""Search for the column sets that identify a table's rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnSet = frozenset[int]


def smallest_covers(groups: Iterable[ColumnSet]) -> set[ColumnSet]:
    """Every smallest set that has a member in common with each group."""
    covers = {frozenset()}
    for group in groups:
        grown = {c for c in covers if c & group} | {c | {i} for c in covers if not c & group for i in group}
        covers = {c for c in grown if not any(other < c for other in grown)}
    return covers


def shared_columns(table: DataFrame, sets: list[ColumnSet]) -> list[ColumnSet]:
    """For each of these column sets that isn't a key, all columns in which
    some rows that repeat it are equal.

    Values are compared by fingerprints of 96 bits. Only the smallest repeated
    group of each set is looked at again, as it tends to share most columns.
    """
    parts = [(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in table.columns]
    values = [[part for i in sorted(s) for part in parts[i]] for s in sets]
    prints = F.array(*(F.struct(F.lit(n).alias("set"), F.xxhash64(*v).alias("a"), F.hash(*v).alias("b")) for n, v in enumerate(values)))
    counts = table.select(F.inline(prints)).groupBy("set", "a", "b").agg(F.count("*").alias("n"))
    repeated = counts.where("n > 1").groupBy("set").agg(F.min_by("a", "n")).collect()
    if not repeated:
        return []
    member = F.explode(F.array_compact(F.array(*(F.when(F.xxhash64(*values[n]) == a, F.lit(n)) for n, a in repeated)))).alias("set")
    rows = table.select(member, *(F.xxhash64(*part).alias(f"c{i}") for i, part in enumerate(parts)))
    equal: list[Column] = [F.min(f"c{i}") == F.max(f"c{i}") for i in range(len(parts))]
    return [sets[n] | {i for i, same in enumerate(flags) if same} for n, *flags in rows.groupBy("set").agg(*equal).collect()]


def minimal_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """Every smallest set of columns in which no two rows are equal.

    ``table`` has distinct rows; NULL equals NULL. Where two rows are equal in
    some columns, no part of those columns is a key, so every key needs one of
    the others. The smallest sets that meet all such needs are counted over the
    whole table. Each is a key or shows a new need, and the search ends when
    all are keys. So few of the possible sets are ever counted.
    """
    every = frozenset(range(len(table.columns)))
    needs, keys = {every}, set()
    candidates = {every - {i} for i in every} - {frozenset()}
    while candidates:
        shared = shared_columns(table, sorted(candidates, key=sorted))
        needs |= {every - columns for columns in shared}
        keys |= {c for c in candidates if all(c & need for need in needs)}
        candidates = smallest_covers(needs) - keys
    found = sorted(smallest_covers(needs), key=lambda key: (len(key), sorted(key)))
    return [tuple(table.columns[i] for i in sorted(key)) for key in found]
