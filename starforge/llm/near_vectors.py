"""Near-duplicate vectors of any number, found through cover trees.

Equal vectors are merged. The others are dealt to the nearest of a few centres,
which form the top of a cover tree, and each centre's vectors are split into
blocks of bounded size with a tree of their own. Blocks are compared by dual
traversal, but only where the radii of their centres let a close pair exist.
A comparison returns one row for each linked vector, however many links it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.cover_tree import SLACK, CoverTree, build_tree, cover, distance, link_points, unit_vectors
from starforge.llm.storage import Workspace
from starforge.operators.graph import component_roots

COSINE = 0.95
BLOCK_BYTES = 8 << 20
#: Most centres at the top, and vectors sampled to choose them.
CENTRES, SAMPLE = 1024, 4096
_PRINT = ["print_a", "print_b"]
_TREE = {"points": np.float64, "low": np.int64, "high": np.int64, "radius": np.float64, "child": np.int64, "children": np.int64, "keys": np.int64, "copies": np.int64}
_BLOCK = "cell int, length int, radius_of_cell double, block long, " + ", ".join(f"{name} binary" for name in _TREE)


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: all components are finite, one isn't 0."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Centres of the finest level, by halving radii, that has at most `most`."""
    centres, reach = sample[:1], 1.0
    while reach > SLACK:
        found = cover(sample, reach)[0]
        if len(found) > most:
            break
        centres, reach = sample[found], reach / 2
    return centres


def near_cells(cells: list[tuple[int, int, float]], centres: dict[int, np.ndarray], cosine: float) -> list[tuple[int, int, int]]:
    """Pairs of cells (length, cell, radius) that may hold a close pair, each once."""
    found, reach = [], float(distance(cosine))
    for length in {c[0] for c in cells}:
        cell, radius = (np.array(x) for x in zip(*(c[1:] for c in cells if c[0] == length), strict=True))
        if length in centres:
            points = centres[length][cell]
            i, j = np.nonzero(distance(points @ points.T) <= radius[:, None] + radius + reach + SLACK)
        else:
            i = j = np.arange(len(cell))
        found += [(length, int(cell[a]), int(cell[b])) for a, b in zip(i, j, strict=True) if cell[a] <= cell[b]]
    return found


def _compared(blocks: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """Linked vectors of each pair of blocks: key, n and the key of one that links reach."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = [{name: np.frombuffer(row[name], kind) for name, kind in _TREE.items()} for _, row in group.sort_values("block").iterrows()]
        trees = [CoverTree(**{k: v for k, v in r.items() if k not in ("keys", "copies")} | {"points": r["points"].reshape(len(r["keys"]), -1)}) for r in rows]
        keys, copies = (np.concatenate([r[name] for r in rows]) for name in ("keys", "copies"))
        links = link_points(trees[0], trees[-1], copies, cosine)
        linked = np.flatnonzero(links.counts)
        return pd.DataFrame({"key": keys[linked], "n": links.counts[linked], "peer": keys[links.roots()[linked]]})

    sides = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    return sides.join(blocks.select("block", *_TREE), "block").groupBy("one", "two").applyInPandas(compare, "key long, n long, peer long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of near-duplicates over all rows of `vectors` (vec_id, embedding).

    Returns vec_id, n_links (other rows within the cosine), component_id (the
    smallest vec_id that links reach) and kept (whether the row has that id).
    Every pair counts, without exception. Vectors that are null, zero or hold
    null or non-finite components link with nothing, nor do vectors of
    different lengths. Repeated rows link with each other; rows without vec_id
    link as others do, but name no component.
    """
    space = Workspace(vectors.sparkSession)
    prints = F.xxhash64("embedding").alias("print_a"), F.hash("embedding").alias("print_b")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable("embedding")).select("vec_id", "embedding", *prints)
    points = rows.groupBy(*_PRINT).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").cast("array<double>").alias("vector"))
    points = space.store(points.select("*", F.size("vector").alias("length"), F.monotonically_increasing_id().alias("key")), "points")

    total, longest = points.agg(F.count("*"), F.max("length")).first()
    most = min(CENTRES, total * (longest or 0) * 8 // block_bytes + 1)
    sampled = pd.DataFrame(points.orderBy(F.xxhash64("print_a")).select("length", "vector").limit(SAMPLE).collect(), columns=["length", "vector"])
    centres = {int(n): choose_centres(unit_vectors(np.array(part.vector.tolist())), most) for n, part in sampled.groupby("length")}
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("int")
    def nearest(vector: pd.Series) -> pd.Series:
        cell = np.zeros(len(vector), np.int32)
        lengths = vector.map(len).to_numpy()
        for length in np.unique(lengths):
            if length in shared.value:
                own = np.flatnonzero(lengths == length)
                cell[own] = (unit_vectors(np.stack(vector.iloc[own].to_list())) @ shared.value[length].T).argmax(axis=1)
        return pd.Series(cell)

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        units = unit_vectors(np.stack(group.vector.to_list()))
        tree, order = build_tree(units)
        length, cell = int(group.length.iat[0]), int(group.cell.iat[0])
        radius = float(distance((units @ shared.value[length][cell]).min())) if length in shared.value else 2.0
        arrays = vars(tree) | {"keys": group.key.to_numpy()[order], "copies": group.copies.to_numpy()[order]}
        packed = {name: [arrays[name].astype(kind).tobytes()] for name, kind in _TREE.items()}
        return pd.DataFrame({"cell": [cell], "length": [length], "radius_of_cell": [radius], "block": [int(group.key.min())], **packed})

    placed = space.store(points.select("key", "copies", "length", "vector", nearest("vector").alias("cell")), "placed")
    sizes = placed.groupBy("length", "cell").agg(F.ceil(F.count("*") * F.col("length") * 8 / block_bytes).alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).alias("part")
    split = placed.join(sizes, ["length", "cell"]).select("key", "copies", "length", "vector", "cell", part)
    blocks = space.store(split.groupBy("length", "cell", "part").applyInPandas(grow, _BLOCK), "blocks")

    cells = blocks.groupBy("length", "cell").agg(F.max("radius_of_cell")).collect()
    near = vectors.sparkSession.createDataFrame(near_cells([tuple(c) for c in cells], centres, cosine), "length int, a int, b int")
    side = lambda cell, name: blocks.select("length", F.col("cell").alias(cell), F.col("block").alias(name))
    pairs = near.join(side("a", "one"), ["length", "a"]).join(side("b", "two"), ["length", "b"]).where("a < b OR one <= two")
    links = space.store(_compared(blocks, pairs, cosine), "links")

    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    roots = component_roots(links.select(F.col("key").alias("src"), F.col("peer").alias("dst"))).withColumnRenamed("node", "key")
    named = points.select(*_PRINT, "vec_id", "copies", "key").join(counts, "key", "left").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = named.groupBy("root").agg(F.min("vec_id").alias("component"))
    found = named.join(smallest, "root").select(*_PRINT, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    ids = vectors.select(F.col("vec_id").cast("long"), *(F.when(usable("embedding"), p).alias(name) for p, name in zip(prints, _PRINT, strict=True)))
    own = F.coalesce("component", "vec_id")
    return ids.join(found, _PRINT, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept")
    )
