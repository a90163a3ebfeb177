"""Similarity join of names, to find misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_one(name: str) -> F.Column:
    """All texts that are left when one character of ``name`` is removed."""
    place = F.sequence(F.lit(1), F.char_length(name))
    cut = F.transform(place, lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.char_length(name))))
    return F.when(F.char_length(name) > 0, cut).otherwise(F.array().cast("array<string>"))


def close_names(names: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of distinct ``names(name)`` at most ``most`` edits apart: a, b
    (the smaller by code point first) and distance.

    Two names that many edits apart have a text in common that is left when at
    most that many characters are removed from each. Names meet on such texts,
    and only those that meet are compared.
    """
    left = names.select("name", F.col("name").alias("rest"))
    rests = left
    for _ in range(most):
        left = left.select("name", F.explode(without_one("rest")).alias("rest")).distinct()
        rests = rests.unionByName(left)
    met = rests.select(F.col("name").alias("a"), "rest").join(rests.select(F.col("name").alias("b"), "rest"), "rest").where("a < b")
    return met.select("a", "b").distinct().withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= most)
