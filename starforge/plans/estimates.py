"""Approximate and sampled views of the registrations.

Distinct counts use mergeable HyperLogLog sketches: one sketch per raw
county name, merged after the names are standardised, so the Python
standardisation step sees one row per raw name and no vehicle id list is
ever gathered. Quantiles use Spark's streaming percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import standard_name, trimmed_upper

# log2 of the HyperLogLog bucket count: 2^14 buckets, about 0.8 % relative error.
HLL_LG_K = 14


def approx_distinct_vehicles_by_county(bound: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct vehicle ids per standard county."""
    per_raw = bound.groupBy("county").agg(F.hll_sketch_agg("dol_vehicle_id", lg_k).alias("sketch"))
    std = per_raw.select(standard_name("county").alias("county"), "sketch")
    merged = std.groupBy("county").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("county", F.hll_sketch_estimate("sketch").cast("bigint").alias("vehicles_estimate"))


def approx_range_quantiles_by_make(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of known ranges per make; rank error at
    most 1/accuracy of the make's vehicles."""
    rows = current.where(F.col("electric_range") > 0).select(trimmed_upper("make").alias("make"), "electric_range")
    q = F.percentile_approx("electric_range", [0.5, 0.9], accuracy)
    return rows.groupBy("make").agg(F.count("*").alias("vehicles"), q.alias("q")).select(
        "make", "vehicles",
        F.col("q")[0].cast("int").alias("median_range"),
        F.col("q")[1].cast("int").alias("p90_range"),
    )


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their counts.

    Counting is a partial + final aggregation (map-side combine), so a value
    held by a large share of the rows costs one row per task in the shuffle;
    the total row count is a scalar subquery over the same scan.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(min_share) * total)


def frequent_vin_prefixes(bound: DataFrame, min_share: float = 0.01) -> DataFrame:
    """VINs holding at least ``min_share`` of the bound rows."""
    return frequent_values(bound.select("vin"), "vin", min_share)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash
    of ``key_cols``: the same seed gives the same sample however the data is
    partitioned or re-run (an executor retry draws the same rows)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.where(u < fraction)


def sample_registrations_by_county(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample: every county (standardised, NULL a stratum) is
    sampled at the same rate. Stored copies of a row are drawn one by one."""
    columns = ["export_id", "row_index", "county", "dol_vehicle_id"]
    copies = clean.groupBy(*columns).agg(F.count("*").cast("int").alias("copies"))
    rows = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    sampled = bernoulli_sample(rows, fraction, seed, ["export_id", "row_index", "copy"])
    return sampled.select("export_id", "row_index", standard_name("county").alias("county_std"), "dol_vehicle_id")
