"""Removal of lines that many sites share.

Navigation, licence and cookie lines recur across sites, a site's own lines
don't. HyperLogLog sketches estimate on how many distinct sites each line
stands; where an estimate is too close to the threshold to decide, the sites
are counted exactly. Long passages don't coincide by chance, so two sites are
enough to call one repeated; its first copy stays, as it may be content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace

MIN_SITES = 5
MIN_WORDS = 5
#: Most sites that lines of so many words need, longest first.
LONG_LINES = {50: 2, 20: 3}
_SKETCH_BITS = 12
#: Six standard errors of a sketch of that many bits.
_MARGIN = 6 * 1.04 / 2 ** (_SKETCH_BITS / 2)


def line_hash(line: str | F.Column) -> F.Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.regexp_replace(line, r"^\s++|(?<!\s)\s++$", ""))


def sites_needed(line: str, min_sites: int, min_words: int) -> F.Column:
    """Number of sites that make a line a shared one; null for lines without a word.

    Short lines coincide by chance: each word below `min_words` adds `min_sites`.
    Long ones don't, and need those of LONG_LINES at most.
    """
    words = lambda count: F.col(line).rlike(rf"^\s*+(?:\S++\s++){{{count - 1}}}\S")
    needed = F
    for count, sites in LONG_LINES.items():
        needed = needed.when(words(count), min(sites, min_sites))
    needed = needed.when(words(min_words), min_sites)
    for count in range(min_words - 1, 0, -1):
        needed = needed.when(words(count) & F.col(line).rlike(r"[\p{L}\p{N}]"), min_sites * (1 + min_words - count))
    return needed


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines (line, site, needed, place) that stand on `needed` sites or more.

    `first` is the smallest place of those on fewer than `min_sites`, else null.
    """
    # A line on n sites occurs n times at least, so rare lines need no sketch.
    frequent = lines.groupBy("line", "needed").agg(F.count("site").alias("n")).where("n >= needed").select("line")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites")
    first = F.min("place").alias("first")
    spread = lines.join(frequent, "line", "left_semi").groupBy("line", "needed").agg(sites, first)
    close = lambda limit: F.abs(F.col("sites") - limit) <= F.greatest(F.lit(1.0), _MARGIN * limit)
    near = close(F.col("needed")) | close(F.lit(min_sites))
    exact = lines.join(spread.where(near).select("line"), "line", "left_semi").groupBy("line", "needed").agg(F.count_distinct("site").alias("sites"), first)
    found = spread.where(~near).unionByName(exact).where("sites >= needed")
    return found.select("line", F.when(F.col("sites") < min_sites, F.col("first")).alias("first"))


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Drop the lines of `docs` (doc_id, text and the site column) that many sites share.

    Lines of fewer than `min_words` words need more sites than `min_sites`, as
    they coincide by chance; long ones need fewer. A line on fewer sites than
    `min_sites` stays in the document with the smallest doc_id. Returns doc_id, text (without those lines), n_lines and n_removed
    for every row. Rows without a site count for none but lose lines too; a
    null text stays null and has no lines; repeated rows have equal results.
    """
    space = Workspace(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.col(site).cast("string").alias("site"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), "site", F.explode(F.split("text", "\n")).alias("line"))
    lines = space.store(lines.withColumn("needed", sites_needed("line", min_sites, min_words)).where("needed IS NOT NULL").withColumn("line", line_hash("line")), "lines")
    lines = lines.withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version"))
    shared = space.store(shared_lines(lines, min_sites), "shared")
    removed = (
        lines.join(shared, "line")
        .where(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("id"), "version")
        .agg(F.collect_set("line").alias("removed"))
    )
    match = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version"))
    parts = F.split("text", "\n")
    kept = F.when(F.col("removed").isNull(), parts).otherwise(F.filter(parts, lambda line: ~F.array_contains("removed", line_hash(line))))
    found = docs.join(removed, match, "left").select("doc_id", "text", parts.alias("parts"), kept.alias("kept"))
    size = lambda column: F.coalesce(F.array_size(column), F.lit(0)).cast("long")
    return found.select(
        "doc_id", F.array_join("kept", "\n").alias("text"), size("parts").alias("n_lines"), (size("parts") - size("kept")).alias("n_removed")
    )
