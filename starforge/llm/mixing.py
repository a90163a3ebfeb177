"""Mixing of sources, languages and topics to target weights.

Iterative proportional fitting scales the token weight of every combination
until the totals by source, by language and by topic all meet their targets.
Documents are then sampled with the probability that their combination needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace

#: Shares are raised to this power and scaled to 1, which lifts small ones.
EVENNESS = 0.8
#: Share of all tokens to sample.
VOLUME = 0.7
TOLERANCE = 1e-6
SEED = 17
_RANGE = 1 << 40


def text_kind(text: str = "text") -> Column:
    """Coarse topic of a text where no better label exists: its kind of content."""
    size = F.length(text)
    share = lambda characters: (size - F.length(F.translate(text, characters, ""))) / size
    return (
        F.when(F.coalesce(size, F.lit(0)) == 0, "empty")
        .when(share("#*$%&|<>{}=;") > 0.02, "markup")
        .when(share("0123456789") > 0.05, "figures")
        .when(size < 500, "notes")
        .when(size < 5000, "articles")
        .otherwise("books")
    )


def target_shares(cells: DataFrame, column: str, weights: DataFrame | None, evenness: float) -> DataFrame:
    """(value, goal) for each value of a column; the goals add up to 1."""
    totals = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("weight"))
    if weights is None:
        totals = totals.withColumn("weight", F.pow("weight", F.lit(evenness)))
    else:
        given = weights.select(F.col("value").alias("given"), F.col("weight").cast("double").alias("wanted"))
        totals = totals.join(given, F.col("value").eqNullSafe(F.col("given")), "left").select("value", F.coalesce("wanted", F.lit(0.0)).alias("weight"))
    whole = totals.agg(F.sum("weight").alias("whole"))
    return totals.join(F.broadcast(whole)).select("value", (F.col("weight") / F.col("whole")).alias("goal"))


def rake(cells: DataFrame, columns: list[str], tolerance: float = TOLERANCE) -> DataFrame:
    """Fit `weight` so that its totals by each column meet goal_<column>.

    Stops when a round changes no weight by more than `tolerance`, or, where
    no weights can meet all goals at once, when the changes stop shrinking.
    """
    last = float("inf")
    while True:
        cells = cells.withColumn("before", F.col("weight"))
        for column in columns:
            total = F.sum("weight").over(Window.partitionBy(column))
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"goal_{column}") / total).otherwise(F.lit(0.0)))
        cells = cells.checkpoint()
        change = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        if change <= tolerance or change >= last:
            return cells.drop("before")
        last = change


def sampling_rates(
    cells: DataFrame, columns: list[str], targets: Mapping[str, DataFrame] | None = None, evenness: float = EVENNESS, volume: float = VOLUME
) -> DataFrame:
    """`cells` (the columns, tokens) with the probability that meets the targets.

    `targets` may name, for any of the columns, a DataFrame (value, weight);
    values that it leaves out get none. Other columns get their own shares,
    evened out. The expected sample holds the share `volume` of all tokens;
    cells that have too few for their weight are taken whole, and the others
    make up for them in proportion to their weights.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column in columns:
        goals = target_shares(cells, column, (targets or {}).get(column), evenness).withColumnRenamed("goal", f"goal_{column}")
        fitted = fitted.join(goals, F.col(column).eqNullSafe(F.col("value"))).drop("value")
    fitted = rake(fitted, columns).select(*columns, "tokens", "weight", (F.col("weight") / F.col("tokens")).alias("rate"))
    scarcer = Window.orderBy(F.desc("rate"), *columns).rowsBetween(Window.unboundedPreceding, -1)
    whole = fitted.agg(F.sum("tokens").alias("all_tokens"), F.sum("weight").alias("all_weight"))
    taken = lambda column: F.coalesce(F.sum(column).over(scarcer), F.lit(0))
    scales = fitted.where("rate > 0").join(F.broadcast(whole)).select("rate", ((F.col("all_tokens") * volume - taken("tokens")) / (F.col("all_weight") - taken("weight"))).alias("scale"))
    scale = scales.where("scale * rate <= 1").agg(F.max_by("scale", "rate").alias("scale"))
    probability = F.least(F.lit(1.0), F.col("rate") * F.coalesce(F.greatest("scale", F.lit(0.0)), F.lit(float("inf"))))
    return fitted.join(F.broadcast(scale)).select(*columns, "tokens", F.when(F.col("rate") > 0, probability).otherwise(F.lit(0.0)).alias("probability"))


def mix_documents(docs: DataFrame, labels: Mapping[str, Column], targets: Mapping[str, DataFrame] | None = None, evenness: float = EVENNESS, volume: float = VOLUME, seed: int = SEED) -> DataFrame:
    """Sampling decision for every row of `docs` (doc_id, text and more).

    `labels` gives the expression of each margin, such as source, language
    and topic. Returns the struct `document` with the row's own columns, the
    margins, n_tokens (a quarter of the UTF-8 bytes, 1 at least), probability
    and sampled. A null label is a value like any other; rows with equal
    doc_id and labels share a decision; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    size = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4), F.lit(1)).cast("long")
    margins = [column.alias(name) for name, column in labels.items()]
    cells = docs.select(*margins, size.alias("n_tokens")).groupBy(*labels).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    rates = sampling_rates(cells, list(labels), targets, evenness, volume).select(*(F.col(c).alias(f"cell_{c}") for c in labels), "probability")
    rates = space.store(rates, "rates")  # the planner now knows their size, and needn't shuffle documents where they are few
    rows = docs.select(F.struct(*docs.columns).alias("document"), *margins, size.alias("n_tokens"))
    same = F.lit(True)
    for name in labels:
        same = same & F.col(name).eqNullSafe(F.col(f"cell_{name}"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "document.doc_id"), F.lit(_RANGE)) / F.lit(float(_RANGE))
    return rows.join(rates, same).select("document", *labels, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))
