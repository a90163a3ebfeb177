"""Vehicle identity resolution across re-titled and re-keyed registrations.

Registry row ids (sid) and vehicle ids are the nodes of one graph; a row
holding both links them. Connected components group every vehicle id that
is linked, however indirectly, through shared row ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.plans.current import latest_by


def vehicle_id_order(c: F.Column) -> F.Column:
    """Sort key of a vehicle id: digit-only ids first, by numeric value (no
    width limit), then every other id by code point."""
    digits = c.rlike(r"^[0-9]+$")
    stripped = F.regexp_replace(c, r"^0+(?=.)", "")
    return F.when(
        digits, F.struct(F.lit(0).alias("kind"), F.length(stripped).alias("width"), stripped.alias("text"), c.alias("id"))
    ).otherwise(F.struct(F.lit(1).alias("kind"), F.lit(0).alias("width"), F.lit("").alias("text"), c.alias("id")))


def vehicle_identity_clusters(bound: DataFrame) -> DataFrame:
    """One row per vehicle id: the smallest vehicle id of its component and
    the numbers of vehicle ids and row ids in it."""
    links = bound.select("sid", "dol_vehicle_id")
    vehicles = links.where(F.col("dol_vehicle_id").isNotNull()).select("dol_vehicle_id").distinct()
    sids = links.where(F.col("sid").isNotNull()).select("sid").distinct()
    v_node = F.concat(F.lit("v:"), F.col("dol_vehicle_id"))
    s_node = F.concat(F.lit("s:"), F.col("sid"))
    # Row ids carry a label that sorts after every vehicle id, so a
    # component's label is always its smallest vehicle id.
    sid_label = F.struct(F.lit(2).alias("kind"), F.lit(0).alias("width"), F.lit("").alias("text"), F.lit(None).cast("string").alias("id"))
    nodes = vehicles.select(v_node.alias("node"), vehicle_id_order(F.col("dol_vehicle_id")).alias("label")).unionByName(
        sids.select(s_node.alias("node"), sid_label.alias("label"))
    )
    edges = (
        links.where(F.col("sid").isNotNull() & F.col("dol_vehicle_id").isNotNull())
        .select(s_node.alias("src"), v_node.alias("dst"))
        .distinct()
    )
    labels = connected_components(nodes, edges)
    tagged = labels.select(
        F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 3)").alias("id"), F.col("label.id").alias("cluster_id")
    ).where(F.col("cluster_id").isNotNull())
    sizes = tagged.groupBy("cluster_id").agg(
        F.count(F.when(F.col("kind") == "v", 1)).alias("vehicle_ids"),
        F.count(F.when(F.col("kind") == "s", 1)).alias("sids"),
    )
    return (
        tagged.where(F.col("kind") == "v")
        .join(sizes, "cluster_id")
        .select(F.col("id").alias("dol_vehicle_id"), "cluster_id", "vehicle_ids", "sids")
    )


MASTER_ATTRIBUTES = ["vin", "make", "model", "model_year", "electric_vehicle_type", "county", "city"]


def vehicle_master_records(bound: DataFrame, clean_timed: DataFrame) -> DataFrame:
    """One row per real vehicle: the attributes of its latest row, under
    whichever of its ids, the number of ids and the first and last export.

    ``bound`` links the ids. Rows are reduced to one per vehicle id before they
    meet their cluster.
    """
    order = ["exported_at", "export_id", "row_index"]
    named = clean_timed.where("dol_vehicle_id IS NOT NULL")
    latest = latest_by(named, "dol_vehicle_id", order, [*order, *MASTER_ATTRIBUTES])
    first = named.groupBy("dol_vehicle_id").agg(F.min("exported_at").alias("first_seen"))
    clusters = vehicle_identity_clusters(bound).select("dol_vehicle_id", "cluster_id")
    members = latest.join(first, "dol_vehicle_id").join(clusters, "dol_vehicle_id")
    chosen = F.max_by(F.struct("dol_vehicle_id", *MASTER_ATTRIBUTES), F.struct(*order)).alias("latest")
    found = members.groupBy("cluster_id").agg(
        chosen, F.count("*").alias("vehicle_ids"), F.min("first_seen").alias("first_seen"), F.max("exported_at").alias("last_seen")
    )
    return found.select("cluster_id", "latest.*", "vehicle_ids", "first_seen", "last_seen")
