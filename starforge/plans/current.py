"""Current state and history of each vehicle across registry exports.

Exports are ordered by (exported_at, export_id). All "latest row wins"
logic is an aggregation with ``max_by`` over an ordering struct rather than
a window, so Spark aggregates partially on the map side: a vehicle (or any
other key) that is very frequent collapses to one row per task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import surrogate_key, whole_number
from starforge.plans.schema import CLEAN_COLUMNS, VEHICLE_ATTRIBUTES

EXPORT_ORDER = ["exported_at", "export_id"]


def with_export_time(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach each row's exported_at. Rows of exports that
    the list doesn't name are left out."""
    return clean.join(exports.select("export_id", "exported_at"), "export_id")


def latest_by(df: DataFrame, key: str | list[str], order: list[str], cols: list[str]) -> DataFrame:
    """For each key, the ``cols`` of the row with the greatest ``order``."""
    keys = [key] if isinstance(key, str) else key
    picked = F.max_by(
        F.struct(*[F.col(f"`{c}`") for c in cols]),
        F.struct(*[F.col(f"`{c}`") for c in order]),
    ).alias("latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("latest").getField(c).alias(c) for c in cols])


CURRENT_COLUMNS = ["dol_vehicle_id", "export_id", "exported_at", "updated_at"] + [
    c for c in CLEAN_COLUMNS if c != "dol_vehicle_id"
]


def current_registrations(clean_timed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per vehicle: its row in the latest export holding it (greatest
    (exported_at, export_id)), and within that export its greatest
    row_index. Rows without a vehicle id are ignored; vehicles missing from
    later exports stay. ``clean_timed`` is silver rows with exported_at and
    the raw ``updated_at`` text.

    ``columns`` limits the carried attributes: the winning row travels
    through the shuffle as one struct, which the optimizer cannot prune, so
    a report that needs two attributes should not ship twenty.
    """
    rows = clean_timed.where(F.col("dol_vehicle_id").isNotNull()).withColumn(
        "updated_at", whole_number("updated_at")
    )
    payload = [c for c in CURRENT_COLUMNS if c != "dol_vehicle_id" and (columns is None or c in columns)]
    return latest_by(rows, "dol_vehicle_id", ["exported_at", "export_id", "row_index"], payload)


def vehicle_states(clean_timed: DataFrame) -> DataFrame:
    """A vehicle's state in each export holding it: its row with the
    greatest row_index there."""
    rows = clean_timed.where(F.col("dol_vehicle_id").isNotNull())
    return latest_by(
        rows, ["dol_vehicle_id", "export_id", "exported_at"], ["row_index"], VEHICLE_ATTRIBUTES
    )


HISTORY_COLUMNS = [
    "dol_vehicle_id", "version_no", "valid_from", "valid_to", "is_current", "export_id",
] + VEHICLE_ATTRIBUTES


def registration_history(clean_timed: DataFrame) -> DataFrame:
    """Type-2 history of every vehicle over all exports."""
    return history_of_states(vehicle_states(clean_timed))


def history_of_states(states: DataFrame) -> DataFrame:
    """Type-2 history: a new version starts at a vehicle's first export and
    at every export where its attributes differ (NULL equal to NULL) from its
    previous state; exports lacking the vehicle change nothing.

    ``states`` holds one row per vehicle and export. The windows partition by
    vehicle, so a partition has at most one row per export the vehicle appears in.
    """
    states = states.withColumn(
        "attrs", F.struct(*[F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES])
    )
    by_vehicle = Window.partitionBy("dol_vehicle_id").orderBy(*EXPORT_ORDER)
    states = states.withColumn("previous", F.lag("attrs").over(by_vehicle))
    starts = states.where(F.col("previous").isNull() | ~F.col("attrs").eqNullSafe(F.col("previous")))
    versions = starts.select(
        "dol_vehicle_id",
        F.row_number().over(by_vehicle).cast("int").alias("version_no"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_vehicle).alias("valid_to"),
        "export_id",
        *[F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES],
    )
    return versions.select(
        "dol_vehicle_id", "version_no", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "export_id",
        *[F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES],
    )


def version_changes(states: DataFrame) -> DataFrame:
    """What each arriving export changed in the history, per export_id.

    Exports arrive in order of export_id and may belong between earlier ones.
    ``states`` holds all states of the vehicles in the arriving exports, and
    ``arriving`` tells which are of these exports. A state changes the history if it differs from the vehicle's previous one;
    the next one may start or stop being a version's first. added_versions is
    the growth of the history, changed_vehicles the number of vehicles touched.
    """
    place = F.struct("exported_at", "export_id", surrogate_key(*(F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES)).alias("state"), "arriving")
    seen = states.groupBy("dol_vehicle_id").agg(F.collect_list(place).alias("seen"))
    own = seen.select("seen", F.explode(F.filter("seen", lambda x: x["arriving"])).alias("own"))
    known = F.filter("seen", lambda x: x["export_id"] < F.col("own.export_id"))
    around = own.select(
        "own",
        F.array_max(F.filter(known, lambda x: x < F.col("own"))).alias("previous"),
        F.array_min(F.filter(known, lambda x: x > F.col("own"))).alias("next"),
    )
    differs = lambda a, b: (F.col(b).isNotNull() & ~F.col(f"{a}.state").eqNullSafe(F.col(f"{b}.state"))).cast("long")
    starts = differs("previous", "own")
    return around.groupBy("own.export_id").agg(
        F.sum(starts + differs("own", "next") - differs("previous", "next")).alias("added_versions"), F.sum(starts).alias("changed_vehicles")
    )


def state_as_of(clean_timed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each vehicle's version valid at ``as_of``, computed over the exports
    cut at or before that instant only."""
    # A wall-clock literal, independent of the session and machine time zones.
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    known = clean_timed.where(F.col("exported_at") <= stamp)
    history = registration_history(known)
    return history.where(
        (F.col("valid_from") <= stamp) & (F.col("valid_to").isNull() | (F.col("valid_to") > stamp))
    )


def latest_exports(exports: DataFrame, n: int) -> DataFrame:
    """The ``n`` most recent exports by (exported_at, export_id), most recent first."""
    return exports.orderBy(F.desc("exported_at"), F.desc("export_id")).limit(n)


def snapshot_diff(clean_timed: DataFrame, exports: DataFrame) -> DataFrame:
    """Vehicles added, removed and changed between the two most recent
    exports. One aggregation per vehicle picks its state (greatest row_index)
    in each of the two exports, so the rows are scanned and shuffled once."""
    last_two = latest_exports(exports, 2).select(
        "export_id", F.row_number().over(Window.orderBy(F.desc("exported_at"), F.desc("export_id"))).alias("rank")
    )
    # At most two rows, so broadcasting it is always safe.
    rows = clean_timed.where(F.col("dol_vehicle_id").isNotNull()).join(F.broadcast(last_two), "export_id")
    attrs = F.struct(*[F.col(f"`{c}`") for c in VEHICLE_ATTRIBUTES])

    def state_in(rank: int) -> F.Column:
        here = F.col("rank") == rank
        return F.max_by(F.when(here, attrs), F.when(here, F.col("row_index")))

    per_vehicle = rows.groupBy("dol_vehicle_id").agg(
        state_in(2).alias("a"), state_in(1).alias("b"),
        F.max((F.col("rank") == 2).cast("int")).alias("in_a"),
        F.max((F.col("rank") == 1).cast("int")).alias("in_b"),
    )
    change = (
        F.when(F.col("in_a") == 0, F.lit("added"))
        .when(F.col("in_b") == 0, F.lit("removed"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed"))
    )
    return per_vehicle.select("dol_vehicle_id", change.alias("change")).where(F.col("change").isNotNull())


def withdraw_exports(stored: DataFrame, clean_timed: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The current-state table ``stored`` as if the ``withdrawn`` exports
    (export_id) had never arrived.

    Only vehicles whose row came from one of them are looked up again in the
    other exports; all other rows are taken over as they are.
    """
    affected = stored.join(withdrawn, "export_id", "left_semi").select("dol_vehicle_id")
    others = clean_timed.join(withdrawn, "export_id", "left_anti").join(affected, "dol_vehicle_id", "left_semi")
    return stored.join(withdrawn, "export_id", "left_anti").select(*stored.columns).unionByName(current_registrations(others))


WITHDRAWAL_COLUMNS = ["export_id", "county", "city", "make", "model", "electric_range", "electric_utility_0"]


def withdrawal_report(before: DataFrame, after: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Each vehicle whose row came from a withdrawn export, with its row in the
    table after the withdrawal, or NULLs where no other export has it."""
    affected = before.join(withdrawn, "export_id", "left_semi").select("dol_vehicle_id", F.col("export_id").alias("withdrawn_export_id"))
    action = F.when(F.col("export_id").isNull(), "removed").otherwise("restored").alias("action")
    return affected.join(after.select("dol_vehicle_id", *WITHDRAWAL_COLUMNS), "dol_vehicle_id", "left").select(
        "dol_vehicle_id", "withdrawn_export_id", action, *WITHDRAWAL_COLUMNS
    )
