"""Loads by export: equal to a full build, whole after a stop, right for late exports."""

import datetime as dt
import os
import uuid

import pytest

import compare
from starforge.jobs import common as C
from starforge.jobs import incremental as I
from starforge.plans import current, star
from starforge.sources.loads import LoadedTables


class Stop(Exception):
    """Stands for a job that is killed."""


def multiset(frame):
    return compare.spark_rows(frame)


@pytest.fixture(scope="module")
def source(spark, data_root):
    path = os.path.join(data_root, "odd")
    return C.clean(spark, path, keep=["updated_at"]), C.clean_timed(spark, path), C.registration_exports(spark, path)


def test_star_by_export_equals_full_build(spark, scratch, source):
    clean, _, exports = source
    stars = [I.load_star(clean, exports, f"{scratch}/star-{uuid.uuid4().hex}", n) for n in (100, 1)]
    listed = clean.join(exports, "export_id", "left_semi")
    logs = [multiset(tables.log().drop("load_id")) for tables in stars]
    assert logs[0] == logs[1] and len(logs[0]) == exports.count()
    for tables in stars:
        assert multiset(tables.read("fact_registration").drop("load_id")) == multiset(star.fact_registration(listed))
        assert multiset(tables.read("dim_location").drop("load_id", "export_id")) == multiset(star.dim_location(listed))
        assert multiset(tables.read("dim_make_model").drop("load_id", "export_id")) == multiset(star.dim_make_model(listed))
    assert multiset(I.load_star(clean, exports, stars[1].path).log()) == multiset(stars[1].log())


@pytest.mark.parametrize("table", ["dim_location", "log"])
def test_star_load_restarts_after_a_stop(spark, scratch, sf_small, monkeypatch, table):
    """The second export's load stops just after it wrote this table, or before it is recorded."""
    clean, exports, path = C.clean(spark, sf_small, keep=["updated_at"]), C.registration_exports(spark, sf_small), f"{scratch}/stop-{table}"
    write, record = LoadedTables.write, LoadedTables.record

    def stopping(self, name, frame, load_id, *more):
        written = write(self, name, frame, load_id, *more)
        if name == table and load_id.startswith("00000001"):
            raise Stop
        return written

    def unrecorded(self, entries, load_id):
        if table == "log" and load_id.startswith("00000001"):
            raise Stop
        record(self, entries, load_id)

    monkeypatch.setattr(LoadedTables, "write", stopping)
    monkeypatch.setattr(LoadedTables, "record", unrecorded)
    with pytest.raises(Stop):
        I.load_star(clean, exports, path, 1)
    monkeypatch.undo()
    assert I.star_tables(spark, path, clean).log().count() == 1
    tables = I.load_star(clean, exports, path, 1)
    whole = I.load_star(clean, exports, f"{path}-whole")
    for name in ("fact_registration", "dim_location", "dim_make_model"):
        assert multiset(tables.read(name).drop("load_id")) == multiset(whole.read(name).drop("load_id"))
    assert multiset(tables.log().drop("load_id")) == multiset(whole.log().drop("load_id"))


def test_history_by_export_equals_full_history(spark, scratch, source):
    _, timed, exports = source
    tables = I.load_history(timed, exports, f"{scratch}/history", 2)
    stored = multiset(I.stored_history(tables))
    assert stored == multiset(current.registration_history(timed))
    log = tables.log().collect()
    assert len(log) == exports.count() and sum(r.added_versions for r in log) == len(stored)


def test_loads_grow_with_what_is_stored(spark, scratch):
    """Each load reads the stored tables, so many exports must not need many loads."""
    entry = "export_id bigint, exported_at timestamp_ntz"
    exports = spark.range(40).selectExpr("id AS export_id", "timestamp_ntz'2024-01-01' AS exported_at")
    tables = LoadedTables(spark, f"{scratch}/growing", {}, spark.createDataFrame([], entry).schema)
    sizes = []
    for pending in I.pending_exports(tables, exports, ["export_id"], 5):
        sizes.append(len(pending))
        tables.record(spark.createDataFrame(pending, entry), tables.new_load())
    assert sizes == [5, 5, 10, 20]


def timed_states(spark, states):
    """Silver rows of made-up vehicles: (vehicle, export, day, make)."""
    attributes = {c: None for c in current.VEHICLE_ATTRIBUTES}
    ddl = ", ".join(f"`{c}` string" for c in attributes)
    rows = [(v, e, 0, dt.datetime(2024, 1, d), "1", *(attributes | {"make": make}).values()) for v, e, d, make in states]
    return spark.createDataFrame(rows, f"dol_vehicle_id string, export_id long, row_index int, exported_at timestamp_ntz, updated_at string, {ddl}")


def test_late_export_splits_and_dates_versions(spark, scratch):
    """Export 3 was cut between exports 1 and 2, export 5 before all others."""
    states = [("kept", 1, 1, "A"), ("kept", 2, 9, "A"), ("kept", 3, 5, "A"), ("split", 1, 1, "A"), ("split", 2, 9, "A"), ("split", 3, 5, "B")]
    states += [("moved", 1, 1, "A"), ("moved", 2, 9, "B"), ("moved", 3, 5, "B"), ("first", 4, 12, None), ("first", 5, 1, None), ("first", 5, 1, None)]
    timed = timed_states(spark, states)
    days = {1: 2, 2: 9, 3: 5, 4: 12, 5: 1, 6: 13}
    exports = spark.createDataFrame([(e, dt.datetime(2024, 1, d)) for e, d in days.items()], "export_id long, exported_at timestamp_ntz")
    timed = timed.drop("exported_at").join(exports, "export_id")
    before, changed = [], {}
    for export_id in days:  # the plain way: build the whole history after each arrival
        rows = multiset(current.registration_history(timed.where(f"export_id <= {export_id}")))
        touched = {r[0] for r in [*rows, *before] if (r in rows) != (r in before)}
        changed[export_id] = (len(rows) - len(before), len(touched))
        before = rows
    tables = I.load_history(timed, exports, f"{scratch}/late", 2)
    log = tables.log().collect()
    assert {r.export_id: (r.added_versions, r.changed_vehicles) for r in log} == changed
    assert {r.export_id for r in log if r.late} == {3, 5}
    assert multiset(I.stored_history(tables)) == before
    assert changed[3] == (2, 2) and changed[5] == (0, 1)


def test_nothing_to_load(spark, scratch, sf_small):
    clean, timed, exports = C.clean(spark, sf_small, keep=["updated_at"]), C.clean_timed(spark, sf_small), C.registration_exports(spark, sf_small)
    assert I.load_star(clean, exports.limit(0), f"{scratch}/none").log().count() == 0
    assert I.load_star(clean.limit(0), exports, f"{scratch}/no-rows").log().where("fact_rows = 0 AND new_locations = 0").count() == exports.count()
    assert I.load_history(timed.limit(0), exports, f"{scratch}/no-history").log().where("added_versions = 0").count() == exports.count()
