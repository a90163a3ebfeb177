"""Withdrawn drafts, the utility bridge and the shared make-and-model dimension."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare
from starforge.jobs import common as C
from starforge.jobs import registry as R
from starforge.jobs import registry_sql as RS
from starforge.plans import star


@pytest.fixture(scope="module", params=["middle", "latest", "all"])
def with_drafts(request, data_root, scratch):
    """The odd rows, with one export or all of them marked as drafts for the test."""
    source, folder = os.path.join(data_root, "odd"), os.path.join(scratch, f"drafts-{request.param}")
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{source}/registration_rows.parquet"), f"{folder}/registration_rows.parquet")
    exports = pq.read_table(f"{source}/registration_exports.parquet")
    newest = sorted(exports["exported_at"].to_pylist())
    chosen = {"middle": newest[-2:-1], "latest": newest[-1:], "all": newest}[request.param]
    views = [f"{v}-draft" if t in chosen else v for v, t in zip(exports["view_id"].to_pylist(), exports["exported_at"].to_pylist(), strict=True)]
    at = exports.schema.get_field_index("view_id")
    pq.write_table(exports.set_column(at, "view_id", pa.array(views)), f"{folder}/registration_exports.parquet")
    return folder


def test_withdrawal_equals_a_build_without_the_drafts(spark, with_drafts):
    report = R.run_withdraw_draft_exports(spark, with_drafts)
    assert compare.diff(report, compare.duck(with_drafts), RS.WITHDRAW_DRAFT_EXPORTS_SQL) is None
    assert report.count() > 0
    con = compare.duck(with_drafts)
    con.execute("CREATE VIEW registration_exports_kept AS SELECT * FROM registration_exports WHERE NOT suffix(view_id, '-draft')")
    rebuilt = RS.UPSERT_CURRENT_REGISTRATIONS_SQL.replace("registration_exports", "registration_exports_kept")
    assert compare.diff(spark.table("silver.current_registration"), con, rebuilt) is None


def test_bridge_ignores_order_spaces_and_separators(spark):
    lists = ["A||B|A", " B | A", "|a||", None, " || "]
    rows = [(str(i), 1, 0, "2024-01-01", text) for i, text in enumerate(lists)]
    timed = spark.createDataFrame(rows, "dol_vehicle_id string, export_id long, row_index int, exported_at string, electric_utility string")
    found = {(r.dol_vehicle_id, r.utility, r.weight) for r in star.utility_bridge(timed).collect()}
    assert found == {("0", "A", 0.5), ("0", "B", 0.5), ("1", "A", 0.5), ("1", "B", 0.5), ("2", "a", 1.0), ("3", None, 1.0), ("4", None, 1.0)}


def test_spellings_of_one_make_share_a_key(spark):
    """Case, padding and the form of accents don't matter; a missing model is a value."""
    schema = "make string, model string"
    registered = spark.createDataFrame([("Citro\u00ebn", "C 1"), ("Citro\u00ebn", "C 1"), ("Nord", None), (None, "X"), (" ", "X")], schema)
    sold = spark.createDataFrame([(" CITROE\u0308N", "c  1 "), ("Total", ""), ("nord", None), ("Solo", "1")], schema)
    spellings = star.with_shared(star.conformed_make_models({"registrations": registered, "sales": sold}), "registrations")
    rows = {(r.source, r.make): r for r in spellings.collect()}
    assert len(rows) == 5 and rows["registrations", "Citro\u00ebn"].rows == 2
    assert rows["registrations", "Citro\u00ebn"].make_model_key == rows["sales", " CITROE\u0308N"].make_model_key
    assert {key: r.shared for key, r in rows.items() if key[1] in ("nord", "Solo")} == {("sales", "nord"): True, ("sales", "Solo"): False}
