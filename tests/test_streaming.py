"""Streaming jobs restarted on their checkpoint end where the batch jobs end."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.plans.current import current_registrations, with_export_time
from starforge.plans.registrations import bound_rows, clean_registrations
from starforge.plans.sales import latest_restated_sales, read_sales_csv
from starforge.streaming import registrations as streams
from starforge.streaming import sales as sales_stream

import compare


def cells(sid, vid, county, updated, make="ACME"):
    base = [sid, "id", "0", "1600000000", None, updated, None, "{ }", "VIN123", county, "City", "QN", "00001",
            "2020", make, "Model", "Battery Electric (BEV)", "elig", "100", "0", "5", vid, "POINT (-122.5 47.5)",
            "U1||U2", "530", "3001", "2", "5"]
    return base


# The last export arrives 60 days late, and one update is dated 2100.
EXPORTS = [(10, dt.datetime(2024, 1, 1)), (11, dt.datetime(2024, 5, 1)), (12, dt.datetime(2024, 3, 1))]
ROWS = {
    10: [(0, cells("s1", "1", "Marlow", "1700000000")), (1, cells("s2", "2", "MARLOW ", "1700000100")),
         (2, cells("s2", "2", "Marlow", "1700000100")), (3, cells("s9", None, "Vale", "x"))],
    11: [(0, cells("s1", "1", "Vale", "1700086400")), (1, cells("s3", "3", None, "4102444800")),
         (1, cells("s3", "3", None, "1600000000")), (2, cells("s4", "4", "Vale", "1700000000")[:27])],
    12: [(0, cells("s2", "2", "Marlow", "1710000000", make="ZED")), (1, cells("s5", "5", "Vale", " 1700000000 "))],
}


def land(folder, export_ids, start):
    for i, e in enumerate(export_ids):
        table = pa.table({
            "export_id": pa.array([e] * len(ROWS[e]), pa.int64()),
            "exported_at": pa.array([dict(EXPORTS)[e]] * len(ROWS[e]), pa.timestamp("us")),
            "row_index": pa.array([r for r, _ in ROWS[e]], pa.int32()),
            "cells": pa.array([c for _, c in ROWS[e]], pa.list_(pa.string())),
        })
        path = os.path.join(folder, f"export-{start + i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + start + i, 1_600_000_000 + start + i))


def all_rows(spark):
    data = [(e, r, c) for e in ROWS for r, c in ROWS[e]]
    return spark.createDataFrame(data, "export_id bigint, row_index int, cells array<string>")


def exports_df(spark):
    return spark.createDataFrame(EXPORTS, "export_id bigint, exported_at timestamp_ntz")


def folders(scratch, name):
    root = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing


def run_twice(start_fn, landing):
    """Land two exports, run to the end of the input, land the third, restart."""
    land(landing, [10, 11], 0)
    for q in start_fn():
        q.awaitTermination()
    land(landing, [12], 2)
    for q in start_fn():
        q.awaitTermination()


def as_list(q):
    return q if isinstance(q, list) else [q]


def test_stream_ingest_restart_matches_batch(spark, scratch):
    root, landing = folders(scratch, "ingest")

    def start():
        rows = streams.read_registration_stream(spark, landing)
        return streams.start_registration_ingest(rows, f"{root}/silver", f"{root}/quarantine", f"{root}/ckpt")

    run_twice(start, landing)
    got = spark.read.parquet(f"{root}/silver")
    expected = clean_registrations(bound_rows(all_rows(spark)))
    assert compare.spark_rows(got.select(*expected.columns)) == compare.spark_rows(expected)
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_stream_current_matches_batch(spark, scratch):
    root, landing = folders(scratch, "current")

    def start():
        rows = streams.read_registration_stream(spark, landing)
        return as_list(streams.start_current_registrations(rows, f"{root}/log", f"{root}/ckpt"))

    run_twice(start, landing)
    got = streams.read_current(spark, f"{root}/log")
    timed = with_export_time(clean_registrations(bound_rows(all_rows(spark)), keep=["updated_at"]), exports_df(spark))
    expected = current_registrations(timed)
    assert compare.spark_rows(got.select(*expected.columns)) == compare.spark_rows(expected)
    assert got.where("dol_vehicle_id = '2'").first().make == "ZED"


def test_stream_county_days_keep_late_rows(spark, scratch):
    root, landing = folders(scratch, "county")

    def start():
        rows = streams.read_registration_stream(spark, landing)
        return as_list(streams.start_county_daily_updates(rows, f"{root}/log", f"{root}/ckpt"))

    run_twice(start, landing)
    got = {(r.county, r.window_start): r.updates for r in streams.county_daily_updates(spark, f"{root}/log").collect()}
    expected = {}
    for e in ROWS:
        for _, c in ROWS[e]:
            if len(c) != 28 or not c[5].strip().isdigit():
                continue
            day = dt.datetime.fromtimestamp(int(c[5]), dt.timezone.utc).replace(tzinfo=None)
            day = day.replace(hour=0, minute=0, second=0)
            county = None if c[9] is None else " ".join(c[9].split()).upper()
            expected[(county, day)] = expected.get((county, day), 0) + 1
    assert got == expected


def test_stream_dedup_keeps_one_row_per_sid(spark, scratch):
    root, landing = folders(scratch, "dedup")

    def start():
        rows = streams.read_registration_stream(spark, landing)
        return as_list(streams.start_dedup_row_ids(rows, f"{root}/log", f"{root}/ckpt"))

    run_twice(start, landing)
    got = streams.read_row_ids(spark, f"{root}/log")
    keys = [(r.export_id, r.sid) for r in got.collect()]
    assert sorted(keys) == sorted({(10, "s1"), (10, "s2"), (10, "s9"), (11, "s1"), (11, "s3"), (12, "s2"), (12, "s5")})


# Made-up delivery files for the test.
DELIVERIES = {
    "2018/ev_sales_20180101000000_0.csv": "make,model,logo,date,sales\nA,m,l,janv-18,5\nB,n,l,Jan 2018,1\n",
    "2018/ev_sales_20180201000000_0.csv": "\ufeffMAKE,model,logo,date,sales\r\nA,m,l,Jan 2018,7\r\nA,m,l,févr-18,n/a\r\n",
    "2018/ev_sales_20180301000000_0.csv": "make,model,logo,date,sales\nA ,m,l,Feb 2018,9\nTotal,,,Feb 2018,9\n",
}


def test_stream_sales_matches_batch(spark, scratch):
    root, landing = folders(scratch, "sales")
    names = sorted(DELIVERIES)

    def write(subset, start):
        for i, n in enumerate(subset):
            path = os.path.join(landing, n)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write(DELIVERIES[n])
            os.utime(path, (1_600_000_000 + start + i, 1_600_000_000 + start + i))

    def start():
        lines = sales_stream.read_delivery_stream(spark, landing)
        return sales_stream.start_sales_deliveries(lines, f"{root}/log", f"{root}/quarantine", f"{root}/ckpt")

    write(names[:2], 0)
    for q in start():
        q.awaitTermination()
    write(names[2:], 2)
    for q in start():
        q.awaitTermination()
    got = sales_stream.restated_sales(spark, f"{root}/log")
    lines = [(n, i + 1, line) for n in names for i, line in enumerate(DELIVERIES[n].split("\n"))]
    batch = latest_restated_sales(read_sales_csv(spark.createDataFrame(lines, "file_name string, line_no int, line string")))
    assert compare.spark_rows(got.select(*batch.columns)) == compare.spark_rows(batch)
    rows = {(r.make, r.month_date): r.sales for r in got.collect()}
    assert rows == {("A", dt.date(2018, 1, 1)): 7, ("B", dt.date(2018, 1, 1)): 1, ("A", dt.date(2018, 2, 1)): 9}
