import json
import os
import uuid

from starforge.jobs import sales as S
from starforge.jobs import warehouse as W
from starforge.plans import sales
from starforge.sources.files import read_csv
from starforge.sources.tables import read_table, write_table

CELLS = [f"v{i}" for i in range(28)]


def new_folder(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_envelope_ingest_binds_by_position_and_quarantines_widths(spark, scratch):
    folder = new_folder(scratch, "envelopes")
    os.makedirs(os.path.join(folder, "exports/2024"))
    doc_a = {
        "meta": {"view": {"columns": [
            {"id": -1, "name": "sid", "fieldName": ":sid", "position": 0, "flags": ["hidden"], "extra": 1},
            {"id": 7, "name": "Make", "fieldName": "make", "position": 1, "format": {"align": "left"},
             "computationStrategy": {"source_columns": [], "type": "x"}},
        ]}},
        "data": [CELLS, [None] * 28, CELLS[:27], CELLS, CELLS + ["extra"]],
    }
    doc_b = {"meta": {"view": {"columns": []}}, "data": []}
    with open(os.path.join(folder, "exports/2024/a.json"), "w") as fh:
        json.dump(doc_a, fh, indent=2)
    with open(os.path.join(folder, "exports/2024/b.json"), "w") as fh:
        json.dump(doc_b, fh)
    exports = spark.createDataFrame(
        [(1, "exports/2024/a.json"), (2, "exports/2024/b.json")], "export_id bigint, file_name string"
    )
    bronze = W.ingest_export_files(spark, folder, exports)
    assert bronze.count() == 3
    assert bronze.where("sid = 'v0' AND legislative_district_boundary = 'v27'").count() == 2
    assert bronze.where("sid IS NULL AND meta IS NULL").count() == 1
    rejects = read_table(spark, "bronze", "ev_registration_rejects").orderBy("row_index").collect()
    assert [(r.file_name, r.row_index, r.cell_count) for r in rejects] == [
        ("exports/2024/a.json", 2, 27), ("exports/2024/a.json", 4, 29)
    ]
    cols = W.read_export_descriptors(spark, folder, exports).orderBy("fieldName").collect()
    assert [(c.export_id, c.fieldName, c.position, c.id) for c in cols] == [(1, ":sid", "0", "-1"), (1, "make", "1", "7")]
    assert cols[0].flags == ["hidden"] and cols[0].format is None and cols[0].computationStrategy is None
    assert cols[1].flags is None and cols[1].computationStrategy.source_columns == []


# Made-up delivery lines for the test: quoting, BOM, carriage returns, blanks and wrong widths.
LINES = [
    ("d/ev_sales_20180101000000_1.csv", 1, "\ufeffMAKE,model,logo,date,sales"),
    ("d/ev_sales_20180101000000_1.csv", 2, '"HOLLEN, LTD.",Sorrel,l,janv-18,"1,204"\r'),
    ("d/ev_sales_20180101000000_1.csv", 3, 'NORD ""BLUE"",Fjord,l,Feb 2018,7'),
    ("d/ev_sales_20180101000000_1.csv", 4, '"NORD ""BLUE"" MOTORS",Fjord,l,Feb 2018,7'),
    ("d/ev_sales_20180101000000_1.csv", 5, "\r"),
    ("d/ev_sales_20180101000000_1.csv", 6, ""),
    ("d/ev_sales_20180101000000_1.csv", 7, "A,B,l,mars-18"),
    ("d/ev_sales_20180101000000_1.csv", 8, "A,B,l,mars-18,5,extra"),
    ("d/ev_sales_20180101000000_1.csv", 9, " A ,B,, 2015-03 , 9 "),
    ("d/ev_sales_20180101000000_1.csv", 10, "Total,,,Feb 2018,100"),
    ("d/ev_sales_20180101000000_1.csv", 11, ",B,l,Feb 2018,1"),
    ("d/ev_sales_20180101000000_1.csv", 12, "A,B,l,Feb 2018,n/a"),
]


def test_csv_lines_parse(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = {r.line_no: tuple(r)[2:] for r in sales.read_sales_csv(lines).collect()}
    assert sorted(rows) == [2, 3, 4, 7, 8, 9, 10, 11, 12]
    assert rows[2] == ("HOLLEN, LTD.", "Sorrel", "l", "janv-18", "1,204")
    assert rows[4] == ('NORD "BLUE" MOTORS', "Fjord", "l", "Feb 2018", "7")
    assert rows[7] == ("A", "B", "l", "mars-18", None)
    assert rows[8] == ("A", "B", "l", "mars-18", "5")
    assert rows[9] == (" A ", "B", None, " 2015-03 ", " 9 ")
    reasons = {r.line_no: r.reason for r in sales.sales_csv_quarantine(lines).collect()}
    assert reasons == {2: "bad_sales", 7: "field_count", 8: "field_count", 9: "bad_label", 11: "missing_make", 12: "bad_sales"}


def test_latest_delivery_wins(spark):
    lines = spark.createDataFrame(
        [
            ("d/ev_sales_20180101000000_1.csv", 1, "h"), ("d/ev_sales_20180101000000_1.csv", 2, "a,m,l,janv-18,5"),
            ("d/ev_sales_20180301000000_0.csv", 1, "h"), ("d/ev_sales_20180301000000_0.csv", 2, "A ,m,l,Jan 2018,7"),
            ("d/ev_sales_20180301000000_0.csv", 3, "A,m,l,Jan 2018,"),
        ],
        "file_name string, line_no int, line string",
    )
    rows = sales.latest_restated_sales(sales.read_sales_csv(lines)).collect()
    assert [(r.make, r.model, r.sales, r.line_no) for r in rows] == [("A", "m", None, 3)]


def test_write_table_rerun_replaces(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    write_table(df, "tmp_layer", "numbers")
    again = write_table(df, "tmp_layer", "numbers")
    assert again.count() == 5


def test_jdbc_round_trip_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([(1, "Mélisande", None), (2, None, 5)], "a bigint, s string, n int")
    url = W.derby_url(f"t{uuid.uuid4().hex[:8]}")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    W.load_warehouse_jdbc(df, url, "T1", props)
    back = W.load_warehouse_jdbc(df, url, "T1", props)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Mélisande", None), (2, None, 5)]


def test_jdbc_reads_ranges_in_several_tasks(spark):
    df = spark.range(1000).selectExpr("IF(id % 10 = 0, NULL, id) AS a", "id AS b")
    url = W.derby_url(f"t{uuid.uuid4().hex[:8]}")
    back = W.load_warehouse_jdbc(df, url, "T2", W.DERBY, "a")
    assert back.rdd.getNumPartitions() > 1
    assert sorted(r.b for r in back.collect()) == list(range(1000))
    assert W.load_warehouse_jdbc(df.limit(0), url, "T2", W.DERBY, "a").count() == 0


def test_read_csv_files(spark, scratch):
    folder = f"{scratch}/deliveries"
    os.makedirs(f"{folder}/new")
    for name, text in {"a.csv": "\ufeffx,y\r\n1,\"b,c\"\r\n\r\n2\r\n", "new/b.csv": "\n3,d,extra\n3,d\n", "c.csv": ""}.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = sorted(tuple(r) for r in read_csv(spark, folder, "x string, y string").fillna("-").collect())
    assert rows == [("a.csv", 2, "1", "b,c"), ("a.csv", 4, "2", "-"), ("new/b.csv", 2, "3", "d"), ("new/b.csv", 3, "3", "d")]


def test_sales_star_gives_back_the_restated_sales(spark, sf_small):
    fact = S.run_build_sales_star(spark, sf_small)
    joined = fact.join(read_table(spark, "gold", "dim_sales_make_model"), "make_model_key")
    joined = joined.join(read_table(spark, "gold", "dim_sales_month"), "date_key").select("make", "model", "date", "sales")
    restated = S.latest(spark, sf_small).select("make", "model", "month_date", "sales")
    assert fact.count() == joined.count() > 0
    assert joined.exceptAll(restated).count() == restated.exceptAll(joined).count() == 0


def rows_table(spark, widths):
    data = []
    for export_id, n_rows, bad in widths:
        for i in range(n_rows):
            data.append((export_id, i, [f"s{export_id}-{i}"] + CELLS[1:]))
        for i in range(bad):
            data.append((export_id, 1000 + i, CELLS[:27]))
    return spark.createDataFrame(data, "export_id bigint, row_index int, cells array<string>")


def test_staging_batches_reload_replaces_only_that_batch(spark):
    import datetime as dt

    first = rows_table(spark, [(1, 3, 0), (2, 2, 1)])
    W.stage_batches(first, name="batches_test")
    reload = rows_table(spark, [(2, 4, 0)])
    staged = W.stage_batches(reload, name="batches_test")
    counts = {r.batch_id: r["count"] for r in staged.groupBy("batch_id").count().collect()}
    assert counts == {1: 3, 2: 4}
    assert W.read_batches(spark, name="batches_test").where("batch_id = 1").count() == 3
    exports = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2023, 1, 1))], "export_id bigint, exported_at timestamp_ntz")
    transient = W.transient_refresh(first, exports, name="transient_test")
    assert {r.batch_id for r in transient.collect()} == {1}


def test_resume_after_stop_neither_loses_nor_doubles(spark, scratch):
    import datetime as dt

    path = f"{scratch}/resume-{uuid.uuid4().hex}"
    rows = rows_table(spark, [(1, 3, 1), (2, 2, 0), (3, 1, 2)])
    exports = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 2, 1)), (3, dt.datetime(2024, 3, 1))],
        "export_id bigint, exported_at timestamp_ntz",
    )
    # A first run loads export 1 and records it.
    W.resume_ingest(spark, rows, exports.where("export_id = 1"), path)
    # A second run writes export 2's rows, then stops before recording them ...
    W.write_load(rows.where("export_id = 2"), path, "stopped")
    # ... and the restart, without a catalog entry, also sees export 3.
    spark.sql("DROP VIEW bronze.ev_registration")
    log = W.resume_ingest(spark, rows, exports, path)
    again = W.resume_ingest(spark, rows, exports, path)
    assert sorted(tuple(r) for r in log.select("export_id", "rows_loaded", "rows_rejected").collect()) == [
        (1, 3, 1), (2, 2, 0), (3, 1, 2)
    ]
    assert again.count() == 3
    loaded = read_table(spark, "bronze", "ev_registration")
    assert {r.export_id: r["count"] for r in loaded.groupBy("export_id").count().collect()} == {1: 3, 2: 2, 3: 1}
    assert loaded.select("load_id").distinct().count() == 2
