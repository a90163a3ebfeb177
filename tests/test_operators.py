import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.operators.reshape import explode_arrays, flatten_structs, snake_case_columns, unpivot_columns
from starforge.operators.running import running_sum
from starforge.plans.descriptors import column_catalog

DESCRIPTOR_DDL = (
    "export_id bigint, id string, name string, dataTypeName string, description string, fieldName string, "
    "position string, flags array<string>, renderTypeName string, tableColumnId string, "
    "computationStrategy struct<source_columns: array<string>, type: string, "
    "parameters: struct<region: string, primary_key: string>>, format struct<align: string>"
)


def descriptors(spark):
    rows = [
        (1, "7", "Make", "text", None, "make", "14", ["a", "b"], "text", "9",
         (["x", "y", "z"], "t", ("r", "pk")), ("left",)),
        (1, "8", "Model", "text", "d", "model", "15", None, "text", "10", None, None),
        (2, "9", "City", "text", None, "city", None, [], "text", "11", ([], "t", None), (None,)),
    ]
    return spark.createDataFrame(rows, DESCRIPTOR_DDL)


def test_catalog_cross_product_and_null_lists(spark):
    cat = column_catalog(descriptors(spark))
    counts = {r.field_name: r["count"] for r in cat.groupBy("field_name").count().collect()}
    assert counts == {"make": 6, "model": 1, "city": 1}
    city = cat.where("field_name = 'city'").first()
    assert (city.flags, city.source_columns, city.region, city.align, city.type) == (None, None, None, None, "t")


def test_flatten_structs_leaf_names_in_place(spark):
    flat = flatten_structs(descriptors(spark))
    assert flat.columns[-5:] == ["source_columns", "type", "region", "primary_key", "align"]
    model = flat.where("fieldName = 'model'").first()
    assert (model.type, model.region, model.align) == (None, None, None)


def test_flatten_structs_rejects_name_clash(spark):
    df = spark.createDataFrame([(1, (2,))], "a int, s struct<a: int>")
    with pytest.raises(ValueError):
        flatten_structs(df)


def test_snake_case_columns_keeps_order_and_nested_names(spark):
    out = snake_case_columns(descriptors(spark))
    assert out.columns[:4] == ["export_id", "id", "name", "data_type_name"]
    assert out.schema["computation_strategy"].dataType.fieldNames() == ["source_columns", "type", "parameters"]


def test_explode_keeps_empty_and_null_as_one_row(spark):
    df = spark.createDataFrame([(1, ["a"], None), (2, [], ["x", "x"])], "k int, a array<string>, b array<string>")
    rows = sorted(tuple(r) for r in explode_arrays(df, ["a", "b"]).collect())
    assert rows == [(1, "a", None), (2, None, "x"), (2, None, "x")]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("m", "1", None)], "k string, c1 string, c2 string")
    assert unpivot_columns(df, ["k"], ["c1", "c2"], "name", "value").count() == 2


def test_running_sum_matches_prefix_sums(spark):
    random.seed(3)
    rows = [(i, random.randint(0, 9)) for i in range(100_000)]
    df = spark.createDataFrame(rows, "t int, v int").withColumn("note", F.lit("x")).repartition(5)
    got = {r.t: r.total for r in running_sum(df, [], ["t"], "v", "total", ranges=7).collect()}
    acc, expected = 0, {}
    for t, v in rows:
        acc += v
        expected[t] = acc
    assert got == expected


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    random.seed(11)
    nodes = list(range(300))
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(220)]
    nodes += range(1000, 2001)
    edges += [(i, i + 1) for i in range(1000, 2000)]  # a long chain
    ndf = spark.createDataFrame([(n, n) for n in nodes], "node int, label int")
    edf = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.label for r in connected_components(ndf, edf).collect()}
    assert got == brute_components(nodes, edges)


def test_case_when_takes_the_first_match(spark):
    from starforge.functions import case_when

    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), ("b", 2, None), (None, 5, "z")], "k string, n int, v string"
    )
    label = case_when([(F.col("n") > 2, "big"), (F.col("v").isNull(), "none")], "other")
    assert [r[0] for r in df.orderBy("n", "k").select(label).collect()] == ["other", "none", "none", "big", "big"]


def test_schema_drift_flags_missing_and_unexpected_fields(spark):
    from starforge.plans.descriptors import export_schema_drift

    exports = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "export_id bigint")
    rows = []
    # "b" is in three of five exports (more than half), "zip" in one.
    for e, fields in [(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (5, ["b", "a", "c"]), (3, ["a", "c", "zip"]), (4, [])]:
        rows += [(e, f) for f in fields]
    cols = spark.createDataFrame(rows, "export_id bigint, fieldName string")
    got = {r.export_id: (r.descriptors, r.missing, r.unexpected, r.matches)
           for r in export_schema_drift(exports, cols).collect()}
    assert got == {
        1: (3, [], [], True),
        2: (3, [], [], True),
        5: (3, [], [], True),
        3: (3, ["b"], ["zip"], False),
        4: (0, ["a", "b", "c"], [], False),
    }


def test_command_line_lists_every_job(capsys):
    from starforge.__main__ import jobs, main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "refresh_warehouse" in listed and len(listed) >= 70
