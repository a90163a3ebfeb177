"""Large JSON documents read in parts, against the reader of whole documents."""

import json
import os
import random

import pytest

from starforge.sources.envelope import read_envelope_rows
from starforge.sources.large_envelope import read_large_envelopes


def document(seed, rows, **layout):
    """A made-up export whose texts look like JSON themselves."""
    pick = random.Random(seed)
    signs = ['"', "\\", "[", "]", "{", "}", ",", ":", '"data":[["x"]]', "\n", "é", " ", "]]]", '\\"', "plain text", "x" * 40]
    text = lambda: "".join(pick.choices(signs, k=pick.randint(0, 6)))
    columns = [{"name": text(), "flags": [text()], "data": [[text()]]} for _ in range(20)]
    data = [[pick.choice([None, text()]) for _ in range(pick.choice([1, 3, 4]))] for _ in range(rows)]
    data[rows // 2] = ["long ]" * 3000, "\\"]
    whole = {"meta": {"data": columns, "view": {"columns": columns}}, "data": data, "more": [["no row"]]}
    return json.dumps(whole if seed % 2 else dict(reversed(whole.items())), ensure_ascii=seed % 3 == 0, **layout)


@pytest.mark.parametrize("part_bytes", ["700", "1m"])
def test_rows_equal_those_of_whole_documents(spark, scratch, part_bytes):
    folder = f"{scratch}/large-{part_bytes}"
    os.makedirs(f"{folder}/deeper")
    files = {"a.json": document(1, 120), "deeper/b.json": document(2, 60, indent=3), "c.json": document(3, 40, separators=(",", ":")), "d.json": '{"data" : [ ] }', "e.json": '{"meta":{}}'}
    for name, content in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(content)
    expected = sorted(map(repr, map(tuple, read_envelope_rows(spark, folder).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert sorted(map(repr, map(tuple, read_large_envelopes(spark, folder).collect()))) == expected
        if part_bytes == "700":
            assert spark.read.option("lineSep", "]").text(f"{folder}/a.json").rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(expected) == 220
