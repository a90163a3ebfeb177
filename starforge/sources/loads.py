"""Tables that grow load by load, several of them in one step.

A load first writes its rows of every table, each into a folder of its own.
Then one file of the log records it. That file is the commit: rows of a load
that stopped before it are never read, and nothing is overwritten or deleted.
One process at a time may write; readers always see whole loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starforge.sources.tables import create_layers, drop_name, path_exists


class LoadedTables:
    """The tables and the log under one folder.

    ``tables`` maps each table's name to its schema; ``log`` is the schema of
    a log entry. Both get the column load_id, which sorts in load order.
    """

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, StructType], log: StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schemas = {name: StructType(schema.fields).add("load_id", StringType()) for name, schema in (tables | {"log": log}).items()}

    def _scan(self, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def log(self) -> DataFrame:
        """All entries of all recorded loads."""
        return self._scan("log")

    def read(self, name: str) -> DataFrame:
        """A table's rows of all recorded loads, with their load_id."""
        return self._scan(name).join(self.log().select("load_id").distinct(), "load_id", "left_semi").select(*self.schemas[name].names)

    def new_load(self) -> str:
        """Name of the next load."""
        return f"{self.log().select('load_id').distinct().count():08d}-{uuid.uuid4().hex}"

    def write(self, name: str, frame: DataFrame, load_id: str, partition_by: str | None = None) -> DataFrame:
        """Write a load's rows of one table; returns a scan of them."""
        target = f"{self.path}/{name}/load_id={load_id}"
        writer = frame.select(*(f"`{c}`" for c in self.schemas[name].names[:-1])).write
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        return self.spark.read.schema(StructType(self.schemas[name].fields[:-1])).parquet(target)

    def record(self, entries: DataFrame, load_id: str) -> None:
        """Make a load count: its entries are written as one file."""
        named = entries.withColumn("load_id", F.lit(load_id)).select(*self.schemas["log"].names)
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def show(self, name: str, layer: str, view: str) -> None:
        """Define the view ``layer.view`` on the recorded rows of a table."""
        create_layers(self.spark, [layer])
        drop_name(self.spark, f"{layer}.{view}")
        columns = ", ".join(f"`{c}`" for c in self.schemas[name].names)
        recorded = f"SELECT load_id FROM parquet.`{self.path}/log`"
        self.spark.sql(f"CREATE VIEW {layer}.{view} AS SELECT {columns} FROM parquet.`{self.path}/{name}` WHERE load_id IN ({recorded})")
