"""Input tables, warehouse layers and stored tables.

Stored tables are external Parquet tables registered in the session catalog
under a layer namespace (bronze, silver, gold, ...). Every write goes to a new
folder ``<root>/<layer>/<name>/<version>``, and the table's name is then
pointed at it. Nothing is deleted or overwritten, so a result that still reads
an earlier version stays readable, also while other processes write the same
table. Old versions are for the storage's own retention rules to remove. The
root defaults to the session's ``spark.sql.warehouse.dir``, which on a cluster
names shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored layers: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def create_layers(spark: SparkSession, layers: Sequence[str] = LAYERS, root: str | None = None) -> None:
    """Create the layer namespaces if absent, each with its own directory."""
    root = root or warehouse_root(spark)
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")


def table_path(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    root = root or warehouse_root(spark)
    return f"{root}/{layer}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, in any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def drop_name(spark: SparkSession, qualified: str) -> None:
    """Forget a table or view; the files of external tables stay."""
    if spark.catalog.tableExists(qualified):
        kind = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {qualified}")


def publish(spark: SparkSession, layer: str, name: str, path: str, schema) -> None:
    """Point the table ``layer.name`` at the Parquet files under ``path``.

    A table that has the same columns already is switched in one step."""
    create_layers(spark, [layer])
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified):
        table = spark.catalog.getTable(qualified)
        if table.tableType == "EXTERNAL" and spark.table(qualified).dtypes == spark.createDataFrame([], schema).dtypes:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return
        drop_name(spark, qualified)
    spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)


def write_table(df: DataFrame, layer: str, name: str, *, root: str | None = None) -> DataFrame:
    """Store ``df`` as the external table ``layer.name`` and return a scan of
    the files written, which later writes of the table leave alone."""
    spark = df.sparkSession
    create_layers(spark, [layer], root)
    path = f"{table_path(spark, layer, name, root)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    publish(spark, layer, name, path, stored.schema)
    return stored


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Scan a stored table by its qualified name."""
    return spark.table(f"{layer}.{name}")
