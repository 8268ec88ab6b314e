"""Reading survey tables with their declared schemas (never inferred)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from .schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'folder' or None where nothing is, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw survey table from ``root`` with its declared schema.

    Column pruning and filters on the result reach the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def tenant_scan(spark: SparkSession, root: str, name: str, tenants: Iterable[int] | None = None,
                schema: StructType | None = None) -> DataFrame:
    """One table out of the tenants' separate stores, with the tenant_id of the store each row lies in.

    A store is the folder ``root/tenant_id=7`` with a folder ``table=campaigns`` for each table. All
    stores are read in one scan, however many there are. With ``tenants``, only theirs are
    listed and read; a tenant without a store has no rows. ``schema`` is that of the stored
    files, the application's own by default.
    """
    fields = [f for f in (schema or RAW_SCHEMAS[name]).fields if f.name != "tenant_id"]
    typed = StructType([*fields, StructField("tenant_id", LongType())])
    wanted = "*" if tenants is None else "{" + ",".join(str(int(t)) for t in tenants) + "}"
    stores = f"{root.rstrip('/')}/tenant_id={wanted}/table={name}"
    place = spark._jvm.org.apache.hadoop.fs.Path(stores)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place):
        return spark.createDataFrame([], typed)
    return spark.read.schema(typed).option("basePath", root).parquet(stores).select(*typed.names)
