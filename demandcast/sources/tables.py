"""Reading the forecast's input tables with declared schemas."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources.schemas import RAW_SCHEMAS, TYPED_PROMOTE_SCHEMA, TYPED_SALES_SCHEMA

#: Tables whose columns are typed once they are prepared.
PREPARED_SCHEMAS = {"goodsale": TYPED_SALES_SCHEMA, "goods_promote": TYPED_PROMOTE_SCHEMA}


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path``, as Spark itself reaches it, and the path in it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = hadoop_path(spark, path)
    return system.exists(place)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """``<name>.parquet`` or ``<name>.csv``; a prepared table is the folder ``<name>``."""
    return os.path.join(data_dir, name if fmt == "prepared" else f"{name}.{fmt}")


def table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """How ``data_dir`` holds the table: ``parquet`` (also if it is missing), ``csv`` or ``prepared``."""
    return next((f for f in ("parquet", "csv", "prepared") if exists(spark, table_path(data_dir, name, f))), "parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Read a table of ``data_dir`` with the declared schema of ``name``.

    Without ``fmt`` the table may be raw Parquet, a raw CSV export or one that
    ``prepare_inputs`` wrote; every job takes all three.  Columns are bound by
    name; extra columns in the files are ignored, so column pruning and filters
    reach the scan.
    """
    fmt = fmt or table_format(spark, data_dir, name)
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, schema or RAW_SCHEMAS[name], multi_line=True)
    if fmt == "prepared":
        return spark.read.schema(schema or PREPARED_SCHEMAS.get(name, RAW_SCHEMAS[name])).parquet(path)
    return spark.read.format(fmt).schema(schema or RAW_SCHEMAS[name]).load(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV file, or a folder of such files, whose quoted fields may hold commas.

    Everything is read as text and columns are picked by header name, then
    cast, so a file whose columns come in another order still binds correctly.
    The files of a folder must agree on that order; one that differs fails the job.
    Only with ``multi_line`` may quoted fields hold line breaks.  Each file is
    then read by one task, so large exports should come in several files.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
              .option("mode", "FAILFAST").option("multiLine", multi_line))
    text = reader.csv(path)
    return text.select([text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def inputs_mark(spark: SparkSession, data_dir: str) -> str:
    """A short name for the state of the tables in ``data_dir``: their sizes, file counts and times of change."""
    found = []
    for name in RAW_SCHEMAS:
        system, place = hadoop_path(spark, table_path(data_dir, name, table_format(spark, data_dir, name)))
        if system.exists(place):
            total = system.getContentSummary(place)
            found.append((name, total.getLength(), total.getFileCount(), system.getFileStatus(place).getModificationTime()))
    return hashlib.sha1(repr(found).encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Inputs:
    """The six inputs of a forecast run."""

    goodsale: DataFrame
    goodsdaily: DataFrame
    goods_promote: DataFrame
    goodsinfo: DataFrame
    goods_sku_relation: DataFrame
    submit_example: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, fmt: str | None = None) -> Inputs:
    return Inputs(**{name: read_table(spark, data_dir, name, fmt) for name in RAW_SCHEMAS})
