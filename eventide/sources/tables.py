"""Table scans.

Tables are Parquet files or folders named after the table. Readers return lazy
DataFrames so projections and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Table ``name`` as a streaming source, be it one file or a folder of files.

    The last letter is written as a pattern: without one, Spark's file stream
    accepts only folders."""
    return os.path.join(folder, f"{name}.parque[t]")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema=None) -> DataFrame:
    """CSV scan. Without a schema the types are inferred (one extra pass);
    without a header the columns are ``_c0, _c1, ...``."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named frames; each keyword becomes a temporary view."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
