"""Processed event tables: one typed table per event type, and their repair.

Every event type has its own columns. A table set is a folder with one Parquet
table per type below it (``eventType=Purchase/`` ...), each holding only the
columns of its type. Readers pick one type's folder, or the whole set, where
columns that a type lacks are null.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from eventide.functions import json as J
from eventide.operators.etl import RAW_SCHEMA, TIME_FORMAT, parse_messages, to_raw_events, valid_messages

INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
COMMON = {"msg_id": "string", "eventVersion": "string", "userID": "string", "clientTime": "timestamp"}

TypeColumns = Mapping[str, Mapping[str, str]]


def all_columns(columns: TypeColumns) -> dict[str, str]:
    """Every type's own columns, in order of first use."""
    return {name: kind for own in columns.values() for name, kind in own.items()}


def typed_value(doc: Column, key: str, kind: str) -> Column:
    """The value at ``key``; null unless it fits ``kind``.

    A double is a JSON number or a string holding a decimal number, a bigint a
    JSON integer in range, a string a JSON string."""
    if kind == "string":
        return J.string_field(doc, key)
    if kind == "bigint":
        return F.when(J.json_type(doc, key).isin(*INTEGERS), J.number_field(doc, key, "bigint"))
    if kind == "double":
        text, json_type = J.text_field(doc, key), J.json_type(doc, key)
        number = json_type.isin(*INTEGERS, "DOUBLE", "FLOAT") | json_type.startswith("DECIMAL")
        return F.when(number | ((json_type == "STRING") & text.rlike(DECIMAL_TEXT)), text.try_cast("double"))
    raise ValueError(f"no rule for {kind}")


def type_events(raw: DataFrame, columns: TypeColumns) -> DataFrame:
    """Raw rows to typed rows, in one parse of each payload.

    A column is filled for the event types that ``columns`` gives it, and null
    for all others; a value of another kind is null and never drops the row."""
    doc, event_type = F.col("doc"), F.col("eventType")
    own = [F.when(event_type.isin(*[t for t, c in columns.items() if name in c]), typed_value(doc, name, kind)).alias(name)
           for name, kind in all_columns(columns).items()]
    time = F.try_to_timestamp(J.string_field(doc, "clientTime"), F.lit(TIME_FORMAT))
    fields = F.struct(J.text_field(doc, "userID").alias("userID"), time.alias("clientTime"), *own)
    parsed = raw.select("msg_id", "eventType", "eventVersion", F.inline(F.array(F.struct(J.parse(F.col("message")).alias("doc")))))
    return parsed.select("msg_id", "eventType", "eventVersion", F.inline(F.array(fields)))


def write_event_tables(events: DataFrame, root: str, columns: TypeColumns) -> None:
    """Write typed rows as one table per event type.

    Rows are first stored by type, so each type's table is cut from its own
    rows only. Types without columns of their own are written in one pass."""
    spark, staged = events.sparkSession, os.path.join(root, "staged")
    events.repartition("eventType", F.pmod(F.xxhash64("msg_id"), F.lit(32))).write.partitionBy("eventType").parquet(staged)
    stored = spark.read.schema(events.schema).parquet(staged)
    tables, common = os.path.join(root, "tables"), list(COMMON)
    (stored.where(~F.col("eventType").isin(*columns)).select(*common, "eventType")
     .write.partitionBy("eventType").parquet(tables))
    for event_type, own in columns.items():
        (stored.where(F.col("eventType") == event_type).select(*common, *own)
         .write.parquet(os.path.join(tables, f"eventType={event_type}")))


def read_event_table(spark: SparkSession, root: str, event_type: str) -> DataFrame:
    """The table of one event type, with its own columns."""
    return spark.read.parquet(os.path.join(root, "tables", f"eventType={event_type}"))


def read_event_tables(spark: SparkSession, root: str, columns: TypeColumns) -> DataFrame:
    """All event types as one table."""
    own = all_columns(columns)
    schema = ", ".join(f"`{n}` {k}" for n, k in {**COMMON, **own, "eventType": "string"}.items())
    return (spark.read.schema(schema).parquet(os.path.join(root, "tables"))
            .select("msg_id", "eventType", "eventVersion", "userID", "clientTime", *own))


def backload_raw(spark: SparkSession, path: str, archive: DataFrame) -> None:
    """Add the archive's valid messages that the raw table at ``path`` lacks.

    ``archive`` has ``window_start``, ``msg_id`` and ``payload``. Only message
    ids of the table are read. Missing rows are appended to their day's
    partition, once however often they were archived and marked ``restored``;
    other partitions are not touched, and a second repair adds nothing."""
    valid = valid_messages(parse_messages(archive.withColumnRenamed("window_start", "publish_time")))
    found = to_raw_events(valid).join(spark.read.parquet(path).select("msg_id"), "msg_id", "left_anti")
    once = found.groupBy("msg_id").agg(F.min_by(F.struct("*"), "server_time").alias("row")).select("row.*")
    once.withColumn("restored", F.lit(True)).write.mode("append").partitionBy("day").parquet(path)


def read_repaired(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with ``restored``: whether a row came from the archive."""
    rows = spark.read.schema(StructType([*RAW_SCHEMA, StructField("restored", BooleanType()), StructField("day", DateType())])).parquet(path)
    return rows.drop("day").withColumn("restored", F.coalesce("restored", F.lit(False)))
