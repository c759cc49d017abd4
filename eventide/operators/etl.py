"""Tracking-event ETL: messages to raw, raw to processed tables.

A message is ``(msg_id, publish_time, attributes, payload)``. The payload is a
UTF-8 JSON object whose ``eventType`` and ``eventVersion`` are non-empty
strings; anything else is rejected with a reason instead of failing the job.
All steps are narrow (no shuffle) except de-duplication by message id.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, functions as F, types as T

from eventide.functions import json as J

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("payload", T.BinaryType()),
])

RAW_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("eventVersion", T.StringType()),
    T.StructField("server_time", T.StringType()),
    T.StructField("message", T.StringType()),
])


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``text`` (payload as UTF-8), ``doc`` (parsed Variant), ``reason``
    (NULL for valid messages, else 'not_json' or 'missing_envelope'),
    ``eventType`` and ``eventVersion``."""
    p = F.col(payload)
    parsed = messages.select("*", J.parsed_once(p))
    doc = F.col("doc")
    event_type = J.string_field(doc, "eventType")
    event_version = J.string_field(doc, "eventVersion")
    not_json = (p.isNull() | (F.length(p) == 0) | ~J.is_utf8(p) | doc.isNull()
                | ~J.is_object_text(F.col("text")))
    bad_envelope = (F.coalesce(F.length(event_type), F.lit(0)) == 0) | (
        F.coalesce(F.length(event_version), F.lit(0)) == 0)
    return (parsed
            .withColumn("eventType", event_type)
            .withColumn("eventVersion", event_version)
            .withColumn("reason", F.when(not_json, F.lit("not_json"))
                        .when(bad_envelope, F.lit("missing_envelope"))))


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Rejects with their reason, one row per message id."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("msg_id", "publish_time", "reason", F.col("text").alias("payload_text"))
            .dropDuplicates(["msg_id"]))


def server_time(ts: Column) -> Column:
    return F.date_format(ts, TIME_FORMAT)


def to_raw_events(valid: DataFrame, clock: Column | None = None) -> DataFrame:
    """Raw table rows: envelope fields, a server time stamp and the whole
    payload text. ``clock`` defaults to the broker's publish time."""
    stamp = F.col("publish_time") if clock is None else clock
    return valid.select(
        "msg_id", "eventType", "eventVersion",
        server_time(stamp).alias("server_time"),
        F.col("text").alias("message"),
        F.to_date(stamp).alias("day"))


def tag_messages(valid: DataFrame) -> DataFrame:
    """Relay rows: same payload; attributes replaced by the event type."""
    return valid.select(
        "msg_id", "payload",
        F.create_map(F.lit("EventType"), F.col("eventType")).alias("attributes"),
        "publish_time")


def encode_events(rows: DataFrame, event_type: str, version: str,
                  fields: dict[str, Column], attributes: dict[str, str],
                  publish_time: Column) -> DataFrame:
    """Rows to tracking messages, e.g. to backfill a topic from a table."""
    body = F.struct(F.lit(event_type).alias("eventType"), F.lit(version).alias("eventVersion"),
                    *[c.alias(name) for name, c in fields.items()])
    attrs = F.create_map(*[F.lit(x) for kv in attributes.items() for x in kv])
    return rows.select(F.encode(F.to_json(body), "UTF-8").alias("payload"),
                       attrs.alias("attributes"), publish_time.alias("publish_time"))


# Field kinds for extract_events: how a JSON value becomes a column.
def _extract(doc: Column, key: str, kind: str) -> Column:
    if kind == "text":
        return J.text_field(doc, key)
    if kind == "string":
        return J.string_field(doc, key)
    if kind == "bool":
        return J.bool_is_true(doc, key)
    return J.number_field(doc, key, kind)


def extract_events(raw: DataFrame, event_type: str, fields: dict[str, str],
                   keep: tuple[str, ...] = ("msg_id", "eventVersion", "server_time")) -> DataFrame:
    """Processed table for one event type: keep rows whose eventType is
    exactly ``event_type`` and lift the named JSON fields to typed columns.

    ``fields`` maps a payload key to 'text' (any scalar as text), 'string'
    (JSON strings only), 'bool' or a Spark SQL type such as 'double'."""
    doc = J.parse(F.col("message"))
    return (raw.where(F.col("eventType") == F.lit(event_type))
            .select(*keep, doc.alias("_doc"))
            .select(*keep, *[_extract(F.col("_doc"), k, kind).alias(k) for k, kind in fields.items()]))


def parse_delimited(lines: DataFrame, fields: dict[str, str], sep: str = "|", line: str = "line",
                    time_format: str = TIME_FORMAT) -> DataFrame:
    """Delimited log lines to typed columns, one row per line that has text.

    ``fields`` maps names to SQL types in line order. Line ends and blanks
    around values are removed. A field that is empty, cut off or not of its type
    is null and never drops the line; ``extra`` holds fields beyond the last.
    Blank lines and notes (starting with #) are skipped. Other columns stay."""
    text = F.rtrim(F.col(line), F.lit("\r\n"))
    parts, others = F.col("_parts"), [c for c in lines.columns if c != line]
    split = lines.where(~text.startswith("#") & (F.trim(text) != "")).select(
        *others, F.inline(F.array(F.struct(F.split(text, re.escape(sep), -1).alias("_parts")))))

    def value(at: int, kind: str) -> Column:
        found = F.nullif(F.trim(F.get(parts, F.lit(at))), F.lit(""))
        return F.try_to_timestamp(found, F.lit(time_format)) if kind == "timestamp" else found.try_cast(kind)

    rest = F.slice(parts, len(fields) + 1, F.greatest(F.size(parts) - len(fields), F.lit(0)))
    return split.select(*others, *[value(i, kind).alias(name) for i, (name, kind) in enumerate(fields.items())],
                        F.when(F.size(parts) > len(fields), F.concat_ws(sep, rest)).alias("extra"))


def load_incremental(spark, new_rows: DataFrame, target_path: str, time_col: str = "server_time",
                     key: str = "msg_id", lookback: _dt.timedelta = _dt.timedelta(hours=1)) -> int:
    """Append to a processed table only rows it does not hold yet.

    Loads rows later than the target's latest ``time_col`` plus rows within a
    look-back window before it that are absent by ``key`` (late or equal-time
    arrivals). An empty or missing target loads everything, and a rerun over
    the same rows loads nothing. The look-back bound turns the key check into
    a scan of recent rows only. Returns the number of rows appended.
    """
    existing = _read_if_exists(spark, target_path)
    if existing is None:
        todo = new_rows
    else:
        high = existing.agg(F.max(time_col).alias("hw")).first()["hw"]
        if high is None:
            todo = new_rows
        else:
            bound = (_dt.datetime.strptime(high[:19], "%Y-%m-%d %H:%M:%S") - lookback).strftime("%Y-%m-%d %H:%M:%S")
            recent = existing.where(F.col(time_col) >= F.lit(bound)).select(key)
            newer = new_rows.where(F.col(time_col) > F.lit(high))
            late = (new_rows.where((F.col(time_col) >= F.lit(bound)) & (F.col(time_col) <= F.lit(high)))
                    .join(recent, key, "left_anti"))
            todo = newer.unionByName(late)
    todo = todo.dropDuplicates([key]).persist()
    n = todo.count()
    if n:
        todo.write.mode("append").parquet(target_path)
    todo.unpersist()
    return n


def _read_if_exists(spark, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a target that was never written
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise
