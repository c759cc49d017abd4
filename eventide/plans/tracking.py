"""Tracking pipeline jobs over the ``event_messages`` topic table: streaming
ingest and its outputs, processed Login rows, cooked DAU tables, product
KPIs and data-quality reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import etl as E
from eventide.operators import event_tables as T
from eventide.operators import kpis as K
from eventide.session import new_run_folder, use_utc
from eventide.sources.sinks import append_log, non_empty_lines
from eventide.sources.tables import read_table, stream_path
from eventide.streaming import ingest as I

EXPECTED_FIELDS = ["userID", "deviceType", "clientTime", "clientID", "seq", "appVersion", "sessionID", "country"]
LOGIN_FIELDS = {"userID": "text", "deviceType": "string"}
EVENT_COLUMNS = {
    "Purchase": {"revenue": "double", "currency": "string", "sku": "string"},
    "MatchStart": {"matchID": "bigint", "mode": "string"},
    "MatchEnd": {"matchID": "bigint", "kills": "bigint", "deaths": "bigint"},
    "Update": {"fromVersion": "string"},
}
LINE_FIELDS = {"eventType": "string", "eventVersion": "string", "userID": "string", "deviceType": "string",
               "clientTime": "timestamp", "seq": "bigint"}


def messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "event_messages")


def parsed_messages(spark, folder):
    return E.parse_messages(messages(spark, folder))


def event_fields(spark, folder):
    """Typed fields of valid messages. Redelivered copies are identical, so
    callers that need one row per id or per payload collapse them after
    projecting only the columns they use."""
    return K.event_fields(E.valid_messages(parsed_messages(spark, folder)))


def kpi_events(spark, folder, per_payload=True, types=()):
    """Events that the KPIs count, of the given types (all if none are given).
    Types are filtered before retries collapse: Spark can't push a filter below that."""
    ev = K.usable_events(event_fields(spark, folder)).drop("doc")
    if types:
        ev = ev.where(F.col("eventType").isin(*types))
    return K.one_per_payload(ev) if per_payload else ev


def raw_events(spark, folder):
    """Rows of the raw events table, redelivered copies included."""
    return E.to_raw_events(E.valid_messages(parsed_messages(spark, folder))).drop("day")


# ---- streaming ingest and its outputs ----

def _ingest(spark, folder, outputs):
    root = new_run_folder(spark, "ingest")
    source = I.read_messages(spark, stream_path(folder, "event_messages"), "*")
    return I.run_ingest(spark, source, root, outputs=outputs, shards=2)


def ingest_tracking_stream(spark, folder):
    use_utc(spark)
    paths = _ingest(spark, folder, I.ALL_OUTPUTS)
    return I.read_raw(spark, paths)


def quarantine_bad_messages(spark, folder):
    use_utc(spark)
    paths = _ingest(spark, folder, ("rejects",))
    rejects = spark.read.schema("msg_id string, publish_time timestamp, reason string, payload_text string")
    return rejects.parquet(paths.rejects).select("msg_id", "publish_time", "reason", "payload_text")


def tag_messages(spark, folder):
    use_utc(spark)
    paths = _ingest(spark, folder, ("relay",))
    return spark.read.parquet(paths.relay).select("msg_id", "payload", "attributes", "publish_time")


def archive_raw_payloads(spark, folder):
    use_utc(spark)
    paths = _ingest(spark, folder, ("archive",))
    return I.read_archive(spark, paths.archive)


def tumbling_window_counts(spark, folder):
    return I.window_counts(messages(spark, folder), "1 minute")


def close_late_windows(spark, folder, size="1 minute", lateness="1 minute"):
    """Windows emitted by a watermarked stream over the topic; a window's
    row is final once written, and late rows for closed windows are dropped."""
    use_utc(spark)
    root = new_run_folder(spark, "late-windows")
    source = I.read_messages(spark, stream_path(folder, "event_messages"), "*")
    out = I.run_to_files(I.close_windows(source, size, lateness), os.path.join(root, "windows"),
                         os.path.join(root, "_checkpoint"))
    return spark.read.parquet(out).select("window_start", "window_end", "messages")


def append_event_log(spark, folder):
    path = os.path.join(new_run_folder(spark, "event-log"), "log")
    append_log(non_empty_lines(messages(spark, folder)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---- processed and cooked tables ----

def build_processed_events(spark, folder):
    """One stored table per event type with that type's columns, read back as one."""
    root = new_run_folder(spark, "events")
    events = T.type_events(raw_events(spark, folder), EVENT_COLUMNS).dropDuplicates(["msg_id"])
    T.write_event_tables(events, root, EVENT_COLUMNS)
    return T.read_event_tables(spark, root, EVENT_COLUMNS)


def parse_delimited_events(spark, folder):
    """Log lines of the old game client as typed events; platforms in one spelling."""
    use_utc(spark)
    events = E.parse_delimited(read_table(spark, folder, "event_lines"), LINE_FIELDS)
    return events.withColumn("deviceType", K.platform(F.col("deviceType")))


def extract_login_events(spark, folder):
    return E.extract_events(raw_events(spark, folder), "Login", LOGIN_FIELDS).dropDuplicates(["msg_id"])


def load_logins_incremental(spark, folder, cutoff="2026-03-16 00:00:00"):
    """Three loads into one processed table: messages published before the
    cutoff into an empty table, then everything, then everything again."""
    target = os.path.join(new_run_folder(spark, "logins"), "login")
    raw = raw_events(spark, folder)
    early = raw.where(F.col("server_time") < F.lit(cutoff))
    for batch in (early, raw, raw):
        E.load_incremental(spark, E.extract_events(batch, "Login", LOGIN_FIELDS), target)
    return spark.read.parquet(target).select("msg_id", "eventVersion", "server_time", "userID", "deviceType")


def _dau_logins(raw):
    logins = E.extract_events(raw, "Login", dict(LOGIN_FIELDS, isTest="bool"))
    return logins.where(~F.col("isTest") & F.col("userID").isNotNull())


DAU_SCHEMA = "deviceType string, DAU long, Date date"  # declared, so that a report without rows reads as empty


def _dau(logins):
    return K.daily_active_users(logins, F.to_date(F.substring("server_time", 1, 10)),
                                K.platform(F.col("deviceType")))


def daily_active_users(spark, folder):
    """Cooked DAU report, written partitioned by day and read back."""
    path = os.path.join(new_run_folder(spark, "dau"), "dau")
    _dau(_dau_logins(raw_events(spark, folder))).write.partitionBy("Date").parquet(path)
    return spark.read.schema(DAU_SCHEMA).parquet(path).select("Date", "deviceType", "DAU")


def refresh_cooked(all_logins: DataFrame, new_logins: DataFrame, path: str) -> int:
    """Rewrite only the day partitions touched by new Login rows, each wholly
    recomputed from all rows. Returns the number of days rewritten."""
    days = [r[0] for r in new_logins.select(F.to_date(F.substring("server_time", 1, 10)).alias("d"))
            .distinct().collect()]  # one row per touched day
    if not days:
        return 0
    fresh = _dau(all_logins.where(F.to_date(F.substring("server_time", 1, 10)).isin(days)))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Date").parquet(path))
    return len(days)


def refresh_daily_dau(spark, folder, cutoff="2026-03-20 00:00:00"):
    path = os.path.join(new_run_folder(spark, "dau-refresh"), "dau")
    raw = raw_events(spark, folder)
    before = raw.where(F.col("server_time") < F.lit(cutoff))
    _dau(_dau_logins(before)).write.partitionBy("Date").parquet(path)
    everything = _dau_logins(raw)
    arrived = _dau_logins(raw.where(F.col("server_time") >= F.lit(cutoff)))
    refresh_cooked(everything, arrived, path)
    refresh_cooked(everything, arrived.limit(0), path)  # nothing new: a no-op
    return spark.read.schema(DAU_SCHEMA).parquet(path).select("Date", "deviceType", "DAU")


# ---- product KPIs ----

def monthly_active_users(spark, folder):
    return K.monthly_active_users(kpi_events(spark, folder, per_payload=False))


def monthly_user_flow(spark, folder):
    """Users won, kept and lost per month, over old log lines and the tracking topic."""
    lines = parse_delimited_events(spark, folder).select("userID", F.col("clientTime").alias("client_time"))
    lines = lines.where(F.col("userID").isNotNull() & F.col("client_time").isNotNull())
    return K.monthly_flow(kpi_events(spark, folder, per_payload=False).select("userID", "client_time").unionByName(lines))


def revenue_per_active_user(spark, folder):
    return K.revenue_per_active_user(kpi_events(spark, folder, per_payload=False))


def retention_day7(spark, folder):
    return K.retention(kpi_events(spark, folder, per_payload=False), 7)


def kill_death_ratio(spark, folder):
    return K.event_ratio(kpi_events(spark, folder, types=("Kill", "Death")), "Kill", "Death").select(
        "userID", "kills", "deaths", "ratio")


def daily_user_activity(spark, folder):
    return K.daily_user_activity(kpi_events(spark, folder, types=("SessionStart", "SessionEnd")))


# ---- data quality ----

def audit_delivery(spark, folder):
    ev = event_fields(spark, folder).select("msg_id", "clientID", "seq").dropDuplicates(["msg_id"])
    return K.audit_sequence(ev)


def scrub_events(spark, folder):
    """Scrubbed, non-test events, stored and read back."""
    path = os.path.join(new_run_folder(spark, "scrubbed"), "events")
    ev = event_fields(spark, folder).where(~F.col("is_test"))
    out = ev.select("msg_id", K.scrub(F.col("message")).alias("message")).dropDuplicates(["msg_id"])
    out.write.parquet(path)
    return spark.read.parquet(path)


def silent_regions(spark, folder):
    ev = event_fields(spark, folder).where(F.col("region").isNotNull() & F.col("client_time").isNotNull())
    out = K.silent_periods(ev.select("region", "client_time"), "region", "client_time", "hour")
    return out.select("region", F.col("period_start").alias("hour_start"))


def field_missing_rate(spark, folder):
    ev = E.valid_messages(parsed_messages(spark, folder)).dropDuplicates(["msg_id"])
    return K.field_missing_rate(ev, EXPECTED_FIELDS).select("eventVersion", "field", "events", "missing", "rate")


# ---- backfill ----

def encode_title_events(spark, folder):
    use_utc(spark)
    titles = read_table(spark, folder, "owned_titles")
    return E.encode_events(
        titles, "TitleAcquired", "V1",
        {"userID": F.col("user_id").cast("string"), "titleID": F.col("title_id"),
         "clientTime": F.date_format("acquired_at", E.TIME_FORMAT)},
        {"source": "backfill"}, F.col("acquired_at"))
