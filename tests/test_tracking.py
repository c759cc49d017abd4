import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import etl as E
from eventide.operators import kpis as K
from eventide.plans import tracking

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _msg(spark, rows):
    return spark.createDataFrame(rows, E.MESSAGE_SCHEMA)


def _payload(**kw):
    return json.dumps(kw).encode("utf-8")


def test_invalid_payloads_are_rejected_with_reasons(spark):
    rows = [("1", T0, None, _payload(eventType="Login", eventVersion="V1", userID=5)),
            ("2", T0, None, b"not json"),
            ("3", T0, None, _payload(eventType="Login")),
            ("4", T0, {"region": "eu-west"}, b""),
            ("5", T0, None, b"\xff\xfe{}"),  # bytes that are not UTF-8, made up for the test
            ("6", T0, None, b"[1, 2]"),
            ("7", T0, None, _payload(eventType=3, eventVersion="V1")),
            ("8", T0, None, _payload(eventType="", eventVersion="V1"))]
    parsed = E.parse_messages(_msg(spark, rows))
    reasons = {r["msg_id"]: r["reason"] for r in parsed.select("msg_id", "reason").collect()}
    assert reasons == {"1": None, "2": "not_json", "3": "missing_envelope", "4": "not_json", "5": "not_json",
                       "6": "not_json", "7": "missing_envelope", "8": "missing_envelope"}


def test_user_ids_as_numbers_or_text_agree(spark):
    rows = [("1", T0, None, _payload(eventType="Login", eventVersion="V1", userID=123)),
            ("2", T0, None, _payload(eventType="Login", eventVersion="V1", userID="123"))]
    raw = E.to_raw_events(E.valid_messages(E.parse_messages(_msg(spark, rows)))).drop("day")
    logins = E.extract_events(raw, "Login", {"userID": "text", "deviceType": "string"})
    assert {r["userID"] for r in logins.collect()} == {"123"}


def test_incremental_load_respects_high_water_mark(spark, tmp_path):
    def rows(times):
        return spark.createDataFrame([(f"m{t}", "V1", f"2026-03-01 {t}:00.000", "u", "iOS") for t in times],
                                     "msg_id string, eventVersion string, server_time string, userID string, deviceType string")
    target = str(tmp_path / "logins")
    rows(["10:00"]).write.parquet(target)
    assert E.load_incremental(spark, rows(["09:59", "10:00", "10:01"]), target, lookback=dt.timedelta(0)) == 1
    assert E.load_incremental(spark, rows(["09:59", "10:00", "10:01"]), target, lookback=dt.timedelta(0)) == 0
    empty = str(tmp_path / "empty")
    assert E.load_incremental(spark, rows(["09:59", "10:00", "10:01"]), empty) == 3


def _batches(spark, folder, times):
    for i, t in enumerate(times):
        df = _msg(spark, [(f"m{i}", t, None, _payload(eventType="Kill", eventVersion="V1"))])
        df.coalesce(1).write.parquet(os.path.join(folder, f"batch{i:02d}"))


def test_session_time_matches_starts_to_next_end(spark):
    def ev(user, t, kind, seq):
        return (user, dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=t), kind, seq)
    rows = [ev("u", 0, "SessionStart", 1), ev("u", 30, "SessionEnd", 2),      # 30 minutes
            ev("u", 50, "SessionStart", 3), ev("u", 90, "SessionEnd", 4),     # crosses midnight: 40 minutes
            ev("u", 100, "SessionStart", 5), ev("u", 130, "SessionEnd", 6),   # 30 minutes
            ev("u", 140, "SessionStart", 7),                                  # never ended
            ev("v", 5, "SessionEnd", 1)]                                      # an end without a start
    events = spark.createDataFrame(rows, "userID string, client_time timestamp, eventType string, seq long")
    got = {(r["userID"], r["day"]): (r["sessions"], r["seconds"]) for r in K.daily_user_activity(events).collect()}
    assert got == {("u", dt.date(2026, 3, 1)): (2, 70 * 60.0), ("u", dt.date(2026, 3, 2)): (2, 30 * 60.0)}


def test_scrub_removes_personal_keys_only(spark):
    # made-up contact details for the test
    msg = json.dumps({"eventType": "Login", "email": "a@example.com", "ip": "10.0.0.1", "nickname": "Zoë",
                      "nested": {"email": "kept"}}, ensure_ascii=False)
    out = spark.createDataFrame([(msg,)], "m string").select(K.scrub(F.col("m")).alias("s")).first()["s"]
    assert json.loads(out) == {"eventType": "Login", "nickname": "Zoë", "nested": {"email": "kept"}}


def test_product_reports_count_retries_once(spark, tables):
    def ev(msg_id, kind, user, minute, **more):
        return (msg_id, T0, None, _payload(eventType=kind, eventVersion="V1", userID=user, deviceType=" ios",
                                           clientTime=f"2026-03-01 09:{minute:02d}:00.000", **more))
    rows = [ev("1", "Login", 1, 0), ev("1", "Login", 1, 0), ev("2", "Login", 1, 0), ev("3", "Login", "2", 1),
            ev("4", "Login", 3, 1, isTest=True),
            ev("5", "Purchase", 1, 2, revenue=2.5), ev("6", "Purchase", 1, 2, revenue=2.5),  # a client retry
            ev("7", "Purchase", 1, 3, revenue=2.5), ev("8", "Purchase", 3, 3, revenue=9, isTest=True),
            ev("9", "Kill", 2, 4), ev("10", "Kill", 2, 4), ev("11", "Kill", 2, 5), ev("12", "Death", 2, 6), ev("13", "Kill", 4, 6)]
    folder = tables(event_messages=_msg(spark, rows))
    day = dt.date(2026, 3, 1)
    assert [tuple(r) for r in tracking.daily_active_users(spark, folder).collect()] == [(day, "iOS", 2)]
    assert [tuple(r) for r in tracking.revenue_per_active_user(spark, folder).collect()] == [(day, 3, 5.0, 5.0 / 3)]
    assert sorted(map(tuple, tracking.kill_death_ratio(spark, folder).collect())) == [("2", 2, 1, 2.0), ("4", 1, 0, None)]
    assert sorted(r["msg_id"] for r in tracking.extract_login_events(spark, folder).collect()) == ["1", "2", "3", "4"]


def test_event_types_are_filtered_before_the_first_shuffle(spark, tables):
    folder = tables(event_messages=_msg(spark, [("1", T0, None, _payload(eventType="Kill", eventVersion="V1", userID=1))]))
    plan = tracking.kill_death_ratio(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    lowest = plan.rindex("Aggregate [")  # the de-duplication; the plan prints inputs below
    assert "Kill" in plan[lowest:].split("\n", 1)[1]
    assert "message#" not in plan[lowest:].split("\n", 1)[0]


def _topic_of_files(spark, tables):
    """The topic stored as a folder of three files: two valid messages, a copy of one, and a broken one."""
    rows = [("a", T0, None, _payload(eventType="Login", eventVersion="V1", userID=1)),
            ("a", T0, None, _payload(eventType="Login", eventVersion="V1", userID=1)),
            ("b", T0 + dt.timedelta(minutes=5), {"region": "eu-west"}, _payload(eventType="Kill", eventVersion="V1")),
            ("c", T0, None, b'{"eventType":"Log')]  # cut off, made up for the test
    return tables(event_messages=_msg(spark, rows).repartition(3))


def test_archive_reads_a_topic_of_several_files(spark, tables):
    got = tracking.archive_raw_payloads(spark, _topic_of_files(spark, tables)).collect()
    assert sorted((r.msg_id, r.window_start) for r in got) == [
        ("a", T0), ("a", T0), ("b", T0 + dt.timedelta(minutes=5)), ("c", T0)]


def test_ingest_reads_a_topic_of_several_files(spark, tables):
    got = tracking.ingest_tracking_stream(spark, _topic_of_files(spark, tables)).collect()
    assert sorted((r.msg_id, r.eventType) for r in got) == [("a", "Login"), ("b", "Kill")]


def test_late_windows_read_a_topic_of_several_files(spark, tables):
    got = tracking.close_late_windows(spark, _topic_of_files(spark, tables)).collect()
    assert [(r.window_start, r.messages) for r in got] == [(T0, 3)]  # the last window is still open


def test_rejects_come_from_a_topic_of_several_files(spark, tables):
    got = tracking.quarantine_bad_messages(spark, _topic_of_files(spark, tables)).collect()
    assert [(r.msg_id, r.reason) for r in got] == [("c", "not_json")]


def test_relay_reads_a_topic_of_several_files(spark, tables):
    got = tracking.tag_messages(spark, _topic_of_files(spark, tables)).collect()
    assert sorted((r.msg_id, r.attributes["EventType"]) for r in got) == [("a", "Login"), ("b", "Kill")]
