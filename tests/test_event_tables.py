"""Typed event tables, old log lines, monthly flow and repair. All events are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.operators import etl as E
from eventide.operators import event_tables as T
from eventide.operators import kpis as K
from eventide.plans import tracking

RAW = "msg_id string, eventType string, eventVersion string, server_time string, message string"


def test_values_keep_their_type_and_stay_with_their_event(spark, tmp_path):
    sent = [("Purchase", {"revenue": "2.50", "currency": "EUR", "sku": 7, "matchID": 1}),
            ("Purchase", {"revenue": "2.5x", "userID": "5"}), ("Purchase", {"revenue": -3, "userID": 5}),
            ("MatchEnd", {"matchID": 12, "kills": "3", "deaths": 2.5}), ("MatchEnd", {"kills": 4, "matchID": 10**30}),
            ("Login", {"revenue": 9, "clientTime": "2026-03-01 10:00:00.250"}), ("purchase", {"revenue": 9, "clientTime": "now"})]
    rows = [(str(i), kind, "V1", "", json.dumps(fields)) for i, (kind, fields) in enumerate(sent)]
    T.write_event_tables(T.type_events(spark.createDataFrame(rows, RAW), tracking.EVENT_COLUMNS), str(tmp_path), tracking.EVENT_COLUMNS)
    got = {r.msg_id: r for r in T.read_event_tables(spark, str(tmp_path), tracking.EVENT_COLUMNS).collect()}
    assert [got[str(i)].eventType for i in range(7)] == [kind for kind, _ in sent]
    assert [got[str(i)].revenue for i in range(7)] == [2.5, None, -3.0, None, None, None, None]
    assert [got[i].userID for i in "012"] == [None, "5", "5"] and (got["0"].currency, got["0"].sku, got["0"].matchID) == ("EUR", None, None)
    assert [(got[i].matchID, got[i].kills, got[i].deaths) for i in "34"] == [(12, None, None), (None, 4, None)]
    assert got["5"].clientTime == dt.datetime(2026, 3, 1, 10, 0, 0, 250000) and got["6"].clientTime is None
    assert T.read_event_table(spark, str(tmp_path), "MatchStart").columns == [*T.COMMON, "matchID", "mode"]
    assert T.read_event_table(spark, str(tmp_path), "Login").columns == [*T.COMMON]


def test_damaged_log_lines_keep_what_can_be_read(spark):
    lines = ["Login|1.0|5|iOS|2026-02-11 10:22:01.250|7", "Login|1.0|5| ios |2026-02-11 10:22:01.250|n/a\r", "Kill|1.1|6|An",
             "Login|1.0|7|Web|2026/02/11 10:22:01|3|retry|2", "||||||", "# rotated", "", " ", "\r", None]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id int, line string")
    got = {r.line_id: tuple(r)[1:] for r in E.parse_delimited(table, tracking.LINE_FIELDS).collect()}
    time = dt.datetime(2026, 2, 11, 10, 22, 1, 250000)
    assert got == {0: ("Login", "1.0", "5", "iOS", time, 7, None), 1: ("Login", "1.0", "5", "ios", time, None, None),
                   2: ("Kill", "1.1", "6", "An", None, None, None), 3: ("Login", "1.0", "7", "Web", None, 3, "retry|2"),
                   4: (None, None, None, None, None, None, "")}


def test_monthly_flow_equals_set_arithmetic(spark, sf001):
    months = {"a": (1, 2, 4), "b": (2,), "c": (1, 12), "d": (12,)}
    rows = [(u, dt.datetime(2025 if m == 12 else 2026, m, 3)) for u, ms in months.items() for m in ms] * 2
    got = {tuple(r)[0].month: tuple(r)[1:] for r in K.monthly_flow(spark.createDataFrame(rows, "userID string, client_time timestamp")).collect()}
    assert got == {12: (2, 2, 0, 0, 1), 1: (2, 1, 1, 0, 1), 2: (2, 1, 1, 0, 2), 4: (1, 0, 0, 1, None)}
    flow = sorted(map(tuple, tracking.monthly_user_flow(spark, sf001).collect()))
    assert len(flow) == 4 and all(r[1] == r[2] + r[3] + r[4] for r in flow)
    assert all(a[1] - a[5] == b[3] for a, b in zip(flow, flow[1:]))  # who is not lost is retained


def test_backload_restores_lost_rows_once(spark, tmp_path):
    def payload(user):
        return json.dumps({"eventType": "Login", "eventVersion": "V1", "userID": user}).encode()

    day, path = dt.datetime(2026, 3, 1, 10), str(tmp_path / "raw")
    sent = [("a", day, payload(1)), ("b", day, payload(2)), ("b", day, payload(2)), ("c", day + dt.timedelta(days=1), payload(3)), ("d", day, b"{cut")]
    archive = spark.createDataFrame(sent, "msg_id string, window_start timestamp, payload binary")
    valid = E.valid_messages(E.parse_messages(archive.withColumnRenamed("window_start", "publish_time")))
    E.to_raw_events(valid).where("msg_id in ('a', 'c')").write.partitionBy("day").parquet(path)
    files = {f for f in (tmp_path / "raw" / "day=2026-03-02").iterdir()}
    for _ in range(2):  # a second repair adds nothing
        T.backload_raw(spark, path, archive)
        got = T.read_repaired(spark, path)
        assert {r.msg_id: (r.restored, r.server_time) for r in got.collect()} == {
            "a": (False, "2026-03-01 10:00:00.000"), "b": (True, "2026-03-01 10:00:00.000"), "c": (False, "2026-03-02 10:00:00.000")}
        assert got.count() == 3
    assert {f for f in (tmp_path / "raw" / "day=2026-03-02").iterdir()} == files
