"""Staged-release analysis on tracking events: who updated, adoption,
selection bias, the daily sessions metric per group and the release's
effect by counterfactual, diff-in-diff, bootstrap and density."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import experiments as EX
from eventide.operators import kpis as K
from eventide.plans import tracking as TR
from eventide.session import cut_lineage

RELEASE = dt.datetime(2026, 3, 15)
PRE = (dt.date(2026, 3, 1), dt.date(2026, 3, 14))
POST = (dt.date(2026, 3, 15), dt.date(2026, 3, 30))


def _events(spark, folder):
    """One narrow row per message, stored: groups and metrics both read it, and payloads are parsed once."""
    events = TR.kpi_events(spark, folder, per_payload=False)
    return cut_lineage(events.select("msg_id", "userID", "client_time", "eventType", "deviceType", "region",
                                     K.payload_key(F.col("message")).alias("payload_key")), "rollout-events")


def _per_payload(events):
    """Client retries collapsed. All columns come from the payload, so whole rows are compared,
    which needs no sort."""
    return events.select("payload_key", "userID", "client_time", "eventType").distinct()


def _groups(events):
    return EX.rollout_groups(events, RELEASE, 7)


def rollout_groups(spark, folder):
    return _groups(TR.kpi_events(spark, folder, per_payload=False))


def adoption_rate(spark, folder):
    return EX.adoption_rate(_events(spark, folder), RELEASE)


def group_balance(spark, folder):
    events = _events(spark, folder)
    ev = events.dropDuplicates(["msg_id"])
    device = EX.most_frequent(ev.select("userID", K.platform(F.col("deviceType")).alias("device")),
                              "userID", "device")
    region = EX.most_frequent(ev.select("userID", "region"), "userID", "region")
    return EX.group_balance(_groups(events), {"device": device, "region": region})


def daily_group_metric(spark, folder):
    events = _events(spark, folder)
    return EX.daily_group_metric(_per_payload(events), _groups(events)).select(
        "day", "group", "active", "sessions", "metric")


def pre_post_totals(spark, folder):
    events = _events(spark, folder)
    starts = _per_payload(events.where(F.col("eventType") == "SessionStart"))
    return EX.pre_post_totals(starts, _groups(events), RELEASE, 14)


def causal_impact(spark, folder):
    daily = daily_group_metric(spark, folder)
    series = (daily.groupBy("day")
              .agg(F.max(F.when(F.col("group") == "Test", F.col("metric"))).alias("test"),
                   F.max(F.when(F.col("group") == "Control", F.col("metric"))).alias("control"))
              .where(F.col("test").isNotNull() & F.col("control").isNotNull()))
    return EX.causal_impact(series, PRE, POST)


def diff_in_diff(spark, folder):
    return EX.group_ratios(pre_post_totals(spark, folder))


def bootstrap_effect_interval(spark, folder, replicates=1000):
    return EX.bootstrap_effect(pre_post_totals(spark, folder), replicates=replicates)


def lift_density(spark, folder):
    users = pre_post_totals(spark, folder).withColumn("d", F.col("postval") - F.col("priorval"))
    return EX.kernel_density(users, "d", "group", 512)
