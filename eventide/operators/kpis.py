"""Product KPIs and data-quality checks over tracking events.

Inputs are typed event rows (see ``event_fields``). User-level metrics first
reduce to one row per (user, day) or (user, value) with map-side partial
aggregation, so a single very active account costs one row per day, not one
task holding all of its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions import json as J
from eventide.operators.etl import TIME_FORMAT

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
PLATFORMS = {"android": "Android", "ios": "iOS", "web": "Web"}


def event_fields(valid: DataFrame) -> DataFrame:
    """Typed tracking fields read once from each valid message's Variant."""
    doc = F.col("doc")
    seq_ok = J.json_type(doc, "seq").isin(*INTEGER_TYPES)
    fields = F.struct(
        J.text_field(doc, "userID").alias("userID"),
        J.bool_is_true(doc, "isTest").alias("is_test"),
        J.string_field(doc, "clientTime").alias("clientTime"),
        F.try_to_timestamp(J.string_field(doc, "clientTime"), F.lit(TIME_FORMAT)).alias("client_time"),
        J.string_field(doc, "deviceType").alias("deviceType"),
        J.string_field(doc, "clientID").alias("clientID"),
        F.when(seq_ok, J.number_field(doc, "seq", "bigint")).alias("seq"),
        J.number_field(doc, "revenue", "decimal(38,10)").alias("revenue"),
        F.col("attributes").getItem("region").alias("region"))
    # produced by a generator so filters on these fields reuse them instead
    # of re-extracting every field from the Variant
    return valid.select("msg_id", "publish_time", "eventType", "eventVersion", F.col("text").alias("message"),
                        "doc", F.inline(F.array(fields)))


def usable_events(fields: DataFrame) -> DataFrame:
    """Events counted by the product KPIs: not test traffic, with a user and
    a parseable client time."""
    return fields.where(~F.col("is_test") & F.col("userID").isNotNull() & F.col("client_time").isNotNull())


def payload_key(message: Column) -> Column:
    """A digest that stands for the payload, so that its text stays out of shuffles."""
    return F.sha2(F.encode(message, "UTF-8"), 256)


def one_per_payload(events: DataFrame) -> DataFrame:
    """Collapse client retries (same payload, new message id)."""
    return events.withColumn("payload_key", payload_key(F.col("message"))).drop("message").dropDuplicates(["payload_key"])


def platform(device: Column) -> Column:
    """Trimmed, case-insensitive match to Android, iOS or Web; else NULL."""
    t = F.lower(F.trim(device))
    expr = None
    for k, v in PLATFORMS.items():
        expr = F.when(t == k, F.lit(v)) if expr is None else expr.when(t == k, F.lit(v))
    return expr


def daily_active_users(logins: DataFrame, day: Column, by: Column) -> DataFrame:
    """Exact distinct users per day and platform as (Date, deviceType, DAU)."""
    return (logins.select(day.alias("Date"), by.alias("deviceType"), "userID")
            .groupBy("Date", "deviceType").agg(F.count_distinct("userID").alias("DAU")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per calendar month of client time."""
    return (events.groupBy(F.trunc(F.to_date("client_time"), "month").alias("month"))
            .agg(F.count_distinct("userID").alias("mau")))


def revenue_per_active_user(events: DataFrame) -> DataFrame:
    """Daily active users, exact revenue of Purchase events and ARPDAU.

    Client retries of a purchase count once. Events first collapse to one row
    per (day, user) and per purchase, before anything is shuffled."""
    purchase = F.when(F.col("eventType") == "Purchase", payload_key(F.col("message")))
    rows = (events.groupBy(F.to_date("client_time").alias("day"), "userID", purchase.alias("purchase"))
            .agg(F.max("revenue").alias("revenue")))
    rev = F.when(F.col("purchase").isNotNull(), F.col("revenue"))
    daily = rows.groupBy("day").agg(F.count_distinct("userID").alias("dau"),
                                    F.coalesce(F.sum(rev), F.lit(0).cast("decimal(38,10)")).alias("_rev"))
    revenue = F.round(F.col("_rev"), 2).cast("double")
    return daily.select("day", "dau", revenue.alias("revenue"), (revenue / F.col("dau")).alias("arpdau"))


def retention(events: DataFrame, day: int = 7) -> DataFrame:
    """Share of each first-seen-day cohort active exactly ``day`` days later."""
    active = events.select("userID", F.to_date("client_time").alias("d")).distinct()
    cohort = active.groupBy("userID").agg(F.min("d").alias("cohort_day"))
    last = active.agg(F.max("d").alias("last_day"))
    back = active.select("userID", F.date_sub("d", day).alias("cohort_day"))
    retained = cohort.join(back, ["userID", "cohort_day"], "left_semi").select(
        "userID", "cohort_day", F.lit(1).alias("kept"))
    return (cohort.join(retained, ["userID", "cohort_day"], "left")
            .crossJoin(F.broadcast(last))  # one-row frame
            .where(F.date_add("cohort_day", day) <= F.col("last_day"))
            .groupBy("cohort_day").agg(F.count(F.lit(1)).alias("users"),
                                       F.count("kept").alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("users")))


def event_ratio(events: DataFrame, numerator: str, denominator: str, by: str = "userID",
                names: tuple[str, str] = ("kills", "deaths")) -> DataFrame:
    """Ratio of two event counts per key; NULL when the denominator is 0."""
    a, b = names
    return (events.where(F.col("eventType").isin(numerator, denominator))
            .groupBy(by).agg(F.count_if(F.col("eventType") == numerator).alias(a),
                             F.count_if(F.col("eventType") == denominator).alias(b))
            .withColumn("ratio", F.try_divide(F.col(a), F.col(b))))


def daily_user_activity(events: DataFrame, start: str = "SessionStart", end: str = "SessionEnd",
                        bucket: str = "hour") -> DataFrame:
    """Sessions and seconds on site per (user, day of start).

    Each user's start/end events are ordered by (client time, seq, start
    before end); a start is matched when the next event is an end. The order
    is evaluated inside (user, hour) partitions so a very active account is
    spread over many tasks; the next event after a partition is the first
    event of the user's next non-empty hour, found on a table with one row
    per (user, hour).
    """
    e = (events.where(F.col("eventType").isin(start, end))
         .select("userID", F.col("client_time").alias("ts"), F.coalesce("seq", F.lit(0)).alias("seq"),
                 F.when(F.col("eventType") == start, 0).otherwise(1).alias("kind"))
         .withColumn("bucket", F.date_trunc(bucket, "ts")))
    w = Window.partitionBy("userID", "bucket").orderBy("ts", "seq", "kind")
    firsts = e.groupBy("userID", "bucket").agg(F.min(F.struct("ts", "seq", "kind")).alias("first"))
    wb = Window.partitionBy("userID").orderBy("bucket")
    nexts = firsts.select("userID", "bucket", F.lead("first").over(wb).alias("after"))
    ordered = (e.withColumn("next_kind", F.lead("kind").over(w))
               .withColumn("next_ts", F.lead("ts").over(w))
               .join(nexts, ["userID", "bucket"], "left")
               .withColumn("next_kind", F.coalesce("next_kind", F.col("after.kind")))
               .withColumn("next_ts", F.coalesce("next_ts", F.col("after.ts"))))
    matched = (F.col("kind") == 0) & (F.col("next_kind") == 1)
    secs = (F.unix_micros("next_ts") - F.unix_micros("ts")) / 1e6
    return (ordered.where(F.col("kind") == 0)
            .groupBy("userID", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum(F.when(matched, secs)), F.lit(0.0)).alias("seconds")))


def audit_sequence(events: DataFrame, client: str = "clientID", seq: str = "seq") -> DataFrame:
    """Attempted, received, duplicate and missing events per client from a
    per-client counter."""
    return (events.where(F.col(client).isNotNull() & (F.length(client) > 0)
                         & F.col(seq).isNotNull() & (F.col(seq) > 0))
            .groupBy(client).agg(F.max(seq).alias("attempted"),
                                 F.count_distinct(seq).alias("received"),
                                 F.count(F.lit(1)).alias("_rows"))
            .select(client, "attempted", "received",
                    (F.col("_rows") - F.col("received")).alias("duplicates"),
                    (F.col("attempted") - F.col("received")).alias("missing")))


def scrub(message: Column, keys: tuple[str, ...] = ("email", "ip")) -> Column:
    """The JSON object without the listed top-level keys; every other key
    and value is kept."""
    m = F.from_json(message, "map<string,variant>")
    return F.to_json(F.map_filter(m, lambda k, v: ~k.isin(*keys)))


def silent_periods(events: DataFrame, by: str, time_col: str, period: str = "hour") -> DataFrame:
    """(group, period_start) pairs with no rows, over every period between
    the first and last row and every group seen. The grid is groups x
    periods: it grows with the time span, not with the row count."""
    seen = events.select(by, F.date_trunc(period, time_col).alias("period_start")).distinct()
    span = seen.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    periods = span.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {period.upper()}"))).alias("period_start"))
    groups = seen.select(by).distinct()
    grid = groups.crossJoin(F.broadcast(periods))  # periods: one row per hour of the span
    return grid.join(seen, [by, "period_start"], "left_anti")


def field_missing_rate(events: DataFrame, fields: list[str], by: str = "eventVersion") -> DataFrame:
    """Share of rows missing each field (absent or JSON null), per version."""
    aggs = [F.count(F.lit(1)).alias("events")]
    aggs += [F.count_if(~J.is_present(F.col("doc"), f)).alias(f"m_{i}") for i, f in enumerate(fields)]
    wide = events.groupBy(by).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{i}").alias("missing"))
                      for i, f in enumerate(fields)])
    return (wide.select(by, "events", F.explode(cells).alias("c"))
            .select(by, "c.field", "events", "c.missing",
                    (F.col("c.missing") / F.col("events")).alias("rate")))


def monthly_flow(events: DataFrame) -> DataFrame:
    """Active, new, retained, returned and lost users per month.

    ``events`` has ``userID`` and ``client_time``. Each user becomes one sorted
    list of active months, however many events they sent. ``lost`` users are
    absent from the next month; it is null for the latest month."""
    number = F.year("client_time") * 12 + F.month("client_time") - 1
    users = (events.select("userID", number.alias("m")).distinct()
             .groupBy("userID").agg(F.sort_array(F.collect_list("m")).alias("months")))  # one entry per month at most
    m, months = F.col("m"), F.col("months")
    first, before, after = m == months[0], F.array_contains(months, m - 1), F.array_contains(months, m + 1)
    flow = (users.select("months", F.explode("months").alias("m")).groupBy("m")
            .agg(F.count("*").alias("active"), F.count_if(first).alias("new_users"), F.count_if(before).alias("retained"),
                 F.count_if(~first & ~before).alias("returned"), F.count_if(~after).alias("lost")))
    latest = F.max("m").over(Window.partitionBy())  # one row per month
    return flow.select(F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                       "active", "new_users", "retained", "returned", F.when(m < latest, F.col("lost")).alias("lost"))
