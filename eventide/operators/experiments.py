"""Experiment analysis for a staged app release.

Users are split by when they updated; metrics are reduced to one row per
(user, day) before any join with the user groups, so heavy users cost one
row per day. Resampling and density estimation run as grouped aggregates.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions.distributions import student_t_quantile
from eventide.functions.stats import exact_quantiles
from eventide.operators.bootstrap import replicate_sums


def _ts(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def user_update_times(events: DataFrame, update_type: str = "Update") -> DataFrame:
    """First-seen and first-update time per user."""
    return events.groupBy("userID").agg(
        F.min("client_time").alias("first_seen"),
        F.min(F.when(F.col("eventType") == update_type, F.col("client_time"))).alias("update_time"))


def rollout_groups(events: DataFrame, release: dt.datetime, window_days: int = 7) -> DataFrame:
    """Test: updated within ``window_days`` of the release; Control: never
    updated. New users and other updaters are excluded."""
    rel, end = _ts(release), _ts(release + dt.timedelta(days=window_days))
    users = user_update_times(events).where(F.col("first_seen") < rel)
    group = (F.when(F.col("update_time").isNull(), F.lit("Control"))
             .when((F.col("update_time") >= rel) & (F.col("update_time") < end), F.lit("Test")))
    return (users.withColumn("group", group).where(F.col("group").isNotNull())
            .select("userID", "group", "first_seen", "update_time"))


def user_days(events: DataFrame, sessions_type: str = "SessionStart") -> DataFrame:
    """One row per (user, day) with that day's session starts."""
    return events.groupBy("userID", F.to_date("client_time").alias("day")).agg(
        F.count_if(F.col("eventType") == sessions_type).alias("sessions"))


def adoption_rate(events: DataFrame, release: dt.datetime) -> DataFrame:
    """Per day since the release: active users and those already updated."""
    upd = user_update_times(events).select("userID", "update_time")
    days = events.select("userID", F.to_date("client_time").alias("day")).distinct()
    start = F.lit(release.date().isoformat()).cast("date")
    end_of_day = F.to_timestamp(F.date_add("day", 1))
    return (days.where(F.col("day") >= start).join(upd, "userID", "left")
            .groupBy("day").agg(F.count(F.lit(1)).alias("active"),
                                F.count_if(F.col("update_time").isNotNull() & (F.col("update_time") < end_of_day))
                                .alias("updated"))
            .withColumn("rate", F.col("updated") / F.col("active")))


def most_frequent(values: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent non-null value per key, ties to the smallest value."""
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
                                   .alias("_m")).select(key, F.col("_m._v").alias(value))


def group_balance(groups: DataFrame, covariates: dict[str, DataFrame], key: str = "userID") -> DataFrame:
    """Distribution of each covariate per group with the Pearson chi-square
    statistic of the value-by-group table. ``covariates`` maps a name to
    a (key, value) frame of one value per user; users without one get 'none'."""
    parts = []
    for name, vals in covariates.items():
        cov = groups.select(key, "group").join(vals.withColumnRenamed(vals.columns[1], "value"), key, "left")
        parts.append(cov.select(F.lit(name).alias("covariate"), F.coalesce("value", F.lit("none")).alias("value"),
                                "group"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("covariate", "value", "group").agg(F.count(F.lit(1)).alias("users"))
    # the contingency table is values x groups per covariate: small
    cells = (counts.select("covariate", "value").distinct()
             .join(counts.select("covariate", "group").distinct(), "covariate")
             .join(counts, ["covariate", "value", "group"], "left")
             .withColumn("users", F.coalesce("users", F.lit(0))))
    by_cov = Window.partitionBy("covariate")
    row_t = F.sum("users").over(Window.partitionBy("covariate", "value"))
    col_t = F.sum("users").over(Window.partitionBy("covariate", "group"))
    total = F.sum("users").over(by_cov)
    expected = row_t * col_t / total
    cells = cells.withColumn("_e", expected).withColumn("_gt", col_t)
    chi = cells.withColumn("_c", F.when(F.col("_e") > 0, (F.col("users") - F.col("_e")) ** 2 / F.col("_e")))
    chi = chi.withColumn("chi_square", F.sum("_c").over(by_cov))
    return (chi.where(F.col("users") > 0)
            .select("covariate", "value", "group", F.col("users").cast("bigint").alias("users"),
                    (F.col("users") / F.col("_gt")).alias("share"), "chi_square"))


def daily_group_metric(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Active users, session starts and sessions per active user, per day
    and group."""
    return (user_days(events).join(groups.select("userID", "group"), "userID")
            .groupBy("day", "group").agg(F.count(F.lit(1)).alias("active"),
                                         F.sum("sessions").alias("sessions"))
            .withColumn("metric", F.col("sessions") / F.col("active")))


def pre_post_totals(events: DataFrame, groups: DataFrame, release: dt.datetime, days: int = 14,
                    sessions_type: str = "SessionStart") -> DataFrame:
    """Session starts per rollout user in the ``days`` before and after the
    release; zero when there are none."""
    rel = _ts(release)
    lo, hi = _ts(release - dt.timedelta(days=days)), _ts(release + dt.timedelta(days=days))
    t = F.col("client_time")
    s = F.col("eventType") == sessions_type
    per_user = (events.where(s & (t >= lo) & (t < hi)).groupBy("userID")
                .agg(F.count_if(t < rel).alias("_pre"), F.count_if(t >= rel).alias("_post")))
    return (groups.select("userID", "group").join(per_user, "userID", "left")
            .select("userID", "group", F.coalesce("_pre", F.lit(0)).cast("double").alias("priorval"),
                    F.coalesce("_post", F.lit(0)).cast("double").alias("postval")))


def causal_impact(series: DataFrame, pre: tuple[dt.date, dt.date], post: tuple[dt.date, dt.date],
                  day: str = "day", test: str = "test", control: str = "control") -> DataFrame:
    """Counterfactual for the test series from the control series:
    OLS on pre days, summed effect over post days with a t interval."""
    d, x, y = F.col(day), F.col(control), F.col(test)
    in_pre = d.between(F.lit(pre[0]), F.lit(pre[1]))
    in_post = d.between(F.lit(post[0]), F.lit(post[1]))
    s = series.agg(
        F.count_if(in_pre).alias("n"), F.count_if(in_post).alias("m"),
        F.regr_slope(F.when(in_pre, y), F.when(in_pre, x)).alias("slope"),
        F.regr_intercept(F.when(in_pre, y), F.when(in_pre, x)).alias("intercept"),
        F.regr_sxx(F.when(in_pre, y), F.when(in_pre, x)).alias("sxx"),
        F.regr_syy(F.when(in_pre, y), F.when(in_pre, x)).alias("syy"),
        F.regr_sxy(F.when(in_pre, y), F.when(in_pre, x)).alias("sxy"),
        F.avg(F.when(in_pre, x)).alias("xbar"),
        F.sum(F.when(in_post, x)).alias("sx_post"), F.sum(F.when(in_post, y)).alias("sy_post")).first()
    n, m = int(s["n"]), int(s["m"])
    spark = series.sparkSession
    schema = ("pre_days bigint, post_days bigint, intercept double, slope double, actual_sum double, "
              "predicted_sum double, effect_sum double, effect_lower double, effect_upper double, "
              "relative_effect double")
    if n < 3 or m < 1 or not s["sxx"]:
        return spark.createDataFrame([(n, m, None, None, None, None, None, None, None, None)], schema)
    a, b = float(s["intercept"]), float(s["slope"])
    predicted = a * m + b * float(s["sx_post"])
    actual = float(s["sy_post"])
    effect = actual - predicted
    sse = float(s["syy"]) - b * float(s["sxy"])
    s2 = max(sse, 0.0) / (n - 2)
    spread = float(s["sx_post"]) - m * float(s["xbar"])
    var = s2 * (m + m * m / n + spread * spread / float(s["sxx"]))
    half = student_t_quantile(0.975, n - 2) * math.sqrt(var)
    rel = effect / predicted if predicted else None
    return spark.createDataFrame([(n, m, a, b, actual, predicted, effect, effect - half, effect + half, rel)], schema)


def ratio_effect(test: str, control: str) -> list[Column]:
    """mean(post)/mean(prior) of two groups from their sums, and the relative difference in percent."""
    ratio_test, ratio_control = (F.try_divide(F.col(f"{g}_post"), F.col(f"{g}_prior")) for g in (test, control))
    return [ratio_test.alias("ratio_test"), ratio_control.alias("ratio_control"),
            F.try_divide(100 * (ratio_test - ratio_control), ratio_control).alias("effect")]


def _group_values(test: str, control: str) -> dict[str, Column]:
    return {f"{g}_{n}": F.when(F.col("group") == g, F.col(c)).otherwise(0.0) for g in (test, control)
            for n, c in (("post", "postval"), ("prior", "priorval"))}


def group_ratios(users: DataFrame, test: str = "Test", control: str = "Control") -> DataFrame:
    """ratio = mean(post)/mean(prior) per group and the relative difference
    of Test against Control in percent."""
    sums = users.agg(*[F.sum(v).alias(n) for n, v in _group_values(test, control).items()])
    return sums.select(*ratio_effect(test, control))


def bootstrap_effect(users: DataFrame, key: str = "userID", replicates: int = 1000, seed: int = 42,
                     probs: tuple[float, float] = (0.025, 0.975), test: str = "Test", control: str = "Control") -> DataFrame:
    """Percentile interval of the diff-in-diff effect, resampling users."""
    values = _group_values(test, control)
    rows = users.select(key, *[F.coalesce(v, F.lit(0.0)).alias(n) for n, v in values.items()])
    effects = replicate_sums(rows, key, list(values), replicates, seed).select(*ratio_effect(test, control))
    interval = effects.agg(F.percentile("effect", F.array(*[F.lit(p) for p in probs])).alias("_q"))  # one value per replicate
    estimate = group_ratios(users, test, control).select("effect")
    return (estimate.crossJoin(interval)  # two one-row frames
            .select(F.col("effect").alias("estimate"), F.col("_q")[0].alias("lower"),
                    F.col("_q")[1].alias("upper"), F.lit(replicates).cast("bigint").alias("replicates")))


def kernel_density(values: DataFrame, value: str, by: str = "group", points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` points
    spanning three bandwidths past the data. Values are reduced to
    counts per distinct value first, so the grid join is points x distinct
    values per group."""
    x = F.col(value).cast("double")
    stats = (values.groupBy(by).agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi"))
             .join(exact_quantiles(values, [by], value, [0.25, 0.75]).withColumnRenamed("q", "_q"), by)
             .where((F.col("n") >= 2) & (F.col("sd") > 0)))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    base = F.lit(0.9) * F.pow(F.col("n"), F.lit(-0.2))
    h = base * F.least(F.col("sd"), iqr / 1.34)
    stats = stats.withColumn("h", F.when(h > 0, h).otherwise(base * F.col("sd")))
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)
    grid = (stats.select(by, "n", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                         "lo", step.alias("_step"))
            .withColumn("x", F.col("lo") - 3 * F.col("h") + (F.col("point") - 1) * F.col("_step")))
    counts = values.groupBy(by, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("_v")) / F.col("h")
    pdf = F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    return (grid.join(counts, by)
            .groupBy(by, "point", "x").agg((F.sum(F.col("_c") * pdf) / F.first("n")).alias("density"))
            .select(by, F.col("point").cast("bigint").alias("point"), "x", "density"))
