"""Player behaviour: archetypes, reasons to quit, and first purchases to come.

All three start from one row per user, so an account with very many events
costs no more than any other after the first aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.hashing import uniform
from eventide.operators import models as M
from eventide.session import cut_lineage, ship_package

SEED_ROWS = 4_000


# ---- archetypes ----

def count_types(events: DataFrame, types: Sequence[str]) -> DataFrame:
    """Events per user and type; users without any of the types are left out."""
    counted = events.where(F.col("eventType").isin(*types)).groupBy("userID")
    return counted.agg(*[F.count_if(F.col("eventType") == t).alias(t) for t in types])


def gaps(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to the centres, each less the squared length of the row."""
    return (centres ** 2).sum(-1) - 2 * x @ centres.T


def spread_centres(rows: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """``k`` of the rows, each drawn by its squared distance to those before (k-means++)."""
    found, far = [], np.ones(len(rows))
    for _ in range(k):
        chance = weights * far
        chance = chance if chance.sum() > 0 else weights
        found.append(rows[random.choice(len(rows), p=chance / chance.sum())])
        gap = ((rows - found[-1]) ** 2).sum(1)
        far = gap if len(found) == 1 else np.minimum(far, gap)
    return np.array(found)


def best_centres(rows: DataFrame, cols: list[str], weight: str, k: int, starts: int, seed: int, steps: int = 200) -> np.ndarray:
    """The centres with the least squared distances of several k-means runs.

    All runs advance together: one pass over the rows is a step of each run that
    still changes. Starting centres come from ``SEED_ROWS`` random rows; the
    steps use every row. Each partition returns one small array of sums."""
    ship_package(rows.sparkSession)
    drawn = (rows.select(*cols, weight).orderBy(uniform(F.concat_ws("|", *cols), seed), *cols).limit(SEED_ROWS)
             .toPandas().to_numpy(float))
    random = np.random.default_rng(seed)
    centres = np.array([spread_centres(drawn[:, :-1], drawn[:, -1], k, random) for _ in range(starts)])
    costs, moving, width = np.full(starts, np.inf), np.arange(starts), len(cols)
    for _ in range(steps):
        now = centres[moving]

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, cost = np.zeros((len(now) * k, width + 1)), np.zeros(len(now))
            for batch in batches:
                x, w = batch[cols].to_numpy(float), batch[weight].to_numpy(float)
                gap = gaps(x, now.reshape(-1, width)).reshape(len(x), len(now), k)
                member = (gap.argmin(2)[:, :, None] == np.arange(k)) * w[:, None, None]
                total += member.reshape(len(x), -1).T @ np.column_stack((x, np.ones(len(x))))
                cost += w @ (gap.min(2) + (x ** 2).sum(1)[:, None])
            yield pd.DataFrame({"total": [total.tobytes()], "cost": [cost.tobytes()]})

        parts = rows.select(*cols, weight).mapInPandas(add, "total binary, cost binary").toPandas()
        total = sum(np.frombuffer(t) for t in parts["total"]).reshape(len(now), k, width + 1)
        costs[moving] = sum(np.frombuffer(c) for c in parts["cost"])
        size = total[:, :, -1:]
        centres[moving] = np.where(size > 0, total[:, :, :-1] / np.maximum(size, 1), now)  # weights are counts
        moving = moving[(centres[moving] != now).any((1, 2))]
        if not len(moving):
            break
    return centres[costs.argmin()]


def archetypes(counts: DataFrame, types: Sequence[str], k: int = 7, starts: int = 12, seed: int = 42) -> DataFrame:
    """Add ``archetype`` (1 to ``k``, the largest group first) to users with counts.

    Behaviour is the logarithm of each count, standardised over the users.
    Equal behaviours are clustered once, weighted by their users, from several
    starts; the partition with the least squared distances is kept."""
    logs = counts.select("userID", *types, *[F.log1p(t).alias(f"x_{t}") for t in types])
    stats = logs.agg(*[f(f"x_{t}").alias(f"{n}_{t}") for t in types for n, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    kept = [t for t in types if (stats[f"s_{t}"] or 0) > 1e-12]
    behaviours = logs.groupBy(*types).agg(F.count("*").cast("double").alias("users"), F.min("userID").alias("first_user"))
    scaled = behaviours.select("*", *[((F.log1p(t) - stats[f"m_{t}"]) / stats[f"s_{t}"]).alias(f"x_{t}") for t in kept])
    if scaled.limit(k).count() < k or not kept:
        named = scaled.withColumn("prediction", F.struct(*types))
    else:
        cols = [f"x_{t}" for t in kept]
        rows = cut_lineage(scaled, "behaviours")
        centres = best_centres(rows, cols, "users", k, starts, seed)

        def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(prediction=gaps(batch[cols].to_numpy(float), centres).argmin(1))

        named = rows.mapInPandas(label, StructType([*rows.schema.fields, StructField("prediction", LongType())]))
    order = Window.orderBy(F.desc("size"), "first_user")  # one row per archetype
    sizes = named.groupBy("prediction").agg(F.sum("users").alias("size"), F.min("first_user").alias("first_user"))
    numbers = sizes.select("prediction", F.row_number().over(order).alias("archetype"))
    groups = named.select(*types, "prediction").join(F.broadcast(numbers), "prediction").drop("prediction")
    return counts.join(groups, list(types))


def describe_archetypes(users: DataFrame, types: Sequence[str]) -> DataFrame:
    """Users and mean events per type of each archetype."""
    return users.groupBy("archetype").agg(F.count("*").alias("users"), *[F.avg(t).alias(t) for t in types])


# ---- odds ratios ----

def logistic_inference(rows: DataFrame, label: str, factors: Sequence[str], steps: int = 40) -> DataFrame:
    """Maximum-likelihood logistic regression with 95% intervals.

    One row per factor and the intercept: ``factor``, ``coefficient``,
    ``odds_ratio``, ``lower``, ``upper``. Newton steps on factors scaled to unit
    deviation; each is one aggregate of score and information (a matrix of the
    number of factors). Where no unique finite maximum exists the numbers are null."""
    p, x = len(factors) + 1, [F.lit(1.0), *[F.col(f"z{i}") for i in range(len(factors))]]
    stats = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(factors) for n, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(p - 1)], float)
    scale = np.array([stats[f"s{i}"] or 0.0 for i in range(p - 1)], float)
    table = [(name, None, None, None, None) for name in ("intercept", *factors)]
    if scale.all():
        z = rows.select(F.col(label).cast("double").alias("y"), *[
            ((F.col(c) - float(mean[i])) / float(scale[i])).alias(f"z{i}") for i, c in enumerate(factors)]).cache()
        beta = np.zeros(p)
        for _ in range(steps):
            score, information = _score_and_information(z, x, beta)
            if np.linalg.cond(information) > 1e12 or np.abs(beta).max() > 30:
                break
            step = np.linalg.solve(information, score)
            beta = beta + step
            if np.abs(step).max() < 1e-10:
                back = np.eye(p)  # from scaled factors to the given ones
                back[1:, 1:] /= scale[:, None]
                back[0, 1:] = -mean / scale
                coefficient = back @ beta
                error = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
                bounds = np.exp(np.stack([coefficient, coefficient - 1.96 * error, coefficient + 1.96 * error], 1))
                table = [(name, float(c), *map(float, b)) for name, c, b in zip(("intercept", *factors), coefficient, bounds)]
                break
        z.unpersist()
    return rows.sparkSession.createDataFrame(table, "factor string, coefficient double, odds_ratio double, lower double, upper double")


def _score_and_information(z: DataFrame, x: list[Column], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = len(x)
    q = 1 / (1 + F.exp(-sum(c * float(b) for c, b in zip(x, beta))))
    fitted = z.withColumn("q", q)
    upper = [(i, j) for i in range(p) for j in range(i, p)]
    row = fitted.agg(*[F.sum((F.col("y") - F.col("q")) * c) for c in x],
                     *[F.sum(F.col("q") * (1 - F.col("q")) * x[i] * x[j]) for i, j in upper]).first()
    information = np.zeros((p, p))
    for (i, j), value in zip(upper, row[p:]):
        information[i, j] = information[j, i] = value
    return np.array(row[:p], float), information


def first_week(events: DataFrame, week_days: int = 7, watch_days: int = 14) -> DataFrame:
    """Experiences of each user's first week, and whether they quit after it.

    ``events`` has ``userID``, ``client_time``, ``eventType`` and ``deaths``.
    Users are watched for ``watch_days``; later joiners are left out. ``quit``
    is 1 without an event from the end of the first week to that of the watch."""
    def days(n: int) -> Column:
        return F.make_dt_interval(F.lit(n))

    latest = events.agg(F.max("client_time").alias("t")).first()["t"]
    users = events.groupBy("userID").agg(F.min("client_time").alias("first_seen"))
    watched = users.where(F.col("first_seen") + days(watch_days) <= F.lit(latest))
    since = events.join(watched, "userID").where(F.col("client_time") < F.col("first_seen") + days(watch_days))
    early = F.col("client_time") < F.col("first_seen") + days(week_days)
    ended = early & (F.col("eventType") == "MatchEnd")
    totals = since.groupBy("userID").agg(
        F.count_if(early).alias("n"), F.count_if(ended).cast("double").alias("matches"),
        F.sum(F.when(ended, F.coalesce("deaths", F.lit(0))).otherwise(0)).alias("died"),
        F.max((early & (F.col("eventType") == "Purchase")).cast("double")).alias("paid"), F.count_if(~early).alias("later"))
    return totals.select("userID", F.log("n").alias("events"), "matches",
                         F.when(F.col("matches") > 0, F.col("died") / F.col("matches")).otherwise(0.0).alias("deaths"),
                         "paid", (F.col("later") == 0).cast("int").alias("quit"))


# ---- first purchases ----

def buying_signals(events: DataFrame, cutoff: Column) -> DataFrame:
    """What users without a purchase did before ``cutoff``: one row of numbers each."""
    past = events.where(F.col("client_time") < cutoff)
    age = F.date_diff(cutoff, "client_time")
    kinds = {"matches": ("MatchEnd",), "logins": ("Login", "SessionStart", "Session"), "fights": ("Kill", "Death")}
    seen = past.groupBy("userID").agg(
        F.log1p(F.count("*")).alias("events"), F.log1p(F.count_if(age <= 2)).alias("recent"), F.min(age).alias("idle_days"),
        F.log1p(F.count_distinct(F.to_date("client_time"))).alias("active_days"),
        *[F.log1p(F.count_if(F.col("eventType").isin(*t))).alias(n) for n, t in kinds.items()],
        F.count_if(F.col("eventType") == "Purchase").alias("bought"))
    return seen.where("bought = 0").drop("bought")


SIGNALS = ["events", "recent", "idle_days", "active_days", "matches", "logins", "fights"]


def buyers_between(events: DataFrame, start: Column, days: int) -> DataFrame:
    inside = (F.col("client_time") >= start) & (F.col("client_time") < start + F.make_dt_interval(F.lit(days)))
    return events.where(inside & (F.col("eventType") == "Purchase")).select("userID").distinct().withColumn("purchased", F.lit(1))


def first_purchase_chances(events: DataFrame, cutoff: str, days: int = 7, lessons: int = 4) -> DataFrame:
    """``userID``, ``probability`` and ``purchased`` of users without a purchase at ``cutoff``.

    The model learns from ``lessons`` earlier days whose following ``days`` ended
    by the cutoff: what users had done by then, and who bought next. Events from
    the cutoff on only serve ``purchased``."""
    def at(back: int) -> Column:
        return F.lit(cutoff).cast("timestamp") - F.make_dt_interval(F.lit(back))

    past = events.where(F.col("client_time") < at(0))

    def labelled(source: DataFrame, back: int) -> DataFrame:
        signals = buying_signals(source, at(back))
        return signals.join(buyers_between(source, at(back), days), "userID", "left").fillna(0, ["purchased"])

    lesson = labelled(past, days)
    for more in range(1, lessons):
        lesson = lesson.unionByName(labelled(past, days + more))
    lesson = lesson.cache()
    now = labelled(events, 0)
    counts = lesson.agg(F.count("*").alias("n"), F.sum("purchased").alias("k")).first()
    if not counts["k"] or counts["k"] == counts["n"]:  # nothing to tell apart: everyone has the same chance
        return now.select("userID", F.lit((counts["k"] or 0) / max(counts["n"], 1)).cast("double").alias("probability"), "purchased")
    model = M.fit_logistic(lesson, "purchased", SIGNALS, reg=0.01, standardize=True)
    lesson.unpersist()
    return M.probability_of_one(model.transform(M.assemble(now, SIGNALS))).select("userID", "probability", "purchased")
