"""Jobs on how players behave, from the tracking topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import event_tables as T
from eventide.operators import kpis as K
from eventide.operators import players as P
from eventide.plans import tracking
from eventide.session import cut_lineage, new_run_folder

TYPES = ("Session", "Login", "MatchStart", "MatchEnd", "SessionStart", "SessionEnd", "Purchase", "Kill", "Death", "Update")
FACTORS = ("events", "matches", "deaths", "paid")


def player_events(spark: SparkSession, folder: str) -> DataFrame:
    """One narrow row per distinct payload, stored, as the jobs here read it repeatedly."""
    events = K.usable_events(tracking.event_fields(spark, folder))
    deaths = F.when(F.col("eventType") == "MatchEnd", T.typed_value(F.col("doc"), "deaths", "bigint"))
    narrow = events.select("userID", "client_time", "eventType", deaths.alias("deaths"), K.payload_key(F.col("message")).alias("key"))
    return cut_lineage(narrow.dropDuplicates(["key"]).drop("key"), "player-events")


def player_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Seven kinds of players by what they do; a description of each is stored beside."""
    users = P.archetypes(P.count_types(player_events(spark, folder), TYPES), TYPES)
    root = new_run_folder(spark, "archetypes")
    users.write.parquet(os.path.join(root, "users"))
    stored = spark.read.schema(users.schema).parquet(os.path.join(root, "users"))
    P.describe_archetypes(stored, TYPES).write.parquet(os.path.join(root, "descriptions"))
    return stored.select("userID", "archetype")


def quit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How the odds of quitting change with what players met in their first week."""
    users = cut_lineage(P.first_week(player_events(spark, folder)), "first-weeks")
    totals = users.agg(F.count("*").alias("users"), F.coalesce(F.sum("quit"), F.lit(0)).alias("quitters")).first()
    return P.logistic_inference(users, "quit", FACTORS).select("*", *[F.lit(totals[c]).cast("long").alias(c) for c in ("users", "quitters")])


def likely_purchasers(spark: SparkSession, folder: str, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """The chance that players without a purchase make their first one in the coming week."""
    return P.first_purchase_chances(player_events(spark, folder), cutoff)
