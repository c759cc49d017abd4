"""Hockey statistics jobs over ``skater_games``, ``players``, ``games`` and
``game_plays``: leaderboards, rates per period, shooting ratios, per-player
and pooled regressions, columnar export, play encodings, per-game play
features and a playoff classifier."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.hashing import stable_hash
from eventide.operators import models as M
from eventide.operators import prep as P
from eventide.operators.features import synthesize_features
from eventide.session import new_run_folder, use_utc
from eventide.sources.sinks import write_csv, write_parquet
from eventide.sources.tables import read_csv, read_table, query

SKATER_FEATURES = ["shots", "hits", "assists", "penaltyMinutes", "timeOnIce", "takeaways"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def skater_lines(spark, folder, distinct=True):
    s = table(spark, folder, "skater_games")
    return s.distinct() if distinct else s


def skater_leaderboard(spark, folder, k=5):
    per_player = (skater_lines(spark, folder).groupBy("player_id")
                  .agg(F.count_distinct("game_id").alias("games"), F.sum("goals").alias("goals")))
    players = table(spark, folder, "players").select("player_id", "firstName", "lastName")
    top = per_player.join(players, "player_id").orderBy(F.col("goals").desc(), F.col("player_id")).limit(k)
    return top.select("player_id", "firstName", "lastName", "games", "goals")


def skater_stats_to_parquet(spark, folder):
    """Write the table as Parquet and as CSV with a header, read the CSV back
    with inferred types and cast to the stored types."""
    src = table(spark, folder, "skater_games")
    root = new_run_folder(spark, "skater-export")
    write_parquet(src, os.path.join(root, "parquet"))
    write_csv(src, os.path.join(root, "csv"), header=True)
    back = read_csv(spark, os.path.join(root, "csv"), header=True)
    types = dict(src.dtypes)
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in src.columns])


def season_period(game_id: F.Column) -> F.Column:
    """First day of the month built from digits 1-4 (year) and 5-6 (month) of a game id."""
    text = game_id.cast("string")
    return F.make_date(F.substring(text, 1, 4).cast("int"), F.substring(text, 5, 2).cast("int"), F.lit(1))


def goals_per_game_by_period(spark, folder):
    s = skater_lines(spark, folder, distinct=False)
    return (s.groupBy(season_period(F.col("game_id")).alias("period"))
            .agg((F.sum("goals").cast("double") / F.count_distinct("game_id")).alias("goals_per_game")))


def shooting_ratio_distribution(spark, folder, min_goals=5, steps=50):
    s = skater_lines(spark, folder, distinct=False)
    per = s.groupBy("player_id").agg(F.sum("shots").alias("shots"), F.sum("goals").alias("goals"))
    per = per.where((F.col("goals") >= min_goals) & (F.col("shots") > 0))
    ratio = (F.floor(F.col("goals") * steps / F.col("shots")) / steps).cast("double")
    return per.groupBy(ratio.alias("ratio")).agg(F.count(F.lit(1)).alias("players"))


def player_goal_lines(spark, folder):
    """Least-squares line of goals on shots per player as aggregates (no UDF):
    one line gives (0, 0); constant shots give (mean goals, 0)."""
    s = skater_lines(spark, folder).where(F.col("shots").isNotNull() & F.col("goals").isNotNull())
    g = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("goals", "shots").alias("slope"),
        F.regr_intercept("goals", "shots").alias("icept"), F.avg("goals").alias("mean_goals"))
    p0 = F.when(F.col("n") == 1, F.lit(0.0)).when(F.col("slope").isNull(), F.col("mean_goals")).otherwise(F.col("icept"))
    p1 = F.when((F.col("n") == 1) | F.col("slope").isNull(), F.lit(0.0)).otherwise(F.col("slope"))
    return g.select("player_id", p0.cast("double").alias("p0"), p1.cast("double").alias("p1"))


def skater_goals_regression(spark, folder):
    s = skater_lines(spark, folder).dropna(subset=["goals"] + SKATER_FEATURES)
    return M.linear_table(s, "goals", SKATER_FEATURES)


def sample_game_plays(spark, folder):
    p = table(spark, folder, "game_plays")
    return P.sample_by_key(p, "game_id", 10, 1).select("play_id", "game_id", "event", "description")


def play_event_encoding(spark, folder, top=10):
    p = table(spark, folder, "game_plays")
    counts = p.where(F.col("event").isNotNull()).groupBy("event").count()
    top_events = [r["event"] for r in counts.orderBy(F.col("count").desc(), F.col("event")).limit(top).collect()]
    indicators = F.array(*[F.coalesce((F.col("event") == F.lit(e)).cast("int"), F.lit(0)) for e in top_events])
    other = F.when(F.col("event").isin(*top_events), F.lit(0)).otherwise(F.lit(1)) if top_events else F.lit(1)
    return p.select("play_id", stable_hash(F.col("event")).alias("event_hash"),
                    stable_hash(F.col("description")).alias("description_hash"),
                    indicators.alias("is_top"), other.cast("int").alias("is_other"))


def game_play_features(spark, folder):
    p = table(spark, folder, "game_plays")
    games = table(spark, folder, "games").select("game_id", "type")
    mode = (p.where(F.col("event").isNotNull()).groupBy("game_id", "event").count()
            .groupBy("game_id").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("event").alias("e")))
                                    .alias("_m")).select("game_id", F.col("_m.e").alias("mode_event")))
    agg = p.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.stddev_samp("x").alias("sd_x"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.count_distinct("event").alias("distinct_events"),
        F.count_if(F.col("event") == "Goal").alias("goals"), F.count_if(F.col("event") == "Shot").alias("shots"),
        F.count_if(F.col("event") == "Penalty").alias("penalties"),
        F.avg((F.col("periodType") == "OVERTIME").cast("double")).alias("overtime_share"))
    return (agg.join(mode, "game_id", "left").join(games, "game_id")
            .select("game_id", "plays", "mean_x", "mean_y", "sd_x", "min_x", "max_x", "distinct_events",
                    "mode_event", "goals", "shots", "penalties", "overtime_share",
                    (F.col("type") == "P").cast("int").alias("label")))


def synthesize_game_features(spark, folder):
    """Features of each game from all columns of its plays that describe the play."""
    skip = ("play_id", "secondaryType", "periodType", "dateTime", "rink_side")
    return synthesize_features(table(spark, folder, "game_plays"), "game_id", skip)


PLAY_FEATURES = ["plays", "mean_x", "mean_y", "sd_x", "min_x", "max_x", "distinct_events", "goals", "shots",
                 "penalties", "overtime_share"]


def playoff_game_classifier(spark, folder):
    f = game_play_features(spark, folder)
    f = f.select("game_id", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PLAY_FEATURES])
    train = f.where(F.pmod("game_id", F.lit(5)) != 0)
    test = f.where(F.pmod("game_id", F.lit(5)) == 0)
    model = M.fit_logistic(train, "label", PLAY_FEATURES, reg=0.01, l1=0.0, standardize=True)
    scored = model.transform(M.assemble(test, PLAY_FEATURES))
    return M.probability_of_one(scored).select("game_id", "probability")


SEASON_STANDINGS = """
WITH sides AS (
  SELECT season, home_team_id AS team_id, home_goals AS goals, away_goals AS against FROM games WHERE type = 'R'
  UNION ALL
  SELECT season, away_team_id, away_goals, home_goals FROM games WHERE type = 'R')
SELECT season, team_id, COUNT(*) AS played, SUM(CASE WHEN goals > against THEN 1 ELSE 0 END) AS wins,
       SUM(goals) AS goals_for, SUM(against) AS goals_against
FROM sides GROUP BY season, team_id
"""


def season_standings(spark, folder):
    """Regular-season standings of the teams, as SQL over named tables."""
    return query(spark, SEASON_STANDINGS, games=read_table(spark, folder, "games"))
