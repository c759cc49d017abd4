-- Least-squares line of goals on shots per player.
WITH s AS (SELECT DISTINCT * FROM skater_games WHERE shots IS NOT NULL AND goals IS NOT NULL),
g AS (SELECT player_id, count(*) AS n, regr_slope(goals, shots) AS slope,
             regr_intercept(goals, shots) AS icept, avg(goals) AS mean_goals
      FROM s GROUP BY player_id)
SELECT player_id,
       CAST(CASE WHEN n = 1 THEN 0 WHEN slope IS NULL OR isnan(slope) THEN mean_goals ELSE icept END AS DOUBLE) AS p0,
       CAST(CASE WHEN n = 1 OR slope IS NULL OR isnan(slope) THEN 0 ELSE slope END AS DOUBLE) AS p1
FROM g
