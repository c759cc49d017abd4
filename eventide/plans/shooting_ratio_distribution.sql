-- Career goals per shot of players with at least five goals, in steps of 1/50.
WITH p AS (SELECT player_id, sum(shots) AS shots, sum(goals) AS goals FROM skater_games GROUP BY player_id)
SELECT CAST(floor(goals * 50.0 / shots) / 50 AS DOUBLE) AS ratio, count(*) AS players
FROM p WHERE goals >= 5 AND shots > 0 GROUP BY 1
