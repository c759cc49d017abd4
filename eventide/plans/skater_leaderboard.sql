-- Top five goal scorers over distinct stat lines.
WITH s AS (SELECT DISTINCT * FROM skater_games),
p AS (SELECT player_id, count(DISTINCT game_id) AS games, sum(goals) AS goals FROM s GROUP BY player_id)
SELECT p.player_id, pl.firstName, pl.lastName, p.games, CAST(p.goals AS BIGINT) AS goals
FROM p JOIN players pl USING (player_id)
ORDER BY p.goals DESC, p.player_id LIMIT 5
