-- Goals per distinct game per period built from the game id digits.
SELECT make_date(CAST(substr(CAST(game_id AS VARCHAR), 1, 4) AS INTEGER),
                 CAST(substr(CAST(game_id AS VARCHAR), 5, 2) AS INTEGER), 1) AS period,
       CAST(sum(goals) AS DOUBLE) / count(DISTINCT game_id) AS goals_per_game
FROM skater_games GROUP BY 1
