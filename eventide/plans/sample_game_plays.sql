-- Every play of the games whose id ends in 1 (mod 10).
SELECT play_id, game_id, event, description FROM game_plays WHERE game_id % 10 = 1
