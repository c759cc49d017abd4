-- Distinct user-title pairs with the user's number of distinct titles.
WITH p AS (SELECT DISTINCT user_id, title_id FROM owned_titles)
SELECT user_id, title_id, count(*) OVER (PARTITION BY user_id) AS titles_owned FROM p
