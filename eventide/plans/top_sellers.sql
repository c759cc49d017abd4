-- Ten titles with the most distinct owners.
SELECT CAST(row_number() OVER (ORDER BY owners DESC, title_id) AS INTEGER) AS rank, title_id, owners, purchases
FROM (SELECT title_id, count(DISTINCT user_id) AS owners, count(*) AS purchases FROM owned_titles GROUP BY title_id)
ORDER BY owners DESC, title_id LIMIT 10
