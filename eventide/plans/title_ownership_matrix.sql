-- Wide 0/1 ownership of titles 1-10 per user, with title 11 as the label.
SELECT user_id,
  CAST(max(title_id = 1) AS INTEGER) AS G1, CAST(max(title_id = 2) AS INTEGER) AS G2,
  CAST(max(title_id = 3) AS INTEGER) AS G3, CAST(max(title_id = 4) AS INTEGER) AS G4,
  CAST(max(title_id = 5) AS INTEGER) AS G5, CAST(max(title_id = 6) AS INTEGER) AS G6,
  CAST(max(title_id = 7) AS INTEGER) AS G7, CAST(max(title_id = 8) AS INTEGER) AS G8,
  CAST(max(title_id = 9) AS INTEGER) AS G9, CAST(max(title_id = 10) AS INTEGER) AS G10,
  CAST(max(title_id = 11) AS INTEGER) AS label
FROM owned_titles GROUP BY user_id
