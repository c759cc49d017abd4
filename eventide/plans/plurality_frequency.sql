-- Count and share of each plurality value.
SELECT plurality, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM births WHERE plurality IS NOT NULL GROUP BY plurality
