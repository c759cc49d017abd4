-- Weighted household counts and mean net worth, all and affluent.
SELECT 'all' AS subset, count(*) AS rows, CAST(floor(sum(WGT)) AS BIGINT) AS households,
       CAST(floor(sum(WGT * greatest(NETWORTH, 0)) / sum(WGT)) AS BIGINT) AS mean_networth
FROM households
UNION ALL
SELECT 'affluent', count(*), CAST(floor(sum(WGT)) AS BIGINT),
       CAST(floor(sum(WGT * greatest(NETWORTH, 0)) / sum(WGT)) AS BIGINT)
FROM households WHERE greatest(NETWORTH, 0) >= 1000000
