-- Smallest net worth whose cumulative survey weight reaches q of the total.
WITH v AS (SELECT greatest(NETWORTH, 0) AS nw, sum(WGT) AS w FROM households WHERE WGT > 0 GROUP BY 1),
c AS (SELECT nw, sum(w) OVER (ORDER BY nw) AS cum, sum(w) OVER () AS total FROM v),
q AS (SELECT unnest([0.5, 0.99, 0.999]) AS q)
SELECT q.q, min(c.nw) AS value FROM q JOIN c ON c.cum >= q.q * c.total - 1e-9 * c.total GROUP BY q.q
