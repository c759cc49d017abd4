-- AUC of the fixed twin score with ties counted half.
WITH s AS (SELECT CAST(plurality = 2 AS INTEGER) AS label,
                  round(1 / (1 + exp(-(8 - 0.9 * weight_pounds - 0.1 * gestation_weeks))), 6) AS score
           FROM births
           WHERE plurality IS NOT NULL AND weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL
             AND gestation_weeks <> 99),
c AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
r AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) - pos AS above FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(neg * (above + pos / 2.0)) / (sum(pos) * sum(neg)) AS auc
FROM r
