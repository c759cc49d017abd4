-- Asset holdings as shares of total assets.
SELECT Y1,
  CASE WHEN FIN + NFIN <> 0 THEN LIQ / (FIN + NFIN) END AS LIQ, CASE WHEN FIN + NFIN <> 0 THEN CDS / (FIN + NFIN) END AS CDS,
  CASE WHEN FIN + NFIN <> 0 THEN NMMF / (FIN + NFIN) END AS NMMF, CASE WHEN FIN + NFIN <> 0 THEN STOCKS / (FIN + NFIN) END AS STOCKS,
  CASE WHEN FIN + NFIN <> 0 THEN BOND / (FIN + NFIN) END AS BOND, CASE WHEN FIN + NFIN <> 0 THEN RETQLIQ / (FIN + NFIN) END AS RETQLIQ,
  CASE WHEN FIN + NFIN <> 0 THEN SAVBND / (FIN + NFIN) END AS SAVBND, CASE WHEN FIN + NFIN <> 0 THEN CASHLI / (FIN + NFIN) END AS CASHLI,
  CASE WHEN FIN + NFIN <> 0 THEN OTHMA / (FIN + NFIN) END AS OTHMA, CASE WHEN FIN + NFIN <> 0 THEN OTHFIN / (FIN + NFIN) END AS OTHFIN,
  CASE WHEN FIN + NFIN <> 0 THEN VEHIC / (FIN + NFIN) END AS VEHIC, CASE WHEN FIN + NFIN <> 0 THEN HOUSES / (FIN + NFIN) END AS HOUSES,
  CASE WHEN FIN + NFIN <> 0 THEN ORESRE / (FIN + NFIN) END AS ORESRE, CASE WHEN FIN + NFIN <> 0 THEN NNRESRE / (FIN + NFIN) END AS NNRESRE,
  CASE WHEN FIN + NFIN <> 0 THEN BUS / (FIN + NFIN) END AS BUS, CASE WHEN FIN + NFIN <> 0 THEN OTHNFIN / (FIN + NFIN) END AS OTHNFIN,
  CASE WHEN FIN + NFIN <> 0 THEN PREPAID / (FIN + NFIN) END AS PREPAID
FROM households
