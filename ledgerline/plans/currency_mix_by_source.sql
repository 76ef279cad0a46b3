WITH c AS (
  SELECT SOURCE_SYSTEM, CURRENCY_CODE, count(*) AS n, CAST(sum(AMOUNT_USD) AS DECIMAL(28, 2)) AS amount_usd
  FROM gold_fx GROUP BY 1, 2
), t AS (SELECT SOURCE_SYSTEM, sum(n) AS total_rows, sum(amount_usd) AS total_usd FROM c GROUP BY 1)
SELECT c.SOURCE_SYSTEM, c.CURRENCY_CODE, c.n AS "rows", CAST(c.n AS DOUBLE) / t.total_rows AS row_share, c.amount_usd,
       CASE WHEN t.total_usd <> 0 THEN CAST(c.amount_usd AS DOUBLE) / CAST(t.total_usd AS DOUBLE) END AS usd_share
FROM c JOIN t ON t.SOURCE_SYSTEM = c.SOURCE_SYSTEM
