WITH r AS (
  SELECT s.*, (SELECT count(DISTINCT f.rate_to_usd) FROM fx_rates f
               WHERE f.currency_code = s.CURRENCY_CODE AND f.valid_from <= s.INVOICE_DATE AND s.INVOICE_DATE < f.valid_to) AS n
  FROM silver_strict s
)
SELECT SOURCE_SYSTEM, CURRENCY_CODE, CAST(date_trunc('month', INVOICE_DATE) AS DATE) AS month,
       CASE WHEN CURRENCY_CODE IS NULL THEN 'null_currency' WHEN INVOICE_DATE IS NULL THEN 'null_date'
            WHEN INVOICE_AMOUNT IS NULL THEN 'null_amount' WHEN n > 1 THEN 'ambiguous_rate' ELSE 'no_rate' END AS reason,
       count(*) AS "rows"
FROM r WHERE CURRENCY_CODE IS NULL OR INVOICE_DATE IS NULL OR INVOICE_AMOUNT IS NULL OR n <> 1
GROUP BY 1, 2, 3, 4
