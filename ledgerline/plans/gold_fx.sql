SELECT s.*,
       CASE WHEN s.INVOICE_AMOUNT IS NOT NULL AND r.n = 1 THEN r.rate END AS RATE_TO_USD,
       CAST(round(s.INVOICE_AMOUNT * CASE WHEN r.n = 1 THEN r.rate END, 2) AS DECIMAL(18, 2)) AS AMOUNT_USD
FROM silver_strict s
LEFT JOIN LATERAL (
  SELECT count(DISTINCT f.rate_to_usd) AS n, min(f.rate_to_usd) AS rate
  FROM fx_rates f
  WHERE f.currency_code = s.CURRENCY_CODE AND f.valid_from <= s.INVOICE_DATE AND s.INVOICE_DATE < f.valid_to
) r ON TRUE
