WITH priced AS (
  SELECT s.*, CAST(round(s.INVOICE_AMOUNT * CASE WHEN r.n = 1 THEN r.rate END, 2) AS DECIMAL(18, 2)) AS AMOUNT_USD
  FROM current_invoices s
  LEFT JOIN LATERAL (
    SELECT count(DISTINCT f.rate_to_usd) AS n, min(f.rate_to_usd) AS rate
    FROM fx_rates f
    WHERE f.currency_code = s.CURRENCY_CODE AND f.valid_from <= s.INVOICE_DATE AND s.INVOICE_DATE < f.valid_to
  ) r ON TRUE
),
running AS (
  SELECT *, CAST(sum(AMOUNT_USD) OVER (
    ORDER BY SOURCE_SYSTEM NULLS FIRST, INVOICE_ID NULLS FIRST, INVOICE_NUMBER NULLS FIRST, VENDOR_ID NULLS FIRST,
      VENDOR_NAME NULLS FIRST, INVOICE_DATE NULLS FIRST, DUE_DATE NULLS FIRST, INVOICE_AMOUNT NULLS FIRST,
      CURRENCY_CODE NULLS FIRST, PAYMENT_TERMS NULLS FIRST, PO_NUMBER NULLS FIRST, LINE_DESCRIPTION NULLS FIRST,
      GL_ACCOUNT NULLS FIRST, COST_CENTER NULLS FIRST, APPROVAL_STATUS NULLS FIRST, CREATED_AT NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 2)) AS cumulative_usd
  FROM priced WHERE AMOUNT_USD > 0
),
hit AS (
  SELECT *, (CAST(cumulative_usd * 100 AS HUGEINT) + 25000000) // 50000000
          - (CAST((cumulative_usd - AMOUNT_USD) * 100 AS HUGEINT) + 25000000) // 50000000 AS hits
  FROM running
)
SELECT SOURCE_SYSTEM, INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, INVOICE_AMOUNT, CURRENCY_CODE,
       AMOUNT_USD, cumulative_usd, CAST(hits AS BIGINT) AS hits
FROM hit WHERE hits > 0
