WITH v AS (
  SELECT SOURCE_SYSTEM, CAST(year(INVOICE_DATE) AS INTEGER) AS year, VENDOR_ID,
         CAST(sum(AMOUNT_USD) AS DECIMAL(28, 2)) AS amount_usd, count(*) AS invoices
  FROM gold_fx WHERE VENDOR_ID IS NOT NULL AND INVOICE_DATE IS NOT NULL AND AMOUNT_USD IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY SOURCE_SYSTEM, year ORDER BY amount_usd DESC, VENDOR_ID ASC) AS INTEGER) AS rank
  FROM v
)
SELECT SOURCE_SYSTEM, year, rank, VENDOR_ID, amount_usd, invoices FROM r WHERE rank <= 10
