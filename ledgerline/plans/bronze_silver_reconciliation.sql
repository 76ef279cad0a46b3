WITH b AS (
  SELECT 'SAP' AS SOURCE_SYSTEM, 1 AS ord, count(*) AS bronze_rows, sum(sap_amount) AS bronze_amount FROM sap_ap_invoices
  UNION ALL SELECT 'ORACLE', 2, count(*), sum(ora_amount) FROM oracle_ap_invoices
  UNION ALL SELECT 'BAAN', 3, count(*), sum(ban_amount) FROM baan_ap_invoices
  UNION ALL SELECT 'WORKDAY', 4, count(*), sum(wd_amount) FROM workday_ap_invoices
), s AS (
  SELECT SOURCE_SYSTEM, count(*) AS silver_rows, sum(INVOICE_AMOUNT) AS silver_amount FROM silver_strict GROUP BY 1
)
SELECT b.SOURCE_SYSTEM, b.bronze_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       CAST(b.bronze_amount AS DECIMAL(28, 2)) AS bronze_amount, CAST(s.silver_amount AS DECIMAL(28, 2)) AS silver_amount,
       b.bronze_rows - coalesce(s.silver_rows, 0) AS removed_rows
FROM b LEFT JOIN s ON s.SOURCE_SYSTEM = b.SOURCE_SYSTEM
