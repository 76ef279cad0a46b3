WITH e AS (SELECT DISTINCT * FROM sap_ap_invoices),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sap_invoice_id ORDER BY cdc_seq) AS rn FROM e),
first_event AS (SELECT sap_invoice_id, cdc_ts AS start_ts, sap_created_at, sap_company_code FROM ranked WHERE rn = 1),
approval AS (
  SELECT sap_invoice_id, cdc_ts AS approved_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY sap_invoice_id ORDER BY cdc_seq) AS r2 FROM e WHERE sap_status = 'APPROVED')
  WHERE r2 = 1
)
SELECT f.sap_company_code, CAST(date_trunc('month', f.sap_created_at) AS DATE) AS month, count(*) AS invoices,
       count(a.approved_ts) AS approved,
       avg((epoch_us(a.approved_ts) - epoch_us(f.start_ts)) / 3600000000.0) AS avg_hours,
       max((epoch_us(a.approved_ts) - epoch_us(f.start_ts)) / 3600000000.0) AS max_hours
FROM first_event f LEFT JOIN approval a ON a.sap_invoice_id = f.sap_invoice_id
GROUP BY 1, 2
