WITH v AS (
  SELECT 'SAP' AS SOURCE_SYSTEM, sap_invoice_id AS INVOICE_KEY, sap_invoice_id AS INVOICE_ID, cdc_ts AS valid_from,
         cdc_seq AS seq, cdc_op = 'D' AS is_deleted,
         CASE WHEN sap_status IN ('APPROVED', 'PENDING') THEN sap_status ELSE 'UNKNOWN' END AS APPROVAL_STATUS,
         sap_amount AS INVOICE_AMOUNT
  FROM (SELECT DISTINCT * FROM sap_ap_invoices)
  UNION ALL
  SELECT 'ORACLE', CAST(ora_invoice_id AS VARCHAR), CAST(ora_invoice_id AS VARCHAR), ora_created_at, NULL, FALSE,
         CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED' WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
         ora_amount
  FROM (SELECT DISTINCT * FROM oracle_ap_invoices)
  UNION ALL
  SELECT 'BAAN', ban_invoice_ref, ban_invoice_id, ban_created, NULL, FALSE,
         CASE WHEN ban_status IN ('POSTED', 'APPROVED') THEN 'APPROVED' WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
         ban_amount
  FROM (SELECT DISTINCT * FROM baan_ap_invoices)
  UNION ALL
  SELECT 'WORKDAY', wd_invoice_id, wd_invoice_id, wd_created_date, NULL, FALSE,
         CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED' WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
         wd_amount
  FROM (SELECT DISTINCT * FROM workday_ap_invoices)
), k AS (SELECT * FROM v WHERE INVOICE_KEY IS NOT NULL AND valid_from IS NOT NULL)
SELECT SOURCE_SYSTEM, INVOICE_KEY,
       CAST(row_number() OVER w AS INTEGER) AS version_no, INVOICE_ID, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(INVOICE_KEY) OVER w IS NULL AS is_current,
       is_deleted, APPROVAL_STATUS, INVOICE_AMOUNT
FROM k
WINDOW w AS (PARTITION BY SOURCE_SYSTEM, INVOICE_KEY ORDER BY valid_from, INVOICE_ID, seq NULLS FIRST)
