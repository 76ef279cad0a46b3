WITH pairs AS (
  SELECT 'SAP' AS src, CASE WHEN sap_status IN ('APPROVED', 'PENDING') THEN sap_status ELSE 'UNKNOWN' END AS s_status,
         CASE WHEN sap_status IN ('APPROVED', 'PENDING') THEN sap_status ELSE sap_status END AS t_status
  FROM sap_ap_invoices
  UNION ALL
  SELECT 'ORACLE', CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED' WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
         CASE WHEN ora_status IN ('VALIDATED', 'APPROVED') THEN 'APPROVED' WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE ora_status END
  FROM oracle_ap_invoices
  UNION ALL
  SELECT 'BAAN', CASE WHEN ban_status IN ('POSTED', 'APPROVED') THEN 'APPROVED' WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
         CASE WHEN ban_status IN ('POSTED', 'APPROVED') THEN 'APPROVED' WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE ban_status END
  FROM (SELECT *, row_number() OVER (PARTITION BY ban_invoice_ref ORDER BY ban_created DESC NULLS FIRST, ban_invoice_id DESC) AS rn
        FROM baan_ap_invoices) WHERE rn = 1
  UNION ALL
  SELECT 'WORKDAY', CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED' WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
         CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED' WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE upper(wd_approval_status) END
  FROM workday_ap_invoices
)
SELECT src AS SOURCE_SYSTEM, 'APPROVAL_STATUS' AS column_name,
       count(*) FILTER (WHERE s_status IS DISTINCT FROM t_status) AS changed_rows, count(*) AS total_rows
FROM pairs GROUP BY src HAVING count(*) FILTER (WHERE s_status IS DISTINCT FROM t_status) > 0
