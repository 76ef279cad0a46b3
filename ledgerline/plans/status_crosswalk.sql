SELECT 'SAP' AS SOURCE_SYSTEM, sap_status AS raw_status,
       CASE WHEN sap_status = 'APPROVED' THEN 'APPROVED' WHEN sap_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END AS strict_status,
       CASE WHEN sap_status = 'APPROVED' THEN 'APPROVED' WHEN sap_status = 'PENDING' THEN 'PENDING' ELSE sap_status END AS traced_status,
       count(*) AS bronze_rows
FROM sap_ap_invoices GROUP BY sap_status
UNION ALL
SELECT 'ORACLE', ora_status,
       CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED' WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       CASE WHEN ora_status IN ('VALIDATED', 'APPROVED') THEN 'APPROVED' WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE ora_status END,
       count(*)
FROM oracle_ap_invoices GROUP BY ora_status
UNION ALL
SELECT 'BAAN', ban_status,
       CASE WHEN ban_status IN ('POSTED', 'APPROVED') THEN 'APPROVED' WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       CASE WHEN ban_status IN ('POSTED', 'APPROVED') THEN 'APPROVED' WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE ban_status END,
       count(*)
FROM baan_ap_invoices GROUP BY ban_status
UNION ALL
SELECT 'WORKDAY', wd_approval_status,
       CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED' WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
       CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED' WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE upper(wd_approval_status) END,
       count(*)
FROM workday_ap_invoices GROUP BY wd_approval_status
