WITH sap AS (
  SELECT sap_invoice_id AS id, sap_company_code AS SAP_COMPANY_CODE, sap_document_type AS SAP_DOCUMENT_TYPE
  FROM (SELECT *, row_number() OVER (PARTITION BY sap_invoice_id ORDER BY loaded_at DESC, cdc_seq DESC,
                                     sap_company_code DESC NULLS LAST, sap_document_type DESC NULLS LAST) AS rn
        FROM sap_ap_invoices WHERE sap_invoice_id IS NOT NULL) WHERE rn = 1
), ora AS (
  SELECT CAST(ora_invoice_id AS VARCHAR) AS id, CAST(oracle_org_id AS VARCHAR) AS ORACLE_ORG_ID, oracle_source AS ORACLE_SOURCE
  FROM (SELECT *, row_number() OVER (PARTITION BY ora_invoice_id ORDER BY loaded_at DESC, ora_created_at DESC NULLS LAST,
                                     CAST(oracle_org_id AS VARCHAR) DESC NULLS LAST, oracle_source DESC NULLS LAST) AS rn
        FROM oracle_ap_invoices) WHERE rn = 1
), baan AS (
  SELECT ban_invoice_id AS id, ban_company AS BAN_COMPANY
  FROM (SELECT *, row_number() OVER (PARTITION BY ban_invoice_id ORDER BY loaded_at DESC, ban_created DESC NULLS LAST,
                                     ban_company DESC NULLS LAST) AS rn
        FROM baan_ap_invoices) WHERE rn = 1
), wd AS (
  SELECT wd_invoice_id AS id, wd_tenant_id AS WD_TENANT_ID
  FROM (SELECT *, row_number() OVER (PARTITION BY wd_invoice_id ORDER BY loaded_at DESC, wd_created_date DESC NULLS LAST,
                                     wd_tenant_id DESC NULLS LAST) AS rn
        FROM workday_ap_invoices WHERE wd_invoice_id IS NOT NULL) WHERE rn = 1
)
SELECT s.*, sap.SAP_COMPANY_CODE, sap.SAP_DOCUMENT_TYPE, ora.ORACLE_ORG_ID, ora.ORACLE_SOURCE,
       baan.BAN_COMPANY, wd.WD_TENANT_ID
FROM silver_strict s
LEFT JOIN sap ON s.SOURCE_SYSTEM = 'SAP' AND sap.id = s.INVOICE_ID
LEFT JOIN ora ON s.SOURCE_SYSTEM = 'ORACLE' AND ora.id = s.INVOICE_ID
LEFT JOIN baan ON s.SOURCE_SYSTEM = 'BAAN' AND baan.id = s.INVOICE_ID
LEFT JOIN wd ON s.SOURCE_SYSTEM = 'WORKDAY' AND wd.id = s.INVOICE_ID
