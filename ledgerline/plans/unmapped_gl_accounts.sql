SELECT SOURCE_SYSTEM, GL_ACCOUNT, count(*) AS "rows", min(INVOICE_DATE) AS first_invoice_date,
       max(INVOICE_DATE) AS last_invoice_date
FROM silver_strict s
WHERE GL_ACCOUNT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gl_account_map g WHERE g.source_system = s.SOURCE_SYSTEM AND g.gl_account = s.GL_ACCOUNT)
GROUP BY 1, 2
