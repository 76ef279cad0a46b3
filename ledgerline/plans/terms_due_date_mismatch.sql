WITH t AS (
  SELECT *, CASE PAYMENT_TERMS WHEN 'NET30' THEN 30 WHEN 'NET45' THEN 45 WHEN 'NET60' THEN 60
                               WHEN 'N30' THEN 30 WHEN 'N45' THEN 45 WHEN 'N60' THEN 60
                               WHEN 'Net 30' THEN 30 WHEN 'Net 45' THEN 45 WHEN 'Net 60' THEN 60
                               WHEN 'IMMEDIATE' THEN 0 END AS days
  FROM silver_strict
)
SELECT SOURCE_SYSTEM, PAYMENT_TERMS, count(*) AS "rows",
       count(*) FILTER (WHERE days IS NOT NULL AND INVOICE_DATE IS NOT NULL AND DUE_DATE IS NOT NULL) AS checked,
       count(*) FILTER (WHERE days IS NOT NULL AND INVOICE_DATE IS NOT NULL AND DUE_DATE IS NOT NULL
                        AND DUE_DATE - INVOICE_DATE <> days) AS mismatched,
       count(*) FILTER (WHERE DUE_DATE < INVOICE_DATE) AS due_before_invoice
FROM t GROUP BY 1, 2
