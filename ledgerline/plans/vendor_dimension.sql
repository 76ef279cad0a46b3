WITH named AS (
  SELECT SOURCE_SYSTEM, VENDOR_ID, VENDOR_NAME,
         row_number() OVER (PARTITION BY SOURCE_SYSTEM, VENDOR_ID ORDER BY CREATED_AT DESC NULLS LAST, VENDOR_NAME DESC) AS rn
  FROM silver_strict WHERE VENDOR_ID IS NOT NULL AND VENDOR_NAME IS NOT NULL
)
SELECT s.SOURCE_SYSTEM, s.VENDOR_ID, any_value(n.VENDOR_NAME) AS vendor_name, min(s.INVOICE_DATE) AS first_invoice_date,
       max(s.INVOICE_DATE) AS last_invoice_date, count(*) AS invoices
FROM silver_strict s LEFT JOIN (SELECT * FROM named WHERE rn = 1) n
  ON n.SOURCE_SYSTEM = s.SOURCE_SYSTEM AND n.VENDOR_ID = s.VENDOR_ID
WHERE s.VENDOR_ID IS NOT NULL
GROUP BY 1, 2
