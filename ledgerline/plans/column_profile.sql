SELECT SOURCE_SYSTEM, 'INVOICE_ID' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE INVOICE_ID IS NULL) AS null_count,
       count(DISTINCT INVOICE_ID) AS distinct_count, CAST(max(length(INVOICE_ID)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'INVOICE_NUMBER' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE INVOICE_NUMBER IS NULL) AS null_count,
       count(DISTINCT INVOICE_NUMBER) AS distinct_count, CAST(max(length(INVOICE_NUMBER)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'VENDOR_ID' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE VENDOR_ID IS NULL) AS null_count,
       count(DISTINCT VENDOR_ID) AS distinct_count, CAST(max(length(VENDOR_ID)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'VENDOR_NAME' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE VENDOR_NAME IS NULL) AS null_count,
       count(DISTINCT VENDOR_NAME) AS distinct_count, CAST(max(length(VENDOR_NAME)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'INVOICE_DATE' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE INVOICE_DATE IS NULL) AS null_count,
       count(DISTINCT INVOICE_DATE) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'DUE_DATE' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE DUE_DATE IS NULL) AS null_count,
       count(DISTINCT DUE_DATE) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'INVOICE_AMOUNT' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE INVOICE_AMOUNT IS NULL) AS null_count,
       count(DISTINCT INVOICE_AMOUNT) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'CURRENCY_CODE' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE CURRENCY_CODE IS NULL) AS null_count,
       count(DISTINCT CURRENCY_CODE) AS distinct_count, CAST(max(length(CURRENCY_CODE)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'PAYMENT_TERMS' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE PAYMENT_TERMS IS NULL) AS null_count,
       count(DISTINCT PAYMENT_TERMS) AS distinct_count, CAST(max(length(PAYMENT_TERMS)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'PO_NUMBER' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE PO_NUMBER IS NULL) AS null_count,
       count(DISTINCT PO_NUMBER) AS distinct_count, CAST(max(length(PO_NUMBER)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'LINE_DESCRIPTION' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE LINE_DESCRIPTION IS NULL) AS null_count,
       count(DISTINCT LINE_DESCRIPTION) AS distinct_count, CAST(max(length(LINE_DESCRIPTION)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'GL_ACCOUNT' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE GL_ACCOUNT IS NULL) AS null_count,
       count(DISTINCT GL_ACCOUNT) AS distinct_count, CAST(max(length(GL_ACCOUNT)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'COST_CENTER' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE COST_CENTER IS NULL) AS null_count,
       count(DISTINCT COST_CENTER) AS distinct_count, CAST(max(length(COST_CENTER)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'APPROVAL_STATUS' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE APPROVAL_STATUS IS NULL) AS null_count,
       count(DISTINCT APPROVAL_STATUS) AS distinct_count, CAST(max(length(APPROVAL_STATUS)) AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT SOURCE_SYSTEM, 'CREATED_AT' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE CREATED_AT IS NULL) AS null_count,
       count(DISTINCT CREATED_AT) AS distinct_count, CAST(NULL AS INTEGER) AS max_length FROM silver_strict GROUP BY SOURCE_SYSTEM
