SELECT SOURCE_SYSTEM, VENDOR_ID, count(*) AS flagged, CAST(sum(AMOUNT_USD) AS DECIMAL(28, 2)) AS amount_usd,
       max(AMOUNT_USD) AS largest_usd, max(INVOICE_DATE) AS last_invoice_date
FROM flag_high_value WHERE HIGH_VALUE GROUP BY 1, 2
