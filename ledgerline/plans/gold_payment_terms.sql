SELECT *, CASE WHEN PAYMENT_TERMS IN ('NET30', 'N30', 'Net 30') THEN 'NET30'
               WHEN PAYMENT_TERMS IN ('NET60', 'N60', 'Net 60') THEN 'NET60'
               ELSE PAYMENT_TERMS END AS PAYMENT_TERMS_NORM
FROM silver_strict
