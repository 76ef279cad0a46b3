WITH d AS (
  SELECT ban_invoice_ref, ban_invoice_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ban_invoice_ref ORDER BY ban_created DESC NULLS FIRST, ban_invoice_id DESC) AS rn
    FROM baan_ap_invoices) WHERE rn = 1
)
SELECT b.ban_invoice_ref, count(*) AS copies, min(b.ban_created) AS first_created, max(b.ban_created) AS last_created,
       count(*) FILTER (WHERE b.ban_created IS NULL) AS null_created, any_value(d.ban_invoice_id) AS surviving_id
FROM baan_ap_invoices b JOIN d ON d.ban_invoice_ref = b.ban_invoice_ref
WHERE b.ban_invoice_ref IS NOT NULL
GROUP BY b.ban_invoice_ref HAVING count(*) >= 2
