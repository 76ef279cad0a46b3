SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ban_invoice_ref
                               ORDER BY ban_created DESC NULLS FIRST, ban_invoice_id DESC) AS rn
  FROM baan_ap_invoices
) WHERE rn = 1
