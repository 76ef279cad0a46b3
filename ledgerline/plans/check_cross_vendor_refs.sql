SELECT ban_invoice_ref, count(DISTINCT ban_vendor_code) AS vendor_count, count(*) AS row_count
FROM baan_ap_invoices WHERE ban_invoice_ref IS NOT NULL
GROUP BY ban_invoice_ref HAVING count(DISTINCT ban_vendor_code) >= 2
