SELECT SOURCE_SYSTEM, count(*) AS "rows", count(PO_NUMBER) AS with_po,
       CAST(count(PO_NUMBER) AS DOUBLE) / count(*) AS po_share
FROM silver_strict GROUP BY 1
