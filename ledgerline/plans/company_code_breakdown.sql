SELECT SOURCE_SYSTEM, SOURCE_IDENTIFIER, count(*) AS "rows",
       count(*) FILTER (WHERE APPROVAL_STATUS = 'APPROVED') AS approved,
       count(*) FILTER (WHERE APPROVAL_STATUS = 'PENDING') AS pending,
       count(*) - count(*) FILTER (WHERE APPROVAL_STATUS = 'APPROVED') - count(*) FILTER (WHERE APPROVAL_STATUS = 'PENDING') AS other
FROM silver_traced GROUP BY 1, 2
