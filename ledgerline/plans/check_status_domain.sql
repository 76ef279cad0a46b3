SELECT DISTINCT APPROVAL_STATUS FROM silver_traced
WHERE APPROVAL_STATUS IS NULL OR APPROVAL_STATUS NOT IN ('APPROVED', 'PENDING')
ORDER BY APPROVAL_STATUS ASC NULLS LAST
