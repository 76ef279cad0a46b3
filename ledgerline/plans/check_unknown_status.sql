SELECT SOURCE_SYSTEM, count(*) AS unknown_count FROM silver_strict WHERE APPROVAL_STATUS = 'UNKNOWN'
GROUP BY SOURCE_SYSTEM
