SELECT SOURCE_SYSTEM, count(*) AS row_count FROM silver_strict GROUP BY SOURCE_SYSTEM ORDER BY SOURCE_SYSTEM
