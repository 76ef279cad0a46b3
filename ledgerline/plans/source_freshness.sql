WITH last AS (
  SELECT 'SAP' AS sys, max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-07-01 00:00:00') AS last_loaded_at FROM sap_ap_invoices
  UNION ALL SELECT 'ORACLE', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-07-01 00:00:00') FROM oracle_ap_invoices
  UNION ALL SELECT 'BAAN', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-07-01 00:00:00') FROM baan_ap_invoices
  UNION ALL SELECT 'WORKDAY', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-07-01 00:00:00') FROM workday_ap_invoices
), lagged AS (
  SELECT f.source_system, l.last_loaded_at,
         CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(l.last_loaded_at)) / 60000000.0) AS BIGINT) AS lag_minutes,
         f.max_lag_minutes
  FROM source_feeds f LEFT JOIN last l ON l.sys = f.source_system
)
SELECT source_system, last_loaded_at, lag_minutes, max_lag_minutes,
       coalesce(lag_minutes > max_lag_minutes, TRUE) AS stale
FROM lagged
