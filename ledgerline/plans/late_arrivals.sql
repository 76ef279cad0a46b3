WITH landed AS (
  SELECT 'SAP' AS SOURCE_SYSTEM, loaded_at, cdc_ts AS ev FROM sap_ap_invoices
  UNION ALL SELECT 'ORACLE', loaded_at, ora_created_at FROM oracle_ap_invoices
  UNION ALL SELECT 'BAAN', loaded_at, ban_created FROM baan_ap_invoices
  UNION ALL SELECT 'WORKDAY', loaded_at, wd_created_date FROM workday_ap_invoices
), feeds AS (SELECT source_system, min(max_lag_minutes) AS max_lag_minutes FROM source_feeds GROUP BY 1)
SELECT l.SOURCE_SYSTEM, CAST(l.loaded_at AS DATE) AS load_date, count(*) AS "rows",
       count(*) FILTER (WHERE l.ev IS NOT NULL AND f.max_lag_minutes IS NOT NULL
                        AND epoch_us(l.loaded_at) - epoch_us(l.ev) > CAST(f.max_lag_minutes AS BIGINT) * 60000000) AS late_rows,
       CAST(floor(max(epoch_us(l.loaded_at) - epoch_us(l.ev)) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM landed l LEFT JOIN feeds f ON f.source_system = l.SOURCE_SYSTEM
GROUP BY 1, 2
