SELECT f.*, g.unified_account AS UNIFIED_ACCOUNT, g.account_name AS ACCOUNT_NAME,
       coalesce(c.unified_cost_center, f.COST_CENTER) AS UNIFIED_COST_CENTER,
       CASE WHEN f.PAYMENT_TERMS IN ('NET30', 'N30', 'Net 30') THEN 'NET30'
            WHEN f.PAYMENT_TERMS IN ('NET60', 'N60', 'Net 60') THEN 'NET60'
            ELSE f.PAYMENT_TERMS END AS PAYMENT_TERMS_NORM,
       f.AMOUNT_USD > 500000.00 AS HIGH_VALUE
FROM gold_fx f
LEFT JOIN (SELECT source_system, gl_account, any_value(unified_account) AS unified_account,
             any_value(account_name) AS account_name
      FROM (SELECT DISTINCT source_system, gl_account, unified_account, account_name FROM gl_account_map)
      GROUP BY 1, 2 HAVING count(*) = 1) g
  ON g.source_system = f.SOURCE_SYSTEM AND g.gl_account = f.GL_ACCOUNT
LEFT JOIN (SELECT source_system, cost_center, any_value(unified_cost_center) AS unified_cost_center
      FROM (SELECT DISTINCT source_system, cost_center, unified_cost_center FROM cost_center_map)
      GROUP BY 1, 2 HAVING count(*) = 1) c
  ON c.source_system = f.SOURCE_SYSTEM AND c.cost_center = f.COST_CENTER
