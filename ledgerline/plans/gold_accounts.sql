SELECT s.*, g.unified_account AS UNIFIED_ACCOUNT, g.account_name AS ACCOUNT_NAME
FROM silver_strict s
LEFT JOIN (SELECT source_system, gl_account, any_value(unified_account) AS unified_account,
             any_value(account_name) AS account_name
      FROM (SELECT DISTINCT source_system, gl_account, unified_account, account_name FROM gl_account_map)
      GROUP BY 1, 2 HAVING count(*) = 1) g
  ON g.source_system = s.SOURCE_SYSTEM AND g.gl_account = s.GL_ACCOUNT
