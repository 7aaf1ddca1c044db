WITH cells AS (
  SELECT 'members' AS "table", * FROM (UNPIVOT (SELECT id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM members) ON COLUMNS(* EXCLUDE row_key) INTO NAME qualifier VALUE value)
  UNION SELECT 'shop_orders', * FROM (UNPIVOT (SELECT id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM shop_orders) ON COLUMNS(* EXCLUDE row_key) INTO NAME qualifier VALUE value)
  UNION SELECT 'order_goods', * FROM (UNPIVOT (SELECT id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM order_goods) ON COLUMNS(* EXCLUDE row_key) INTO NAME qualifier VALUE value)
  UNION SELECT 'web_logs', * FROM (UNPIVOT (SELECT id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM web_logs) ON COLUMNS(* EXCLUDE row_key) INTO NAME qualifier VALUE value))
SELECT "table", CAST(row_key AS VARCHAR), qualifier, regexp_replace(value, '[\n\r\x01]', '', 'g') FROM cells
