SELECT id, (DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER)) AS d,
  CAST((DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER)) - INTERVAL 7 DAY AS DATE) AS d_m7,
  CAST((DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER)) + INTERVAL 14 DAY AS DATE) AS d_p2w,
  CAST((DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER)) - INTERVAL 1 MONTH AS DATE) AS d_m1m,
  CAST((DATE '1970-01-01' + CAST(floor(finish_time / 86400) AS INTEGER)) - INTERVAL 1 YEAR AS DATE) AS d_m1y
FROM shop_orders WHERE finish_time IS NOT NULL
