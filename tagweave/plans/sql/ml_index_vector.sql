SELECT 'cate_id' AS feature, CAST(v AS DOUBLE) AS value,
  CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT cate_id AS v FROM order_goods) WHERE (SELECT count(DISTINCT cate_id) FROM order_goods) <= 32
UNION ALL
SELECT 'brand_id' AS feature, CAST(v AS DOUBLE) AS value,
  CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT brand_id AS v FROM order_goods) WHERE (SELECT count(DISTINCT brand_id) FROM order_goods) <= 32
UNION ALL
SELECT 'number' AS feature, CAST(v AS DOUBLE) AS value,
  CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT number AS v FROM order_goods) WHERE (SELECT count(DISTINCT number) FROM order_goods) <= 32
