WITH c AS (SELECT og_color, count(*) AS lines FROM order_goods WHERE og_color IS NOT NULL GROUP BY 1)
SELECT og_color, lines, CAST(row_number() OVER (ORDER BY lines DESC, og_color) - 1 AS INTEGER) AS idx FROM c
