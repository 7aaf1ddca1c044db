WITH c AS (SELECT id,
  coalesce(CASE og_color WHEN 'black' THEN 1 WHEN 'white' THEN 2 WHEN 'silver' THEN 3 WHEN 'gray' THEN 4 WHEN 'gold' THEN 5
    WHEN 'blue' THEN 6 WHEN 'red' THEN 7 WHEN 'pink' THEN 8 WHEN 'purple' THEN 9 WHEN 'rose' THEN 10 WHEN 'champagne' THEN 11
    WHEN 'green' THEN 12 END, 0) AS color_code,
  coalesce(CASE product_type WHEN 'television' THEN 1 WHEN 'fridge' THEN 2 WHEN 'washer' THEN 3 WHEN 'air_conditioner' THEN 4
    WHEN 'water_heater' THEN 5 WHEN 'kettle' THEN 6 WHEN 'hair_dryer' THEN 7 WHEN 'beauty_device' THEN 8 WHEN 'juicer' THEN 9
    WHEN 'oven' THEN 10 WHEN 'smart_lock' THEN 11 END, 0) AS type_code FROM order_goods)
SELECT * FROM c WHERE color_code <> 0 AND type_code <> 0
