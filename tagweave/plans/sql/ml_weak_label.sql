SELECT id, CASE WHEN lower(trim(og_color)) IN ('pink', 'purple', 'rose', 'champagne')
       OR lower(trim(product_type)) IN ('hair_dryer', 'beauty_device', 'juicer') THEN 1 ELSE 0 END AS label FROM order_goods
