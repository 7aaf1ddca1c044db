SELECT id FROM members WHERE gender = 2 AND education >= 4 AND birthday < DATE '1990-01-01'
