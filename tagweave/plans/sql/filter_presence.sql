SELECT id FROM members WHERE id_card IS NOT NULL AND mobile IS NULL
