SELECT id FROM members
WHERE coalesce(gender = 2 AND (coalesce(job = 1, false) OR coalesce(job = 5, false)), false)
   OR coalesce(marriage = 2 AND height >= 175, false)
