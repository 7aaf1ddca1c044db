SELECT c.id AS tag_id, trim(c.name) AS name, c.state, j.model_name, j.model_main,
  CASE WHEN j.tag_id IS NULL THEN NULL ELSE split_part(j.sche_time, ',', 1) END AS frequency,
  (SELECT count(*) FROM tag_catalog k WHERE k.level = 5 AND k.pid = c.id) AS children
FROM tag_catalog c LEFT JOIN job_registry j ON j.tag_id = c.id WHERE c.level = 4
