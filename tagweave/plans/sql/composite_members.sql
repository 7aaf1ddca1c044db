SELECT t.id AS composite_id, t.name, t.state,
  (SELECT count(*) FROM merge_members m WHERE m.merge_tag_id = t.id) AS members,
  coalesce((SELECT list(c.name ORDER BY m.id) FROM merge_members m JOIN tag_catalog c ON c.id = m.basic_tag_id
            WHERE m.merge_tag_id = t.id), []) AS member_names
FROM merge_tags t
