SELECT row_key, user_id, tag_ids FROM user_tags
WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}') AND TRY_CAST(trim(user_id) AS BIGINT) IN (SELECT id FROM members)
