SELECT row_key, user_id, tag_ids FROM user_tags WHERE row_key IN (SELECT 'u_' || id FROM member_updates)
