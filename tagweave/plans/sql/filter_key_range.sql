SELECT row_key, user_id, tag_ids FROM user_tags WHERE row_key >= 'u_1' AND row_key < 'u_2'
