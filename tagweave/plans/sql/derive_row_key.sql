SELECT id, 'u_' || id AS row_key, md5('u_' || id) AS hashed_key FROM members
