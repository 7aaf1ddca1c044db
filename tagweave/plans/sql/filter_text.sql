SELECT id, username AS matched_name FROM members WHERE contains(lower(username), 'lin')
