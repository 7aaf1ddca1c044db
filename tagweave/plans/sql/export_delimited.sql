SELECT coalesce(CAST(id AS VARCHAR), '') || chr(9) || coalesce(username, '') || chr(9) ||
  coalesce(CAST(gender AS VARCHAR), '') || chr(9) || coalesce(strftime(birthday, '%Y-%m-%d'), '') || chr(9) ||
  coalesce(CAST(house_value AS VARCHAR), '') AS line
FROM members
