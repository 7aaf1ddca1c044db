SELECT id, last_login_time - register_time AS secs,
  CAST((DATE '1970-01-01' + CAST(floor(last_login_time / 86400) AS INTEGER)) - (DATE '1970-01-01' + CAST(floor(register_time / 86400) AS INTEGER)) AS INTEGER) AS days,
  CAST(year((DATE '1970-01-01' + CAST(floor(last_login_time / 86400) AS INTEGER))) - year((DATE '1970-01-01' + CAST(floor(register_time / 86400) AS INTEGER))) AS INTEGER) AS years,
  CAST((DATE '1970-01-01' + CAST(floor(register_time / 86400) AS INTEGER)) - DATE '1970-01-01' AS INTEGER) AS serial
FROM members
