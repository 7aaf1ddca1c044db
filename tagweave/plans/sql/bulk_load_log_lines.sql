WITH s AS (SELECT line, string_split(coalesce(line, ''), chr(9)) AS parts FROM log_dump),
p AS (SELECT line,
  nullif(parts[1], '') AS id,
  nullif(parts[2], '') AS log_id,
  nullif(parts[3], '') AS remote_ip,
  nullif(parts[4], '') AS site_global_ticket,
  nullif(parts[5], '') AS site_global_session,
  nullif(parts[6], '') AS global_user_id,
  nullif(parts[7], '') AS cookie_text,
  nullif(parts[8], '') AS user_agent,
  nullif(parts[9], '') AS ref_url,
  nullif(parts[10], '') AS loc_url,
  nullif(array_to_string(parts[11:], chr(9)), '') AS log_time
  FROM s WHERE len(parts) >= 11),
k AS (SELECT * FROM p WHERE regexp_full_match(id, '[0-9]{1,18}')
      QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY line DESC) = 1)
SELECT CAST(id AS BIGINT) AS id, log_id, remote_ip, site_global_ticket, site_global_session, global_user_id, cookie_text, user_agent, ref_url, loc_url, log_time FROM k
