WITH v AS (SELECT DISTINCT id, site_global_session AS session, ref_url,
             CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}') THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM web_logs),
mv AS (SELECT * FROM v WHERE user_id IS NOT NULL AND ts IS NOT NULL),
last AS (SELECT user_id, ts, arg_max(session, id) AS session FROM mv GROUP BY 1, 2),
entry AS (SELECT user_id, session, ref_url FROM mv QUALIFY row_number() OVER (PARTITION BY user_id, session ORDER BY ts, id) = 1),
o AS (SELECT id, member_id, make_timestamp(add_time * 1000000) AS at FROM shop_orders)
SELECT o.id AS order_id, o.member_id AS user_id, l.session,
       lower(nullif(regexp_extract(e.ref_url, '^.*?://([^/?#]*)', 1), '')) AS source
FROM o ASOF LEFT JOIN last l ON o.member_id = l.user_id AND o.at >= l.ts
LEFT JOIN entry e ON e.user_id = l.user_id AND e.session = l.session
