WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, CASE WHEN lower(user_agent) LIKE '%iphone%' OR lower(user_agent) LIKE '%ipad%' THEN 'ios'
                          WHEN lower(user_agent) LIKE '%android%' THEN 'android'
                          WHEN lower(user_agent) LIKE '%windows%' THEN 'windows'
                          WHEN lower(user_agent) LIKE '%mac os x%' THEN 'mac'
                          WHEN lower(user_agent) LIKE '%linux%' THEN 'linux' END AS sys FROM mv),
c AS (SELECT s.user_id, r.tag_id, r.ord, count(*) AS n FROM s JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 32 AND level = 5 AND state <> -1) r ON s.sys = r.rule
      GROUP BY ALL)
SELECT user_id, tag_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, ord, tag_id) = 1
