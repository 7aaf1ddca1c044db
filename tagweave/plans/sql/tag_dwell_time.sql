WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, epoch(lead(ts) OVER (PARTITION BY user_id, site_global_session ORDER BY ts, id)) - epoch(ts) AS gap
      FROM mv),
m AS (SELECT user_id, avg(gap) AS mean_dwell FROM g WHERE gap IS NOT NULL AND gap <= 1800 GROUP BY user_id),
r AS (SELECT tag_id, ord, replace(rule, 'second', '') AS rule FROM (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 33 AND level = 5 AND state <> -1))
SELECT m.user_id, m.mean_dwell, r.tag_id FROM m JOIN r ON CASE WHEN r.rule LIKE '>=%' THEN m.mean_dwell >= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN m.mean_dwell <= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN m.mean_dwell > CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN m.mean_dwell < CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN regexp_full_match(r.rule, '[0-9.]+') THEN m.mean_dwell = CAST(r.rule AS DOUBLE)
     ELSE m.mean_dwell BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)[a-z]*$', 1) AS DOUBLE) END
QUALIFY row_number() OVER (PARTITION BY m.user_id ORDER BY r.ord, r.tag_id) = 1
