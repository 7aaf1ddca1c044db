WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
h AS (SELECT id, user_id, CASE WHEN hour(ts) = 0 THEN 24 ELSE hour(ts) END AS hr FROM mv),
b AS (SELECT h.user_id, r.tag_id, r.ord FROM h JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 31 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN h.hr >= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN h.hr <= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN h.hr > CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN h.hr < CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN regexp_full_match(r.rule, '[0-9.]+') THEN h.hr = CAST(r.rule AS DOUBLE)
     ELSE h.hr BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)[a-z]*$', 1) AS DOUBLE) END
      QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY r.ord, r.tag_id) = 1),
c AS (SELECT user_id, tag_id, ord, count(*) AS n FROM b GROUP BY ALL)
SELECT user_id, tag_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, ord, tag_id) = 1
