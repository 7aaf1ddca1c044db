WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
x AS (SELECT user_id, DATE '2019-09-01' - CAST(max(ts) AS DATE) AS r, count(*) AS f,
       count(DISTINCT loc_url) AS e FROM mv GROUP BY user_id)
SELECT user_id,
  CASE WHEN r <= 3 THEN 5 WHEN r <= 6 THEN 4 WHEN r <= 9 THEN 3 WHEN r <= 15 THEN 2 ELSE 1 END AS r_score,
  CASE WHEN f >= 400 THEN 5 WHEN f >= 300 THEN 4 WHEN f >= 200 THEN 3 WHEN f >= 100 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN e >= 240 THEN 5 WHEN e >= 180 THEN 4 WHEN e >= 120 THEN 3 WHEN e >= 60 THEN 2 ELSE 1 END AS e_score
FROM x
