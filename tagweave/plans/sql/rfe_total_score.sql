WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS freq, count(DISTINCT loc_url) AS eng FROM mv GROUP BY 1, 2),
x AS (SELECT user_id, CAST(min(DATE '2019-09-01' - day) AS INTEGER) AS r, CAST(sum(freq) AS BIGINT) AS f,
             CAST(sum(eng) AS BIGINT) AS e FROM d GROUP BY user_id)
SELECT user_id, r, f, e,
  CAST((CASE WHEN r <= 1 THEN 6 WHEN r <= 3 THEN 5 WHEN r <= 5 THEN 4 WHEN r <= 7 THEN 3 WHEN r <= 14 THEN 2
             WHEN r >= 15 THEN 1 ELSE 0 END)
     + (CASE WHEN f >= 10 THEN 6 WHEN f >= 8 THEN 5 WHEN f >= 6 THEN 4 WHEN f >= 4 THEN 3 WHEN f >= 2 THEN 2
             WHEN f >= 1 THEN 1 ELSE 0 END)
     + (CASE WHEN e >= 6 THEN 6 WHEN e = 5 THEN 5 WHEN e = 4 THEN 4 WHEN e = 3 THEN 3 WHEN e = 2 THEN 2
             WHEN e = 1 THEN 1 ELSE 0 END) AS INTEGER) AS score
FROM x
