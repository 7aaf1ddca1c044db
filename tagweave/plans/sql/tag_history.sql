WITH days AS (SELECT i, DATE '2019-08-04' + CAST(7 * i AS INTEGER) AS day FROM range(5) t(i)),
r AS (SELECT id AS tag_id, pid, ord, rule, regexp_extract_all(rule, '[0-9.]+') AS x FROM tag_catalog
      WHERE pid IN (20, 30, 34) AND level = 5 AND state <> -1 AND rule IS NOT NULL),
v AS (SELECT DISTINCT site_global_session AS session,
        CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
        COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
        CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}') THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM web_logs),
bought AS (SELECT member_id AS user_id, i, day, 20 AS pid,
             day - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS value
           FROM shop_orders JOIN days ON finish_time < epoch(CAST(day AS TIMESTAMP)) WHERE order_status <> 200 GROUP BY member_id, i, day),
seen AS (SELECT user_id, i, day, 30 AS pid, day - CAST(max(ts) AS DATE) AS value
         FROM v JOIN days ON ts < day WHERE user_id IS NOT NULL GROUP BY user_id, i, day),
recent AS (SELECT user_id, i, count(DISTINCT session) AS n FROM v JOIN days ON ts < day AND ts >= day - 30 GROUP BY user_id, i),
visits AS (SELECT DISTINCT m.id AS user_id, d.i, d.day, 34 AS pid, coalesce(n, 0) AS value
           FROM members m JOIN days d ON m.register_time < epoch(CAST(d.day AS TIMESTAMP)) LEFT JOIN recent ON recent.user_id = m.id AND recent.i = d.i),
tags AS (SELECT s.user_id, s.i, s.day, s.pid, r.tag_id
  FROM (SELECT * FROM bought UNION ALL SELECT * FROM seen UNION ALL SELECT * FROM visits) s JOIN r ON r.pid = s.pid AND CASE
    WHEN r.rule LIKE '%day' AND s.pid = 30 THEN s.value <= CAST(x[1] AS DOUBLE)
    WHEN r.rule LIKE '>=%' THEN s.value >= CAST(x[1] AS DOUBLE) WHEN r.rule LIKE '<=%' THEN s.value <= CAST(x[1] AS DOUBLE)
    WHEN r.rule LIKE '>%' THEN s.value > CAST(x[1] AS DOUBLE) WHEN r.rule LIKE '<%' THEN s.value < CAST(x[1] AS DOUBLE)
    WHEN len(x) = 1 THEN s.value = CAST(x[1] AS DOUBLE) ELSE s.value BETWEEN CAST(x[1] AS DOUBLE) AND CAST(x[2] AS DOUBLE) END
  QUALIFY row_number() OVER (PARTITION BY s.user_id, s.i, s.pid
    ORDER BY CASE WHEN s.pid = 30 THEN CAST(x[1] AS DOUBLE) END, r.ord, r.tag_id) = 1)
SELECT user_id, pid AS parent_id, tag_id, min(day) AS since, max(day) AS until
FROM (SELECT *, i - row_number() OVER (PARTITION BY user_id, pid, tag_id ORDER BY i) AS stretch FROM tags)
GROUP BY user_id, pid, tag_id, stretch
