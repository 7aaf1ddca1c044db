SELECT DISTINCT id, COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM web_logs
WHERE COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) >= TIMESTAMP '2019-08-10 00:00:00' AND COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) < TIMESTAMP '2019-08-11 00:00:00'
