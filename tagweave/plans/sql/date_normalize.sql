SELECT DISTINCT 'log' AS source, id, COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts, epoch_ms(COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END)) AS ts_ms, COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) IS NOT NULL AS ok
FROM web_logs
UNION ALL
SELECT 'order', id, make_timestamp(pay_time * 1000000), pay_time * 1000, pay_time IS NOT NULL FROM shop_orders
