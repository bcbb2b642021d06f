WITH t AS (SELECT user_name, min(seq) AS seq, epoch_ms(ts) AS ms FROM click_events WHERE ts IS NOT NULL GROUP BY user_name, url, ts),
     m AS (SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY user_name ORDER BY ms, seq) IS NULL
                            OR ms - lag(ms) OVER (PARTITION BY user_name ORDER BY ms, seq) > 1800000
                          THEN 1 ELSE 0 END AS st FROM t),
     g AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m),
     s AS (SELECT user_name, min(ms) AS start_ms, count(*) AS clicks FROM g GROUP BY user_name, sid)
SELECT date_trunc('hour', make_timestamp(start_ms * 1000)) AS hour_start, count(*) AS sessions,
       count(*) FILTER (WHERE clicks = 1) AS bounces,
       (count(*) FILTER (WHERE clicks = 1))::DOUBLE / count(*) AS bounce_rate
FROM s GROUP BY 1
