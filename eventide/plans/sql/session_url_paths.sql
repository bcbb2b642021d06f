WITH t AS (SELECT user_name, seq, url, epoch_ms(ts) AS ms FROM click_events WHERE ts IS NOT NULL),
     m AS (SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY user_name ORDER BY ms, seq) IS NULL
                            OR ms - lag(ms) OVER (PARTITION BY user_name ORDER BY ms, seq) > 1800000
                          THEN 1 ELSE 0 END AS st FROM t),
     g AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)

SELECT user_name, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp((max(ms) + 1800000) * 1000) AS session_end, count(*) AS clicks,
       list_slice(list(url ORDER BY ms, seq), 1, 20) AS path
FROM g GROUP BY user_name, sid
