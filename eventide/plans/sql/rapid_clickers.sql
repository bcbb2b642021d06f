WITH r AS (SELECT user_name, seq, count(*) OVER w AS n, max(epoch_ms(arrival_ts)) OVER w - min(epoch_ms(arrival_ts)) OVER w AS span
           FROM click_events WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING))
SELECT user_name, count(*) AS clicks, min(span) FILTER (n = 100) AS fastest_ms,
       arg_min(seq, (span, seq)) FILTER (n = 100) AS first_seq
FROM r GROUP BY user_name HAVING count(*) >= 100
