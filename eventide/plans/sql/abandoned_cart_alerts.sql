WITH t AS (SELECT user_name, epoch_ms(ts) AS ms,
                  lower(rtrim(trim(split_part(url, '?', 1)), '/')) = '/cart' AS cart FROM click_events WHERE ts IS NOT NULL),
     m AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_name ORDER BY ms) > 1800000, true) AS st FROM t),
     g AS (SELECT *, sum(st::INT) OVER (PARTITION BY user_name ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM m),
     s AS (SELECT user_name, max(ms) + 1800000 AS e, min(ms) FILTER (cart) AS c1, max(ms) FILTER (cart) AS c2
           FROM g GROUP BY user_name, sid)
SELECT user_name, make_timestamp(c2 * 1000) AS cart_ts, make_timestamp(e * 1000) AS alert_ts FROM s
WHERE c1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_orders o WHERE o.user_name = s.user_name
                                     AND epoch_ms(o.ts) BETWEEN s.c1 AND s.e)
