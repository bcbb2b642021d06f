WITH t AS (SELECT user_name, epoch_ms(ts) AS ms, lower(rtrim(trim(split_part(url, '?', 1)), '/')) AS page
           FROM click_events WHERE ts IS NOT NULL),
     m AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_name ORDER BY ms) > 1800000, true) AS st FROM t),
     g AS (SELECT *, sum(st::INT) OVER (PARTITION BY user_name ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM m),
     s AS (SELECT user_name, sid, min(ms) AS s, max(ms) + 1800000 AS e,
                  min(ms) FILTER (page LIKE '/item/%') AS item FROM g GROUP BY 1, 2),
     c AS (SELECT s.user_name, s.sid, min(g.ms) AS cart FROM s JOIN g USING (user_name, sid)
           WHERE page = '/cart' AND ms >= item GROUP BY 1, 2),
     k AS (SELECT c.user_name, c.sid, min(g.ms) AS checkout FROM c JOIN g USING (user_name, sid)
           WHERE page = '/checkout' AND ms >= cart GROUP BY 1, 2),
     o AS (SELECT DISTINCT k.user_name, k.sid, true AS ordered FROM k JOIN s USING (user_name, sid)
           JOIN web_orders w ON w.user_name = k.user_name AND epoch_ms(w.ts) BETWEEN checkout AND e)
SELECT date_trunc('hour', make_timestamp(s * 1000)) AS hour_start, count(*) AS sessions, count(item) AS item,
       count(cart) AS cart, count(checkout) AS checkout, count(ordered) AS orders
FROM s LEFT JOIN c USING (user_name, sid) LEFT JOIN k USING (user_name, sid) LEFT JOIN o USING (user_name, sid)
GROUP BY 1
