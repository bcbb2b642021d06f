WITH o AS (SELECT min(seq) AS order_seq, user_name, epoch_ms(ts) AS oms FROM web_orders GROUP BY order_id, user_name, ts),
     c AS (SELECT seq AS click_seq, user_name, url, ts, epoch_ms(ts) AS cms FROM click_events WHERE ts IS NOT NULL),
     a AS (SELECT b.url, b.ts FROM o
           JOIN LATERAL (SELECT url, ts FROM c WHERE c.user_name = o.user_name AND cms BETWEEN oms - 5000 AND oms
                         ORDER BY cms DESC, click_seq DESC LIMIT 1) b ON true
           WHERE b.url IS NOT NULL),
     ord AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, url, count(*) AS orders FROM a GROUP BY 1, 2),
     v AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, url, count(*) AS views FROM c
           WHERE url IS NOT NULL GROUP BY 1, 2)
SELECT ord.day, ord.url, orders, views, orders::DOUBLE / views AS conversion_rate
FROM ord JOIN v ON ord.day = v.day AND ord.url = v.url
