WITH o AS (SELECT seq AS order_seq, order_id, user_name, ts AS order_ts, epoch_ms(ts) AS oms FROM web_orders),
     c AS (SELECT seq AS click_seq, user_name, url, ts AS click_ts, epoch_ms(ts) AS cms FROM click_events WHERE ts IS NOT NULL)

SELECT order_seq, click_seq, o.user_name, order_id, url, order_ts, click_ts
FROM o JOIN c ON o.user_name = c.user_name AND cms BETWEEN oms - 5000 AND oms + 10000
