WITH o AS (SELECT seq AS order_seq, order_id, user_name, ts AS order_ts, epoch_ms(ts) AS oms FROM web_orders),
     c AS (SELECT seq AS click_seq, user_name, url, ts AS click_ts, epoch_ms(ts) AS cms FROM click_events WHERE ts IS NOT NULL)

SELECT order_seq, order_id, b.click_seq, b.url FROM o
LEFT JOIN LATERAL (SELECT click_seq, url FROM c WHERE c.user_name = o.user_name AND cms BETWEEN oms - 5000 AND oms
                   ORDER BY cms DESC, click_seq DESC LIMIT 1) b ON true
