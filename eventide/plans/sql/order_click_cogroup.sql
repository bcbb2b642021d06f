WITH o AS (SELECT seq AS order_seq, order_id, user_name, ts AS order_ts, epoch_ms(ts) AS oms FROM web_orders),
     c AS (SELECT seq AS click_seq, user_name, url, ts AS click_ts, epoch_ms(ts) AS cms FROM click_events WHERE ts IS NOT NULL)

, u AS (SELECT user_name, (oms // 10000) * 10000 AS s, order_id, NULL::BIGINT AS click_seq FROM o
        UNION ALL SELECT user_name, (cms // 10000) * 10000, NULL, click_seq FROM c)
SELECT user_name, make_timestamp(s * 1000) AS window_start,
       coalesce(list_sort(list(order_id) FILTER (WHERE order_id IS NOT NULL)), []) AS order_ids,
       coalesce(list_sort(list(click_seq) FILTER (WHERE click_seq IS NOT NULL)), []) AS click_seqs
FROM u GROUP BY user_name, s
