WITH status AS (WITH o AS (SELECT lower(trim(order_id)) AS order_id, arg_min(user_name, seq) AS user_name, arg_min(ts, seq) AS order_ts
           FROM web_orders WHERE order_id IS NOT NULL GROUP BY 1),
     a AS (SELECT lower(trim(order_id)) AS order_id, min(ts) AS app_paid_ts FROM app_payments GROUP BY 1),
     t AS (SELECT lower(trim(order_id)) AS order_id, min(ts) AS provider_paid_ts FROM third_party_payments
           WHERE lower(trim(status)) = 'success' GROUP BY 1)
SELECT order_id, user_name, order_ts, app_paid_ts, provider_paid_ts,
       CASE WHEN app_paid_ts IS NULL AND provider_paid_ts IS NULL THEN 'unpaid' WHEN provider_paid_ts IS NULL THEN 'app_only'
            WHEN app_paid_ts IS NULL THEN 'provider_only' ELSE 'paid' END AS status
FROM o LEFT JOIN a USING (order_id) LEFT JOIN t USING (order_id)),
     clicks AS (SELECT user_name, url, ts, min(seq) AS seq FROM click_events GROUP BY ALL),
     c AS (SELECT user_name, min(ts) AS a, max(ts) AS b, count(*) AS clicks,
                  arg_max(url, (ts, -seq)) FILTER (WHERE url IS NOT NULL AND ts IS NOT NULL) AS last_url
           FROM clicks GROUP BY user_name),
     o AS (SELECT user_name, min(order_ts) AS a, max(order_ts) AS b, count(*) AS orders, count(*) FILTER (WHERE status = 'paid') AS paid
           FROM status GROUP BY user_name)
SELECT user_name, least(c.a, o.a) AS first_seen, greatest(c.b, o.b) AS last_seen, coalesce(clicks, 0) AS clicks, last_url,
       coalesce(orders, 0) AS orders, coalesce(paid, 0) AS paid_orders
FROM c FULL JOIN o USING (user_name)
