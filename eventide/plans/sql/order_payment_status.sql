WITH o AS (SELECT lower(trim(order_id)) AS order_id, arg_min(user_name, seq) AS user_name, arg_min(ts, seq) AS order_ts
           FROM web_orders WHERE order_id IS NOT NULL GROUP BY 1),
     a AS (SELECT lower(trim(order_id)) AS order_id, min(ts) AS app_paid_ts FROM app_payments GROUP BY 1),
     t AS (SELECT lower(trim(order_id)) AS order_id, min(ts) AS provider_paid_ts FROM third_party_payments
           WHERE lower(trim(status)) = 'success' GROUP BY 1)
SELECT order_id, user_name, order_ts, app_paid_ts, provider_paid_ts,
       CASE WHEN app_paid_ts IS NULL AND provider_paid_ts IS NULL THEN 'unpaid' WHEN provider_paid_ts IS NULL THEN 'app_only'
            WHEN app_paid_ts IS NULL THEN 'provider_only' ELSE 'paid' END AS status
FROM o LEFT JOIN a USING (order_id) LEFT JOIN t USING (order_id)
