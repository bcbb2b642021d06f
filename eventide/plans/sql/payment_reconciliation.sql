WITH a AS (SELECT seq AS app_seq, order_id, ts AS app_ts FROM app_payments),
     b AS (SELECT seq AS third_seq, order_id, ts AS third_ts FROM third_party_payments),
     m AS (SELECT a.order_id, app_seq, third_seq, 'matched' AS status, app_ts, third_ts FROM a JOIN b
           ON a.order_id = b.order_id AND abs(epoch_ms(app_ts) - epoch_ms(third_ts)) <= 5000),
     r AS (SELECT * FROM m
           UNION ALL SELECT order_id, app_seq, NULL, 'missing_third_party', app_ts, NULL FROM a WHERE app_seq NOT IN (SELECT app_seq FROM m)
           UNION ALL SELECT order_id, NULL, third_seq, 'missing_app', NULL, third_ts FROM b WHERE third_seq NOT IN (SELECT third_seq FROM m))
SELECT order_id, app_seq, third_seq, status FROM r
