WITH p AS (SELECT t.channel AS provider, date_trunc('hour', a.ts) AS hour_start, epoch_ms(t.ts) - epoch_ms(a.ts) AS d
           FROM app_payments a JOIN third_party_payments t USING (order_id)
           WHERE abs(epoch_ms(t.ts) - epoch_ms(a.ts)) <= 5000)
SELECT provider, hour_start, count(*) AS pairs, quantile_disc(d, 0.5) AS p50_ms,
       quantile_disc(d, 0.9) AS p90_ms, quantile_disc(d, 0.99) AS p99_ms
FROM p GROUP BY 1, 2
