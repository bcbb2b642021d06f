SELECT user_name, make_timestamp((epoch_ms(ts) // 10) * 10 * 1000) AS window_start,
       make_timestamp(((epoch_ms(ts) // 10) * 10 + 10) * 1000) AS window_end, count(*) AS clicks,
       CAST(floor(sum(CAST(epoch_ms(ts) AS HUGEINT)) / count(*)) AS BIGINT) AS mean_ts_ms
FROM click_events WHERE ts IS NOT NULL GROUP BY ALL
